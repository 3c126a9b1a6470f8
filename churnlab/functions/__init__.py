"""Column-level helpers: the analysis clock, band rules, rate rounding and distributed ranking."""
