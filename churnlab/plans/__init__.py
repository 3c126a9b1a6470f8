"""Composed jobs: feature extraction, back-tests, training, scoring, exports and dashboards."""
