"""Reading the churn inputs and writing results: Parquet tables, headed CSV, and job output folders."""
