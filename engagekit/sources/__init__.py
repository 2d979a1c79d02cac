"""Reading inputs and writing results: Parquet tables, series stores, JDBC."""
