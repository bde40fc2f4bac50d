"""Reading inputs (Parquet, CSV, workbooks, web pages, JDBC) and writing keyed tables."""
