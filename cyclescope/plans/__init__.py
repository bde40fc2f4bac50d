"""End-to-end queries of the study. Each public query takes ``(spark, data_dir)``,
reads the raw tables from ``data_dir`` and returns a DataFrame."""
