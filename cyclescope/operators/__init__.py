"""Composable DataFrame -> DataFrame operators: cleaning, reshaping, time series,
ordering, data quality, logistic models and their evaluation."""
