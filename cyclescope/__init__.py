"""cyclescope: Spark-native analytics for economic and financial time series.

Ingests dirty landed inputs (series observations, index price files, yield
curve files, housing workbooks, web pages, an annual outlook report), cleans
them into keyed tables, rolls them up into a quarterly panel, labels
recessions and fits and evaluates logistic recession models, all as Spark
DataFrame plans that partition by series, area or economy.
"""

__version__ = "0.1.0"
