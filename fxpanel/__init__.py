"""Direction forecasting for keyed financial time series on Spark.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame steps), ``ml`` (MLlib models),
``plans`` (jobs of ``(spark, data_dir)``) and ``streaming`` (the live feed).
"""
