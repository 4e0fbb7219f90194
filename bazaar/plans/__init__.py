"""Jobs over a folder of shop tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Parameters that belong to the business (snapshot dates, split boundaries,
horizons) are keyword arguments with the shop's defaults.
"""
