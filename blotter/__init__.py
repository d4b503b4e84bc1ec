"""Blotter: a PySpark data warehouse for police incidents, with dashboards and forecasts.

``functions``  column expressions: month keys, label normalisation, ratios
``sources``    raw feeds, flat files and output folders for published results
``operators``  DataFrame transformations that reference no paths and publish no output
``plans``      batch jobs, each called as ``job(spark, folder, **options)``
``streaming``  jobs that keep tables up to date as files arrive
"""

__version__ = "0.3.0"
