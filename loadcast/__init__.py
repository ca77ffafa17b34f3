"""Workload time-series analytics on Spark.

The package turns raw roadside-assistance task exports into hourly workload
series per region, profiles and decomposes them, forecasts them with several
model families and ranks those models by holdout error.  Every operator is a
``DataFrame -> DataFrame`` function over any number of keyed series; the
``plans`` package wires them into the jobs a data team runs.
"""

__all__ = ["session", "workspace"]
