"""tillpoint: point-of-sale analytics and table maintenance on Spark.

Operators take and return DataFrames; `tillpoint.plans.jobs` wires them to a folder of
Parquet tables.
"""

__version__ = "0.1.0"
