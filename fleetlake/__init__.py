"""Fleet maintenance and haulage analytics on Apache Spark.

The package turns raw maintenance event lines into a cleaned silver layer and a
gold star schema, and derives downtime, reliability, cost and revenue metrics
and failure-prediction models from them.  Every operator is a function from
DataFrames to a DataFrame; I/O lives in :mod:`fleetlake.sources` and the
scheduled refreshes in :mod:`fleetlake.plans`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
