"""kurano: warehouse modelling and data-quality jobs for a commerce shop, on Spark.

Every operator is a function from DataFrames to a DataFrame; planning and
execution are left to Spark. See README.md for the module map.
"""

__all__ = ["session"]
