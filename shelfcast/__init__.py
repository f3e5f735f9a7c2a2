"""shelfcast: retail demand forecasting and replenishment on Spark.

Every operator takes and returns DataFrames, takes explicit key columns and
processes the whole catalogue in one Spark plan. A single SKU is a filter.
"""

__version__ = "0.1.0"
