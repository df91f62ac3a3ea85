"""stockroom: retail sales and inventory analytics on Apache Spark.

The library turns five retail tables (stores, products, a fiscal calendar,
point-of-sale lines and daily inventory) into weekly sales and stock facts,
data-quality audits, reports, exports and streaming views.  Every operator is
a function from DataFrames to a DataFrame; I/O lives in ``sources``,
``plans`` and ``streaming``.
"""

__all__ = ["session", "schemas"]
