"""lodestar: turn a messy, flat order-line feed into an analysis-ready star schema on Spark.

The library is a set of composable ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), the order-line
preset that wires them into a warehouse load (``plans``), streaming variants
(``streaming``) and ready-made jobs that take a folder of Parquet tables (``jobs``).
"""

__version__ = "0.1.0"
