"""Load, maintain and analyse exchange market data with PySpark."""

__version__ = "0.3.0"
