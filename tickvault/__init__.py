"""A temporal warehouse for financial market data, built on PySpark."""

__version__ = "0.1.0"
