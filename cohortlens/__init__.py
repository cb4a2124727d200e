"""Weekly quality indicators and peer comparison over primary-care records, on PySpark."""

__version__ = "0.1.0"
