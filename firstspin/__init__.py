"""A music release catalog and its daily digest, built on PySpark."""

__version__ = "0.1.0"
