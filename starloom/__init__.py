"""Build, validate and query dimensional warehouses on a data lake with PySpark."""

__version__ = "0.1.0"
