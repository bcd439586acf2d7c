"""Order refinement on Spark: raw JSON orders to validated trusted and business tables."""

__version__ = "0.1.0"
