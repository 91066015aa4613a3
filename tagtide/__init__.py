"""Language-popularity analytics on Spark: from landed API pages to trend tables."""

__version__ = "0.1.0"
