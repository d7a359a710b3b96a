"""Daily topic analytics for large news corpora, built on Apache Spark."""

__version__ = "0.1.0"
