"""Utilities for Spark-accessible file systems and shared storage of intermediate data."""
