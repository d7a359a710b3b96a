"""Readers for record files, stored tables and published results."""
