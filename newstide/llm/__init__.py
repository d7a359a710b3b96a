"""Prepare a text corpus for language model training: filter, deduplicate, format and pack."""
