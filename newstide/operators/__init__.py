"""DataFrame transformations for counting, ranking and the reports built on them.

Operators share a few standard schemas:

records
    One row per article, with at least ``date_text`` and ``all_names``.
dated
    Records with a ``date`` column.
counts
    ``date, topic, count``, one row per date and topic.
lists
    Counts limited to each date's top topics, with a 1-based ``rank``.
results
    ``date, result``, one row per date with its ranked list as an array.
"""
