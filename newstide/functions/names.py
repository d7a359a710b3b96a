"""Column expressions for parsing name lists of the form ``name,number;name,number;...``.

An item's *topic* is the text before its first comma. Topics are compared by exact string match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    collate,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

# Latin, Greek, Cyrillic, Arabic letters, kana, ideographs and Hangul syllables. Strings containing
# only these characters are already in NFC form.
_COMPOSED_CHAR_RANGES = (
    r"\x00-\u02FF\u0388-\u03CE\u0400-\u0482\u0621-\u064A"
    r"\u3041-\u3096\u30A1-\u30FC\u4E00-\u9FFF\uAC00-\uD7A3"
)


def split_list_items(names: Column) -> Column:
    """Split a name list into items, keeping empty and trailing ones."""
    return split(names, ";")


def listed_topics(names: Column) -> Column:
    """Extract each item's topic in list order, keeping duplicates and empty topics."""
    # A single regexp_replace over the whole list supports codegen; a per-item lambda would not.
    return split_list_items(regexp_replace(names, ",[^;]*", ""))


def named_topics(names: Column) -> Column:
    """Extract the non-empty topics in list order, keeping duplicates."""
    return regexp_extract_all(names, lit("(?<![^;])([^,;]++)[^;]*+;?"), 1)


def distinct_topics(names: Column) -> Column:
    """Extract the distinct non-empty topics from a name list."""
    return array_distinct(named_topics(names))


def item_number(item: Column) -> Column:
    """Parse the number after an item's last comma; null unless it is one to nine digits."""
    return regexp_extract(item, r",([0-9]{1,9})\z", 1).try_cast("int")


def normalized_topic(spelling: Column) -> Column:
    """Normalize a topic to lowercase Unicode NFC, with whitespace collapsed and trimmed.

    Spark has no Unicode normalization function, so the few strings that may need it are passed to
    the bundled ICU library. Lowercasing uses the UNICODE collation to be independent of JVM locale.
    """
    composed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), spelling, lit(False)
    )
    has_non_ascii = octet_length(spelling) > length(spelling)
    composed = when(spelling.rlike(f"[^{_COMPOSED_CHAR_RANGES}]"), composed).otherwise(
        spelling
    )
    unicode_lowercased = (
        lower(collate(composed, "UNICODE")).cast("binary").cast("string")
    )
    lowercased = when(has_non_ascii, unicode_lowercased).otherwise(lower(spelling))
    return trim(regexp_replace(lowercased, r"\p{IsWhite_Space}+", " "))


def normalized_topics(joined: Column) -> Column:
    """Normalize a comma-separated string of topics as a whole, then split it into an array.

    This is safe because topics contain no commas, and normalization neither introduces commas nor
    combines characters across them.
    """
    normalized = normalized_topic(joined)
    for padded_comma in (" ,", ", "):
        normalized = replace(normalized, lit(padded_comma), lit(","))
    return split(normalized, ",")
