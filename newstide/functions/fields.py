"""Column expressions for splitting raw lines into fields and parsing individual field values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sha2,
    split,
    transform,
    unhex,
    upper,
    when,
)

from newstide.schema import FIELD_SEPARATOR


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive top-level column expression so that it is evaluated only once.

    Spark inlines a column's expression into the filters and lambdas that reference it, but does
    not inline across a generator.
    """
    return explode(array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if nested lambdas reference it."""
    return transform(array(expr), func)[0]


def split_line_fields(line: Column, first: int | None = None) -> Column:
    """Split a line into fields, keeping empty and trailing ones. Quotes are treated as literals.

    If ``first`` is set, the remainder after that many fields is left unsplit.
    """
    return split(line, FIELD_SEPARATOR, first + 1 if first else -1)


def strict_integer(text: Column) -> Column:
    """Parse a 32-bit integer consisting only of an optional sign and digits; null if invalid."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def fingerprint(text: Column) -> Column:
    """Hash a long string to a 128-bit digest for use as a compact shuffle key."""
    return unhex(sha2(text, 256).substr(1, 32))


def normalize_outlet_name(source_name: Column) -> Column:
    """Lowercase a source name to get the outlet name; null if empty."""
    return lower(null_if_empty(source_name))


def country_codes(locations: Column) -> Column:
    """Extract distinct uppercase country codes from a ``type#name#country#...;...`` list."""
    codes = regexp_extract_all(locations, lit(r"(?:\A|;)[^#;]*+#[^#;]*+#([^#;]+)"), 1)
    return array_distinct(transform(codes, lambda code: upper(code)))


def tone_value(tone: Column) -> Column:
    """Parse the first value of a tone field; null unless it is a plain decimal."""
    return regexp_extract(tone, r"\A(-?[0-9]+(?:\.[0-9]+)?)(?:,|\z)", 1).try_cast(
        "double"
    )
