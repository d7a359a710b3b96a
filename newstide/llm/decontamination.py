"""Detect benchmark contamination, verbatim or with substituted names, numbers and units.

Sliding windows over benchmark items and documents are hash-joined, both verbatim and as templates.
Template matches are aligned with their item and count only if its slots are substituted
consistently, as in parameterized matching (Baker, 1993). A fixed-size Bloom filter prunes
non-matching windows before the join, with no false negatives.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from newstide.llm.batches import make_text_udf
from newstide.llm.columns import digest
from newstide.llm.templates import (
    WILDCARD_VALUE,
    FILTER_BITS,
    KIND_MASK,
    NAME,
    NUMBER,
    UNIT,
    WINDOWS_SCHEMA,
    WORD,
    BenchmarkWindowExtractor,
    CandidateWindowExtractor,
)
from newstide.operators.lookups import HotKeys, LookupTable
from newstide.storage.workspace import materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A document matches if it contains ``window`` consecutive terms of the item verbatim. Shorter
    items must appear in full, and items with fewer than ``min_words`` terms are ignored. It also
    matches if it contains any of the following with consistent slot substitutions:

    - template windows in one alignment that cover ``window`` fixed terms, regardless of item size;
    - ``min_coverage`` of the item's template windows that have at least ``min_words`` fixed terms;
    - the full template, regardless of slot density. Any capitalised word matches a name slot, so
      substituted names do not count towards ``min_words``, and at least one word must be verbatim.
    """

    window: int = 10
    min_words: int = 5
    min_coverage: float = 0.5


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> LookupTable:
    """Return every window of each distinct item, with the item's template count in ``templates``.

    ``wordy_templates`` counts the templates with at least ``min_words`` fixed terms. For each
    window, ``words`` lists the positions of its fixed terms in the item, and ``measures`` counts
    its numbers and units.
    """

    def has_min_words(kinds: Column) -> Column:
        return size(F.filter(kinds, lambda kind: kind == WORD)) >= rule.min_words

    extractor = BenchmarkWindowExtractor(rule.window, rule.min_words)
    windows = make_text_udf(benchmark.sparkSession, extractor, WINDOWS_SCHEMA)(
        col("text")
    )
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = items.select("item_id", digest("text").alias("item"), windows.alias("all"))
    templates = F.filter("all", lambda window: window["is_template"])
    count_cols = {
        "templates": size(templates),
        "wordy_templates": size(F.filter(templates["kinds"], has_min_words)),
    }
    items = materialize(items.withColumns(count_cols))
    positions = transform("kinds", lambda kind, i: when(kind == WORD, col("place") + i))
    term_cols = {
        "is_wordy": has_min_words(col("kinds")),
        "words": array_compact(positions),
        "measures": size(F.filter("kinds", lambda kind: kind.isin(NUMBER, UNIT))),
    }
    windows = items.select("item_id", "item", *count_cols, inline("all"))
    return LookupTable.of(windows.withColumns(term_cols).drop("kinds"))


def _build_candidate_filter(
    windows: DataFrame, rule: ContaminationRule
) -> CandidateWindowExtractor:
    """Build the Bloom filter in Spark, so the driver collects at most one row per 64-bit word."""
    bits = windows.select(
        explode(array("key", shiftright("key", FILTER_BITS))).alias("bit")
    )
    bitmap_words = (
        bits.groupBy(shiftright(pmod("bit", lit(1 << FILTER_BITS)), 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << FILTER_BITS - 6, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    widths = {rule.window, *windows.agg(collect_set("width")).first()[0]}
    return CandidateWindowExtractor(tuple(sorted(widths)), bitmap.view(np.uint8))


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that each item value maps to a single value and that distinct names stay distinct."""
    substitutions = F.filter(
        substitutions,
        lambda s: (s["slots"] != WILDCARD_VALUE) & (s["filled"] != WILDCARD_VALUE),
    )
    names = F.filter(substitutions, lambda s: s["slots"].bitwiseAND(KIND_MASK) == NAME)
    return (size(array_distinct(substitutions["slots"])) == size(substitutions)) & (
        size(array_distinct(names["filled"])) == size(names)
    )


def _find_matched_items(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the ``content, item`` pairs that satisfy the rule, once per match type."""

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_list(arrays)))

    # An alignment contains each item window at most once, so the collected arrays stay small.
    group_cols = [
        "content",
        "item",
        "item_id",
        "templates",
        "wordy_templates",
        "is_template",
    ]
    substitutions = arrays_zip("slots", "filled")
    has_min_words = col("is_wordy")
    alignments = matches.groupBy(*group_cols, col("found_at") - col("place")).agg(
        count("*").alias("windows"),
        size(collect_union(col("words"))).alias("words"),
        F.max("measures").alias("measures"),
        collect_union(substitutions).alias("fills"),
        collect_union(when(has_min_words, substitutions)).alias("wordy_fills"),
        collect_list(when(has_min_words, col("place"))).alias("wordy_places"),
    )
    names = F.filter("fills", lambda s: s["slots"].bitwiseAND(KIND_MASK) == NAME)
    n_verbatim = col("words") + size(
        F.filter(names, lambda s: s["slots"] == s["filled"])
    )
    has_min_terms = (n_verbatim > 0) & (n_verbatim + col("measures") >= rule.min_words)
    is_full_match = col("windows") == col("templates")
    meets_threshold = (col("words") >= rule.window) | (is_full_match & has_min_terms)
    meets_coverage = col("covered") >= rule.min_coverage * col("wordy_templates")
    return (
        alignments.where(_is_consistent_substitution(col("wordy_fills")))
        .withColumn(
            "decides", meets_threshold & _is_consistent_substitution(col("fills"))
        )
        .select(*group_cols, "decides", explode_outer("wordy_places").alias("place"))
        .groupBy(*group_cols)
        .agg(
            bool_or("decides").alias("decided"),
            size(collect_set("place")).alias("covered"),
        )
        .where(
            ~col("is_template")
            | col("decided")
            | ((col("covered") > 0) & meets_coverage)
        )
    )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, LookupTable]:
    """Return ``doc_id, content`` per row and a match summary per contaminated content hash."""
    windows = _build_benchmark_windows(benchmark, rule)
    candidates_udf = make_text_udf(
        documents.sparkSession,
        _build_candidate_filter(windows.table, rule),
        WINDOWS_SCHEMA,
    )
    candidates_col = candidates_udf(col("text")).alias("suspects")
    scanned = materialize(
        documents.select("doc_id", digest("text").alias("content"), candidates_col)
    )
    candidates = (
        scanned.where("size(suspects) > 0")
        .dropDuplicates(["content"])
        .select("content", inline("suspects"))
        .selectExpr("content", "key", "place AS found_at", "slots AS filled")
    )
    matched_items = _find_matched_items(windows.join(candidates, "key"), rule)
    match_summary = matched_items.groupBy("content").agg(
        count_distinct("item").alias("n_items"),
        F.min("item_id").alias("first_item"),
        bool_or(~col("is_template")).alias("verbatim"),
    )
    return scanned.drop("suspects"), LookupTable.of(match_summary)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, first_item, verbatim`` for each ``doc_id, text`` row.

    ``n_items`` counts the distinct texts of ``benchmark`` (``item_id, text``) found in the
    document, ``first_item`` is the smallest of their ids, and ``verbatim`` is true if any window
    matches verbatim. Null and empty texts on either side never match. Each row is evaluated on its
    own text, regardless of id; other columns are ignored. Documents are never shuffled.
    """
    scanned, match_summary = _scan_documents(documents, benchmark, rule)
    return match_summary.join(scanned, "content", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "first_item",
        "coalesce(verbatim, false) AS verbatim",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    scanned, match_summary = _scan_documents(documents, benchmark, rule)
    records = documents.select(
        struct("*").alias("record"), digest("text").alias("content")
    )
    clean = match_summary.join(
        records, "content", "left_anti", HotKeys(scanned, "content")
    )
    return clean.select("record.*")
