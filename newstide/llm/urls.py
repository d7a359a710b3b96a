"""Allowing or blocking URLs: by rules where one fits, else by boosted trees on lexical features.

Parsing, rule matching, features, training and scoring all use built-in functions only.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from newstide.functions.fields import let
from newstide.llm.boosting import Tree, probability, train_trees
from newstide.operators.lookups import LookupTable

ALLOW, BLOCK = "allow", "block"

# Words that mark a host name as gambling, adult content, drug selling, advertising or spam.
BLOCKLIST_WORDS = """
    casino poker bet bets betting slots lottery
    adult porn xxx escort
    pills viagra
    ads adserver tracker spam
"""

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
# A suffix's block rate is pulled towards the overall one as if by this many more URLs.
_PRIOR_URL_COUNT = 20


def _extract_url_part(number: int) -> Column:
    return coalesce(regexp_extract("url", _URL_PARTS_PATTERN, number), lit(""))


def _parse_urls(rows: DataFrame, *kept: Column | str) -> DataFrame:
    """``url, host, path, query, suffix``. Without ``://`` all parts are empty."""
    host = translate(_extract_url_part(1), _UPPER_CASE, _UPPER_CASE.lower())
    parts = rows.select(
        *kept,
        coalesce("url", lit("")).alias("url"),
        host.alias("host"),
        _extract_url_part(2).alias("path"),
        _extract_url_part(3).alias("query"),
    )
    return parts.withColumn("suffix", substring_index("host", ".", -1))


def character_entropy(text: Column) -> Column:
    """The Shannon entropy of a text's characters in bits, from the runs of the sorted text."""

    def run_ends(letters: Column) -> Column:
        def end(letter: Column, index: Column) -> Column:
            return when(~letter.eqNullSafe(get(letters, index + 1)), index + 1)

        return array_compact(transform(letters, end))

    def bits(ends: Column) -> Column:
        runs = transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0)))
        shares = transform(runs, lambda run: run / element_at(ends, -1))
        return aggregate(
            shares, lit(0.0), lambda total, share: total - share * log2(share)
        )

    return let(
        let(sort_array(regexp_extract_all(text, lit("(?s)."), 0)), run_ends), bits
    )


def _build_features() -> dict[str, Column]:
    """Each feature on a fixed grid: counts on a logarithmic one, shares and bits on an even one."""

    def matches(part: str, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    def digit_share(part: str) -> Column:
        return matches(part, "[0-9]") / greatest(length(part), lit(1))

    counts = {
        "url_length": length("url"),
        "host_length": length("host"),
        "path_length": length("path"),
        "host_depth": matches("host", r"\."),
        "path_depth": matches("path", "/[^/]"),
        "host_hyphens": matches("host", "-"),
        "escapes": matches("url", "[%@]"),
        "parameters": matches("query", r"(?:\A\?|&)[^&]"),
        "extension_length": length(regexp_extract("path", r"\.([^./]*+)\z", 1)),
        "suffix_length": length("suffix"),
        "suffix_frequency": col("suffix_urls"),
    }
    fractions = {
        "digit_ratio": 32 * digit_share("url"),
        "host_digit_ratio": 32 * digit_share("host"),
        "suffix_block_rate": 32 * col("suffix_blocked"),
        "entropy": 8 * character_entropy(col("url")),
        "host_entropy": 8 * character_entropy(col("host")),
    }
    grid = {name: 8 * log2(count + 1.0) for name, count in counts.items()} | fractions
    return {name: value.cast("int") for name, value in grid.items()}


@dataclass(frozen=True)
class UrlModel:
    """Boosted ``trees``, the statistics of each host suffix, and the overall ``block_rate``."""

    trees: tuple[Tree, ...]
    suffixes: LookupTable
    block_rate: float

    def with_features(self, parsed: DataFrame) -> DataFrame:
        """Parsed URLs with their features. An unseen suffix has the overall block rate."""
        known = self.suffixes.join(parsed, "suffix", "left")
        known = known.fillna({"suffix_urls": 0, "suffix_blocked": self.block_rate})
        return known.withColumns(_build_features())

    def score(self) -> Column:
        """The chance that a URL with features is one to block; the overall rate without trees."""
        return probability(self.trees) if self.trees else lit(self.block_rate)


def train_url_model(
    labelled: DataFrame, max_trees: int = 10, depth: int = 3
) -> UrlModel:
    """Learn from all rows of ``url, verdict`` whose verdict is ``allow`` or ``block``."""
    labelled = labelled.where(col("verdict").isin(ALLOW, BLOCK))
    examples = _parse_urls(labelled, (col("verdict") == BLOCK).alias("blocked"))
    block_rate = examples.agg(avg(col("blocked").cast("int"))).first()[0] or 0.0
    smoothed = (count_if("blocked") + _PRIOR_URL_COUNT * block_rate) / (
        F.count("*") + _PRIOR_URL_COUNT
    )
    suffixes = examples.groupBy("suffix").agg(
        F.count("*").alias("suffix_urls"), smoothed.alias("suffix_blocked")
    )
    model = UrlModel((), LookupTable.of(suffixes), block_rate)
    examples = model.with_features(examples)
    features = list(_build_features())
    return replace(
        model, trees=train_trees(examples, features, "blocked", max_trees, depth)
    )


def _add_best_rule(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``best``, the longest fitting rule. Each distinct host looks up its domains just once."""
    rules = rules.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        translate("host", _UPPER_CASE, _UPPER_CASE.lower()).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rules = LookupTable.of(rules.distinct())
    deepest = rules.table.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *[substring_index("host", ".", -depth) for depth in range(1, deepest + 1)]
    )
    name = concat("domain", "prefix")
    rule = struct(length(name).alias("length"), "verdict", name.alias("rule"), "prefix")
    hosts = parsed.select("host").distinct()
    hosts = hosts.withColumn("domain", explode(array_distinct(domains)))
    by_host = (
        rules.join(hosts, "domain")
        .groupBy("host")
        .agg(collect_list(rule).alias("rules"))
    )
    fitting = F.filter("rules", lambda rule: col("path").startswith(rule["prefix"]))
    return (
        LookupTable.of(by_host)
        .join(parsed, "host", "left")
        .withColumn("best", array_max(fitting))
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every row of ``page_id, url``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#`` with A to Z lower-cased, and the
    path follows up to ``?`` or ``#``. A null URL is empty, and without ``://`` so are both parts.
    A rule ``host, path, verdict`` fits its host and all subdomains if the path starts with its own.
    The longest wins, ``block`` among equally long ones; where none fits, both columns are null.
    Rules without a host or a known verdict are ignored, and a null path fits every path. Repeated
    rows stay and other columns are ignored.
    """
    ruled = _add_best_rule(_parse_urls(pages, "page_id"), rules)
    return ruled.select("page_id", "url", "host", "path", "best.rule", "best.verdict")


def label_by_keywords(host: Column) -> Column:
    """A weak label: ``block`` if a lower-case host has an unwanted word, else ``allow``."""
    is_unwanted = arrays_overlap(split(host, "[^a-z]+"), lit(BLOCKLIST_WORDS.split()))
    return when(is_unwanted, BLOCK).otherwise(ALLOW)


def classify_urls(ruled: DataFrame, model: UrlModel) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row that ``apply_rules`` returned.

    Where no rule gave a verdict, the URL is blocked if the model's ``score`` is above one half.
    """
    scored = model.with_features(_parse_urls(ruled, "page_id", "rule", "verdict"))
    by_model = when(col("score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("score", model.score()).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", by_model).alias("verdict"),
        "score",
    )
