import random
import re

import pytest

from newstide.llm.decontamination import drop_contaminated, find_contamination
from newstide.llm.queries import benchmark_leaks, read_corpus_table
from tests.llm.support import (
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
# Template for a synthetic benchmark question.
format_question = (
    "{0} walks {2} {4} to the old mill while {1} rides a bike for {3} {4} along the river. "
    "How much further than {0} does {1} get after resting for {2} minutes on the way?"
).format
ORIGINAL_QUESTION = format_question("Ann", "Joe", 3, 8, "km")
SHORT_ITEM = "which gas do green leaves give off"
BENCHMARK = [
    (7, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (8, SHORT_ITEM),
    (5, None),
    (6, ""),
    (4, "the end"),
]
# More synthetic items: one with a long answer, one with a pronoun, and some that are mostly slots.
format_bakery_question = (
    "{0} bakes {1} loaves every morning and sells {2} of them to {3} before noon, then gives {4} "
    "to a neighbour, so how many loaves does {0} still have left?"
).format
ANSWER = (
    "we begin with all the bread that came out of the oven, take away what was sold over the "
    "counter, take away the gift as well, and count what remains on the shelf, which is the answer "
    "that was asked for, since nothing else was baked or eaten in between"
)
format_savings_question = (
    "{0} saves {1} dollars each week for a new red bike and {2} already has {3} dollars in a jar "
    "so how long must {0} wait"
).format
format_conversion_question = "Convert {0} {1} to {2} and {3} {4} to {5}".format
format_sum_question = (
    "Add {0} {3} to {1} {3} and {2} {4}, then {0} {4} to {2} {3} and {1} {4}".format
)
BENCHMARK += [
    (10, f"{format_bakery_question('Ann', 40, 12, 'Joe', 3)} {ANSWER}"),
    (11, format_savings_question("Tom", 5, "he", 20)),
    (12, format_conversion_question(12, "km", "miles", 3, "hours", "minutes")),
    (13, format_sum_question(1, 2, 3, "kg", "g")),
    (14, "Who was the King of France"),
    (15, "12 km 3 hours 5 kg"),
]

CASES = {
    "verbatim": (ORIGINAL_QUESTION, 7, True),
    "other case and spacing": (ORIGINAL_QUESTION.upper().replace(" ", " |\n"), 7, True),
    "ten terms of it": (" ".join(ORIGINAL_QUESTION.split()[3:13]), 7, True),
    "nine terms of it": (" ".join(ORIGINAL_QUESTION.split()[3:12]), None, False),
    "new values": (format_question("Zoë", "Émile", "1,200.5", 17, "miles"), 7, False),
    "longer values": (
        format_question("Mary Lou", "Bo", "twenty five", "nine", "yards"),
        7,
        False,
    ),
    "two numbers became equal": (
        format_question("Eve", "Max", 4, 4, "miles"),
        7,
        False,
    ),
    "two people became one": (
        format_question("Eve", "Eve", 4, 5, "miles"),
        None,
        False,
    ),
    "one person became two": (
        format_question("Eve", "Max", 4, 5, "miles").replace("than Eve", "than Sue"),
        None,
        False,
    ),
    "one number became two": (
        format_question("Eve", "Max", 4, 5, "miles").replace("4 minutes", "6 minutes"),
        None,
        False,
    ),
    "slots of other types": (
        format_question(1, 2, "Eve", "Max", "slowly"),
        None,
        False,
    ),
    "a short item": (SHORT_ITEM, 8, True),
    "most of a short item": (SHORT_ITEM.removesuffix(" off"), None, False),
    "an item too short to tell": ("the end", None, False),
    "a new question without its long answer": (
        format_bakery_question("Eve", 9, 4, "Max", 2),
        10,
        False,
    ),
    "that question with one person for two": (
        format_bakery_question("Eve", 9, 4, "Eve", 2),
        None,
        False,
    ),
    "ten fixed terms of it": (
        format_bakery_question("Eve", 9, 4, "Max", 2).split(" noon")[0],
        10,
        False,
    ),
    "nine fixed terms of it": (
        format_bakery_question("Eve", 9, 4, "Max", 2).split(" before")[0],
        None,
        False,
    ),
    "a pronoun changed with the name": (
        format_savings_question("Sue", 7, "she", 35),
        11,
        False,
    ),
    "a dense item": (
        format_conversion_question(5, "yards", "feet", 2, "days", "seconds"),
        12,
        False,
    ),
    "a long dense item": (format_sum_question(7, 8, 9, "m", "cm"), 13, False),
    "most of a long dense item": (
        format_sum_question(7, 8, 9, "m", "cm").removesuffix(" cm"),
        None,
        False,
    ),
    "a dense item, one number as two": (
        format_sum_question(7, 8, 9, "m", "cm").replace("7", "6", 1),
        None,
        False,
    ),
    "a short question with a new name": ("Who was the King of Spain", 14, False),
    "only its small words": ("Lee was the Mayor of Leeds", None, False),
    "nothing but slots": ("4 miles 2 days 9 pounds", None, False),
}


@pytest.fixture(scope="module")
def findings(spread_spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 50)}. {text} {generate_text(rng, 50)}"
        for text, *_ in CASES.values()
    ]
    documents_df = table(spread_spark, list(enumerate(texts)))
    result_df = find_contamination(
        documents_df, table(spread_spark, BENCHMARK, ITEMS_SCHEMA)
    )
    return dict(zip(CASES, result_df.orderBy("doc_id").collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_classifies_injected_questions(findings, case):
    _, item_id, verbatim = CASES[case]
    assert findings[case][1:] == (
        item_id is not None,
        int(item_id is not None),
        item_id,
        verbatim,
    )


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_handles_edge_case_rows(request, session):
    spark = request.getfixturevalue(session)
    prefix, suffix = SHORT_ITEM.split(" green ")
    long_text = (
        f"{generate_text(random.Random(2), 200_000)} {ORIGINAL_QUESTION} {SHORT_ITEM}"
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, prefix + " green"),
        (4, suffix),
        (None, "no id"),
        (2, ""),
    ]
    rows = [
        *clean_rows,
        (5, long_text),
        (None, ORIGINAL_QUESTION * 50),
        (6, ORIGINAL_QUESTION),
        (6, ORIGINAL_QUESTION),
    ]
    documents_df = with_conflicting_columns(
        table(spark, rows).coalesce(1), "content", "record", "item_id", "key"
    )
    benchmark_df = with_conflicting_columns(
        table(spark, [(None, ORIGINAL_QUESTION), (8, SHORT_ITEM)], ITEMS_SCHEMA),
        "doc_id",
    )
    result_df = find_contamination(documents_df, benchmark_df).select(
        "doc_id", "n_items"
    )
    expected_counts = [(doc_id, 0) for doc_id, _ in clean_rows] + [
        (5, 2),
        (None, 1),
        (6, 1),
        (6, 1),
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected_counts)
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        clean_rows
    )


def test_handles_empty_inputs(spark):
    documents_df = table(spark, [(1, ORIGINAL_QUESTION), (2, None)])
    benchmark_df = table(spark, BENCHMARK, ITEMS_SCHEMA)
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 2
    assert find_contamination(documents_df.limit(0), benchmark_df).count() == 0


def test_query_matches_naive_ngram_search(spark, archive):
    def extract_ngrams(text):
        terms = re.findall(r"[^\W\d_]+|\d+", text.lower())
        return {tuple(terms[i : i + 10]) for i in range(len(terms) - 9)}

    benchmark_df, documents_df = (
        read_corpus_table(spark, archive, name) for name in ("benchmark", "documents")
    )
    benchmark_ngrams = set().union(
        *[extract_ngrams(row.text) for row in benchmark_df.collect()]
    )
    expected = [
        (row.doc_id, bool(benchmark_ngrams & extract_ngrams(row.text)))
        for row in documents_df.collect()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = benchmark_leaks(spark, archive).select("doc_id", "contaminated")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)
