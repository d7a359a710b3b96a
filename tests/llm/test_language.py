import random

import numpy as np
import pyarrow as pa
import pytest

from newstide.llm.language import (
    fit_mixtures,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from newstide.llm.queries import language_mixtures, read_corpus_table
from tests.llm.support import (
    SYLLABLES,
    get_executed_plan,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 200, lang)) for lang in SYLLABLES for _ in range(10)
    ]
    edge_cases = [(None, "zzz"), ("aa", None), ("digits", "123")]
    return train_language_model(
        with_conflicting_columns(
            table(spark, rows + edge_cases, LABELLED_SCHEMA), "bucket", "count"
        )
    )


def get_language_shares(model, text):
    return {
        m["lang"]: m["share"]
        for m in model.identify(pa.array([text]))[0].as_py()["languages"]
    }


def test_training_skips_languages_without_letters(model):
    assert model.languages == ("aa", "bb", "cc")


@pytest.mark.parametrize(
    "shares", [{"bb": 1.0}, {"aa": 0.7, "cc": 0.3}, {"cc": 0.5, "aa": 0.4, "bb": 0.1}]
)
def test_recovers_languages_and_proportions(model, shares):
    rng = random.Random(2)
    text = "\n".join(
        generate_text(rng, round(1000 * share), lang) for lang, share in shares.items()
    )
    actual = get_language_shares(model, text)
    assert list(actual) == list(shares)
    assert actual == pytest.approx(shares, abs=0.01)


def test_single_foreign_word_does_not_add_a_language(model):
    rng = random.Random(3)
    assert get_language_shares(
        model, generate_text(rng, 300) + " " + generate_text(rng, 1, "bb")
    ) == {"aa": 1.0}


def test_long_text_is_not_truncated(model):
    rng = random.Random(4)
    text = generate_text(rng, 40_000) + " " + generate_text(rng, 60_000, "cc")
    assert list(get_language_shares(model, text)) == ["cc", "aa"]


def test_em_converges_to_grid_search_maximum():
    likelihoods = np.random.default_rng(0).random((2, 500)).astype(np.float32) ** 6
    likelihoods[0] *= 2
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    shares, log_likelihood = fit_mixtures(likelihoods, np.array([500]), np.ones((2, 1)))
    assert shares[0, 0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.005)
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.05)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \t"),
        (4, "これは 日本語 です"),
        (None, "KALOMI, nusa!"),
    ] * 2
    documents_df = with_conflicting_columns(
        table(spark, rows), "score", "lang_pred", "languages"
    )
    predictions_df = identify_languages(documents_df, model)
    assert (
        "Exchange" not in get_executed_plan(predictions_df)
        and get_executed_plan(predictions_df).count("by_slab(") == 1
    )
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions_df.collect()}
    assert by_id[1] == by_id[2] == by_id[3] == ("und", 0.0)
    assert by_id[4][0] in model.languages and by_id[4][1] == 0.0
    assert by_id[None] == ("aa", 1.0)
    filtered_df = filter_by_language(documents_df, model)
    assert get_executed_plan(filtered_df).count("by_slab(") == 1
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        documents_df.where("doc_id IS NULL")
    )


def test_filter_requires_one_dominant_allowed_language(spark, model):
    rng = random.Random(5)
    mixtures = [["aa", "aa", "bb"], ["aa", "bb", "cc"], ["cc"]]
    texts = [
        " ".join(generate_text(rng, 50, lang) for lang in mixture)
        for mixture in mixtures
    ]
    documents_df = table(spark, list(enumerate(texts)))
    assert to_sorted_tuples(
        filter_by_language(documents_df, model).select("doc_id")
    ) == [(0,), (2,)]
    assert to_sorted_tuples(
        filter_by_language(documents_df, model, ["cc"]).select("doc_id")
    ) == [(2,)]


def test_breaks_ties_by_language_name(spark):
    tied_model = train_language_model(
        table(spark, [("y", "kalo mi"), ("x", "kalo mi")], LABELLED_SCHEMA)
    )
    assert get_language_shares(tied_model, "kalo") == {"x": 1.0}


def test_handles_empty_inputs(spark, model):
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "kalo")]), empty_model).first().lang_pred
        == "und"
    )
    assert identify_languages(table(spark, []), model).count() == 0


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="more than 256"):
        train_language_model(
            spark.range(300).selectExpr("string(id) AS lang", "'a' AS text")
        )


def test_query_accuracy_on_held_out_documents(spark, archive):
    held_out_df = language_mixtures(spark, archive).where("held_out")
    labelled_rows = held_out_df.join(
        read_corpus_table(spark, archive, "documents"), "doc_id"
    ).collect()
    assert (
        sum(row.lang_pred == row.lang for row in labelled_rows)
        >= 0.98 * len(labelled_rows)
        > 200
    )
