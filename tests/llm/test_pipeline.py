import random

import pytest

import corpus_pipeline
from newstide.storage.workspace import materialize
from tests.llm.support import generate_text, table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
# A nonsense word that stands in for toxic content.
TOXIC_TEXT = " grobnitz" * 4


def write_corpus(spark, corpus_dir, documents, labels, benchmark):
    conflicting_columns = ("score", "kept", "row", "record", "content", "length")
    tables = {
        "documents": with_conflicting_columns(
            table(spark, documents, DOCUMENTS_SCHEMA), *conflicting_columns
        ),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return tables["documents"]


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 50)
    ]
    toxic_rows = [
        (doc_id, generate_text(rng, 80) + TOXIC_TEXT, "aa")
        for doc_id in range(200, 230)
    ]
    question = generate_text(rng, 20)
    edge_cases = [
        (100, None, None),
        (101, "", "aa"),
        (102, "12345 !!!", "aa"),
        (300, clean_rows[0][1], "aa"),
        (301, clean_rows[1][1] + " ung", None),
        (400, f"{generate_text(rng, 60)} {question}", "aa"),
        (500, generate_text(rng, 30_000), "aa"),
        (None, generate_text(rng, 80), None),
        clean_rows[2],
    ]
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, *_ in clean_rows[:80] + toxic_rows[:25]
    ]
    documents_df = write_corpus(
        spark, corpus_dir, clean_rows + toxic_rows + edge_cases, labels, [(1, question)]
    )
    results = {"input": documents_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = documents_df = materialize(
            stage(spark, documents_df, str(corpus_dir))
        )
    return results


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in df.select("doc_id").collect()}


@pytest.mark.parametrize(
    ("before", "stage", "dropped"),
    [
        ("input", "language_id", {100, 101, 102}),
        ("language_id", "toxicity", set(range(200, 230))),
        ("toxicity", "near_dedup", {300, 301}),
        ("near_dedup", "decontamination", {400}),
    ],
)
def test_each_filter_drops_expected_rows_and_preserves_the_rest(
    stage_results, before, stage, dropped
):
    input_df = stage_results[before]
    output_df = stage_results[stage]
    assert collect_doc_ids(input_df) - collect_doc_ids(output_df) == dropped
    assert output_df.columns == input_df.columns
    assert output_df.exceptAll(input_df).isEmpty()


def test_remaining_documents_are_packed_exactly_once(stage_results, library_ids):
    documents = stage_results["decontamination"].collect()
    packed_lengths = stage_results["packing"].groupBy("doc_id").sum("length").collect()
    assert len(documents) == 102
    assert dict(packed_lengths) == {
        row.doc_id: len(library_ids(row.text)) + 1 for row in documents
    }


def test_cli_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    corpus_pipeline.main(
        ["--tables", str(tmp_path), "--output", str(tmp_path / "packed")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "packed"))
        .select("sequence_id", "ids")
        .count()
        == 0
    )
