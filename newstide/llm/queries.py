"""Queries that run the operators with production settings on ``<table_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size

from newstide.llm.decontamination import find_contamination
from newstide.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from newstide.llm.near_duplicates import find_near_duplicate_groups
from newstide.llm.packing import pack_pieces
from newstide.llm.pieces import tokenize_into_pieces
from newstide.llm.sharding import write_shards
from newstide.llm.token_counts import count_tokens
from newstide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from newstide.llm.transducer import read_tokenizer
from newstide.llm.urls import (
    apply_rules,
    classify_urls,
    label_by_keywords,
    train_url_model,
)
from newstide.llm.vector_duplicates import find_vector_duplicate_groups
from newstide.storage.paths import join_path
from newstide.storage.workspace import materialize, new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 512
SHARDS = 16
URL_RULES = """
    SELECT * FROM (VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    ) AS rules(host, path, verdict)
"""

# DuckDB SQL for the rule-based part of ``url_verdicts``.
RULE_VERDICTS_SQL = f"""
    WITH parts AS (
        SELECT page_id,
            translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    )
    SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, verdict
    FROM parts LEFT JOIN ({URL_RULES}) AS rules
        ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_corpus_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(join_path(table_dir, f"{name}.parquet"))


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check if a document is in a test fold. A null id gives null, excluding it from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == fold


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(0, folds=5)


def _is_language_holdout() -> Column:
    return _is_in_fold(2, folds=4)


def build_toxicity_model(spark: SparkSession, table_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on ``labels``, holding out 20% of the documents."""
    labels = read_corpus_table(spark, table_dir, "labels").where(
        ~_is_toxicity_holdout()
    )
    return train_toxicity_model(
        read_corpus_table(spark, table_dir, "documents"), labels
    )


def build_language_model(spark: SparkSession, table_dir: str) -> LanguageModel:
    """Train the language identification model on ``documents``, holding out 25% of them."""
    documents = read_corpus_table(spark, table_dir, "documents")
    return train_language_model(documents.where(~_is_language_holdout()))


def build_document_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with an ``ids_crc32`` checksum."""
    tokenizer = read_tokenizer(TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each document for toxicity, returning ``doc_id, held_out, score, predicted``."""
    documents = read_corpus_table(spark, table_dir, "documents")
    scored = score_toxicity(documents, build_toxicity_model(spark, table_dir))
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def language_mixtures(spark: SparkSession, table_dir: str) -> DataFrame:
    """Identify each document's languages.

    Columns: ``doc_id, held_out, lang_pred, score, n_languages``.
    """
    documents = read_corpus_table(spark, table_dir, "documents")
    return identify_languages(documents, build_language_model(spark, table_dir)).select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per piece.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, partition, gap``.
    """
    pieces = build_document_pieces(read_corpus_table(spark, table_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Allow or block each page, returning ``page_id, host, path, rule, verdict, score``.

    The tree model is trained on the URLs of 75% of the hosts. A URL is labelled by its matching
    rule, falling back to keywords in its host, because a model trained on the rules alone would
    block every domain suffix but one.
    """
    pages = read_corpus_table(spark, table_dir, "pages")
    rule_results = materialize(apply_rules(pages, spark.sql(URL_RULES)))
    label = coalesce("verdict", label_by_keywords(col("host"))).alias("verdict")
    train_df = rule_results.where(crc32(col("host").cast("binary")) % 4 != 0).select(
        "url", label
    )
    return classify_urls(rule_results, train_url_model(train_df))


def token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count each document's bytes and tokens.

    Columns: ``doc_id, n_bytes, n_tokens, over_limit`` (more than 512 tokens).
    """
    documents = read_corpus_table(spark, table_dir, "documents")
    return count_tokens(documents, read_tokenizer(TOKENIZER_FILE)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group near-duplicate vectors at a cosine similarity threshold of 0.93.

    Columns: ``vec_id, n_links, component_id, kept``.
    """
    return find_vector_duplicate_groups(
        read_corpus_table(spark, table_dir, "embeddings")
    )


def text_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group near-duplicate texts at a similarity threshold of 0.75.

    Columns: ``doc_id, n_shingles, component_id, kept``.
    """
    return find_near_duplicate_groups(read_corpus_table(spark, table_dir, "documents"))


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flag documents that are contaminated with benchmark items.

    Columns: ``doc_id, contaminated, n_items, first_item, verbatim``.
    """
    documents = read_corpus_table(spark, table_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, table_dir, "benchmark")
    )


def shuffled_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the documents as 16 shuffled shards of equal row counts and return a manifest.

    Columns: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``grown_shard`` is null
    because, with equal row counts, a document's position depends on the whole table.
    """
    documents = read_corpus_table(spark, table_dir, "documents")
    content = coalesce("text", lit("")).cast("binary")
    return write_shards(documents, new_scratch_path(spark), SHARDS).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
