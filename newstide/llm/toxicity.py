"""Bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word's vector is the sum of the embeddings of its character n-grams, a text's vector is the
average over its words, and a linear softmax layer turns that into a score. The embeddings and the
softmax layer are trained jointly. An unseen misspelling still shares n-grams with the correct word.

A toxic text differs from a clean one in only a few words out of hundreds, so only n-grams whose
frequency differs significantly between the classes get an embedding. The rest are zero and add no
noise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    size,
    xxhash64,
)

from newstide.llm.batches import (
    Spelling,
    TextFunction,
    Words,
    sizes_to_offsets,
    to_list_array,
    configure_workers,
    concat_ranges,
    segment_sums,
    iter_chunk_slices,
    split_words,
    make_text_udf,
    sanitize_text,
)
from newstide.llm.shingles import TensoredBanding
from newstide.operators.lookups import LookupTable
from newstide.storage.workspace import materialize, temporary_table, temporary_workspace

NGRAM_LENGTHS = range(3, 8)
BUCKET_BITS = 22
THRESHOLD = 0.5

# Smoothing: neutral words added to every average, so one n-gram cannot dominate a short text.
_PADDING_WORDS = 32
# Averages are scaled per hundred words, which keeps the embeddings near unit magnitude.
_SCALE = 100.0
# Chi-square critical value at p = 0.001.
_MIN_G_STATISTIC = 10.83
_MIN_ODDS_RATIO = 4
# On average, texts share 10 of their 24 half keys at similarity 0.75, and 3 at similarity 0.5.
_DUPLICATE_MIN_SHARED_HALVES = 6
_BAG_CHUNK_BYTES = 1 << 18
_WORD_BATCH_SIZE = 1 << 17
_WEIGHT_DECAY = 3e-4


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _extract_words_with_letters(texts: pa.Array) -> tuple[Words, Spelling]:
    words = split_words(texts)
    spelling = Spelling.of(words.distinct)
    num_letters = np.bincount(
        spelling.owners[spelling.points != ord(" ")], None, len(words.distinct)
    )
    return words.only(num_letters > 0), spelling


def _compute_word_weights(words: Words) -> np.ndarray:
    """Return the weight of a single word in each text's average."""
    return _SCALE / (np.diff(words.bounds) + _PADDING_WORDS)


def _build_ngram_bags(
    texts: pa.Array, subwords: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash bucket and weight of each text's distinct n-grams.

    If ``subwords`` is given, only those buckets are included.
    """
    words, spelling = _extract_words_with_letters(texts)
    word_ids, buckets = map(
        np.concatenate, zip(*spelling.ngrams(NGRAM_LENGTHS, BUCKET_BITS))
    )
    if subwords is not None:
        in_vocab = np.isin(buckets, subwords, kind="table")
        word_ids = word_ids[in_vocab]
        buckets = buckets[in_vocab]
    sizes = np.bincount(word_ids, minlength=len(words.distinct))
    word_buckets = buckets[np.argsort(word_ids, kind="stable")]
    starts = sizes_to_offsets(sizes)
    text_keys = words.owners() << BUCKET_BITS
    # Expand words into n-grams in batches to limit memory use on very long texts.
    partial_counts = []
    for batch_start in range(0, len(words.codes) + 1, _WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        codes = words.codes[batch]
        keys = (
            text_keys[batch].repeat(sizes[codes])
            | word_buckets[concat_ranges(starts[codes], sizes[codes])]
        )
        partial_counts.append(np.unique(keys, return_counts=True))
    keys, counts = map(np.concatenate, zip(*partial_counts))
    if len(partial_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    text_ids, buckets = np.divmod(keys, 1 << BUCKET_BITS)
    return text_ids, buckets, counts * _compute_word_weights(words)[text_ids]


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the sorted hash buckets in ``subwords``, and a two-class softmax layer."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _log_odds(self) -> np.ndarray:
        """Log-odds per bucket. The model is linear, so the embeddings are projected only once."""
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.subwords] = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return table

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        words, spelling = _extract_words_with_letters(texts)
        word_logits = sum(
            np.bincount(word_ids, self._log_odds[buckets], len(words.distinct))
            for word_ids, buckets in spelling.ngrams(NGRAM_LENGTHS, BUCKET_BITS)
        )
        logits = segment_sums(
            word_logits[words.codes], words.bounds
        ) * _compute_word_weights(words)
        return pa.array(_softmax(self.bias[:, None] + np.outer([0, 1], logits))[1])

    def scorer(self, spark: SparkSession) -> TextFunction:
        """Return ``scores`` wrapped as a UDF."""
        return make_text_udf(spark, self.scores, "double")


def _deduplicate_examples(texts: DataFrame) -> DataFrame:
    """Drop MinHash near-duplicates of lower-id examples per class, returning ``example, toxic``."""
    half_keys = texts.select("example", "toxic", explode("halves").alias("half"))
    half_keys = half_keys.select("example", xxhash64("half", "toxic").alias("half"))
    id_range = F.min("example").alias("low"), F.max("example").alias("high")
    duplicates = (
        LookupTable.of(
            half_keys.groupBy("half").agg(*id_range).where("low < high").drop("high")
        )
        .join(half_keys, "half")
        .where("example > low")
        .groupBy("example")
        .agg(size(collect_set("half")).alias("shared"))
        .where(col("shared") >= _DUPLICATE_MIN_SHARED_HALVES)
    )
    return (
        texts.select("example", "toxic")
        .distinct()
        .join(duplicates, "example", "left_anti")
    )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample the deduplicated texts with the lowest hashes per class, returning ``text, toxic``.

    Deduplication runs before sampling, so a large group of duplicates is neither overweighted nor
    able to displace other texts from the sample.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    texts = LookupTable.of(doc_labels.dropna()).join(
        documents.select("doc_id", "text"), "doc_id"
    )
    texts = texts.select(sanitize_text(col("text")).alias("text"), "toxic")
    sketch_udf = make_text_udf(
        texts.sparkSession,
        TensoredBanding().sketches,
        "size long, digest binary, halves array<long>",
    )
    # The same doc_id can appear with different texts, so examples are keyed by content hash.
    keys = {
        "example": xxhash64("text", "toxic"),
        "halves": sketch_udf(col("text"))["halves"],
    }
    texts = materialize(texts.withColumns(keys))
    deduped = materialize(_deduplicate_examples(texts))
    class_samples = [
        deduped.where(col("toxic") == label)
        .orderBy(xxhash64("example"))
        .limit(max_per_class)
        for label in (0, 1)
    ]
    sampled_ids = broadcast(class_samples[0].union(class_samples[1]))
    return (
        texts.join(sampled_ids, "example", "left_semi")
        .select("text", "toxic")
        .distinct()
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts containing each bucket that occurs in a partition."""
    doc_freqs = np.zeros((1 << BUCKET_BITS, 2), np.int32)
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for chunk in iter_chunk_slices(batch["text"], _BAG_CHUNK_BYTES):
            text_ids, buckets, _ = _build_ngram_bags(batch["text"][chunk])
            indices, counts = np.unique(
                2 * buckets + labels[chunk][text_ids], return_counts=True
            )
            doc_freqs.reshape(-1)[indices] += counts
    seen = np.flatnonzero(doc_freqs.view(np.int64))
    yield pa.record_batch([seen, *doc_freqs[seen].T], ["bucket", "clean", "toxic"])


def _select_informative_subwords(sample: DataFrame) -> np.ndarray:
    """Select the buckets associated with either class, using a likelihood-ratio test (G-test)."""
    configure_workers(sample.sparkSession)
    bucket_counts = (
        sample.mapInArrow(
            _count_document_frequencies, "bucket long, clean int, toxic int"
        )
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    with temporary_table(bucket_counts) as doc_freqs:
        prior = (
            doc_freqs.selectExpr("(sum(toxic) + 1) / (sum(clean + toxic) + 2)").first()[
                0
            ]
            or 0.5
        )
        g_term = "if({0} = 0, 0, 2 * {0} * ln({0} / (clean + toxic) / {1}D))".format
        g_stat = expr(f"{g_term('toxic', prior)} + {g_term('clean', 1 - prior)}")
        odds_ratio = (col("toxic") / prior + 1) / (col("clean") / (1 - prior) + 1)
        effect_size = greatest(odds_ratio, 1 / odds_ratio)
        selected = doc_freqs.where(
            (g_stat >= _MIN_G_STATISTIC) & (effect_size >= _MIN_ODDS_RATIO)
        )
        return np.sort(selected.select("bucket").toArrow()["bucket"].to_numpy())


def _build_bag_array(subwords: np.ndarray, texts: pa.Array) -> pa.Array:
    text_ids, buckets, weights = _build_ngram_bags(texts, subwords)
    indices = np.searchsorted(subwords, buckets).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [indices, weights.astype(np.float32)], ["place", "weight"]
    )
    return to_list_array(entries, np.searchsorted(text_ids, np.arange(len(texts) + 1)))


def _fit_classifier(
    subwords: np.ndarray, examples: pa.Table, dimensions: int, epochs: int, seed: int
) -> ToxicityModel:
    """Minimize class-balanced cross entropy over all parameters jointly, with full-batch Adam."""
    bags = examples["bag"].combine_chunks()
    labels = examples["toxic"].to_numpy()
    sizes = pc.list_value_length(bags).to_numpy()
    indices, weights = (field.to_numpy() for field in bags.flatten().flatten())
    targets = np.eye(2)[:, labels]
    sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((len(subwords), dimensions))
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2))
    bias = np.array([1.0, -1.0])
    moments = [np.zeros((2, *param.shape)) for param in (embeddings, output, bias)]
    for step in range(1, epochs + 1):
        logits = segment_sums(
            (embeddings @ output).T[:, indices] * weights, sizes_to_offsets(sizes)
        )
        errors = (_softmax(logits + bias[:, None]) - targets) * sample_weights
        entry_grads = np.repeat(errors, sizes, axis=1) * weights
        subword_grads = np.stack(
            [np.bincount(indices, row, len(subwords)) for row in entry_grads], 1
        )
        gradients = (
            subword_grads @ output.T + _WEIGHT_DECAY * embeddings,
            embeddings.T @ subword_grads + _WEIGHT_DECAY * output,
            errors.sum(axis=1),
        )
        learning_rate = 0.05 * (1 - step / (epochs + 1))
        for param, grad, (avg, avg_sq) in zip(
            (embeddings, output, bias), gradients, moments
        ):
            avg += 0.1 * (grad - avg)
            avg_sq += 0.01 * (grad**2 - avg_sq)
            denom = np.sqrt(avg_sq / (1 - 0.99**step)) + 1e-8
            param -= learning_rate * avg / (1 - 0.9**step) / denom
    return ToxicityModel(subwords, embeddings, output, bias)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 5000,
    dimensions: int = 16,
    epochs: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train a classifier on ``doc_id, text`` documents with a 0/1 ``toxic`` label in ``labels``.

    Exact and near duplicates count once per class. The training sample is capped at
    ``max_per_class`` full texts per class, each reduced in Spark to the weights of its informative
    n-grams. Rows with a null id or label are ignored, and an id with several labels is toxic if any
    of them is. With no training examples, the model predicts every text as clean.
    """
    with temporary_workspace(documents.sparkSession):
        sample = materialize(_sample_labelled_texts(documents, labels, max_per_class))
        subwords = _select_informative_subwords(sample)
        bag_udf = make_text_udf(
            sample.sparkSession,
            partial(_build_bag_array, subwords),
            "array<struct<place: int, weight: float>>",
            _BAG_CHUNK_BYTES,
        )
        sort_key = xxhash64("text", "toxic").alias("order")
        examples = sample.select(sort_key, bag_udf(col("text")).alias("bag"), "toxic")
        examples = examples.toArrow().sort_by("order")
    return _fit_classifier(subwords, examples, dimensions, epochs, seed)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label computed over each row's full ``text``.

    Existing columns with those names are replaced. Rows are scored independently, without a
    shuffle, so duplicates are preserved. A null or empty text is scored from the model's bias
    alone. A score of 0.5 or higher is predicted toxic.
    """
    scored = documents.withColumn(
        "score", model.scorer(documents.sparkSession)(col("text"))
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that the model predicts to be toxic, leaving the rest unchanged."""
    return documents.where(
        model.scorer(documents.sparkSession)(col("text")) < THRESHOLD
    )
