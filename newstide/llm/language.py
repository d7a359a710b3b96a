"""Language identification for multilingual texts (based on Lui, Lau and Baldwin, 2014).

Per-language word likelihoods are computed from character n-grams. Each text is modelled as a
mixture of languages, with weights estimated by expectation-maximisation (EM). The predicted
languages are the subset with the highest likelihood after a per-component penalty. An extra
background component, uniform over n-grams, accounts for words in languages unseen in training.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newstide.llm.batches import (
    CHUNK_BYTES,
    Spelling,
    TextFunction,
    sizes_to_offsets,
    to_list_array,
    configure_workers,
    segment_sums,
    iter_chunk_slices,
    split_words,
    make_text_udf,
    sanitize_text,
)

UNDETERMINED = "und"
NGRAM_LENGTHS = range(1, 5)
BUCKET_BITS = 17
MAX_LANGUAGES = 256

_BUCKETS = 1 << BUCKET_BITS
# Fraction of each language's probability mass spread uniformly to cover unseen n-grams.
_SMOOTHING = 0.01
# Overlapping n-grams are correlated, so down-weight each one to avoid double counting.
_NGRAM_WEIGHT = 1 / len(NGRAM_LENGTHS)
# Any word may be a name or loanword, so cap its log odds against a language (in nats).
_MAX_WORD_LOG_ODDS = 8.0
_COMPONENT_PENALTY = 8.0
_TOLERANCE = 1e-3
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def fit_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's mixture weights with EM and return them with their log likelihood.

    ``likelihoods`` has shape (components, words), with texts concatenated and their lengths in
    ``word_counts``. ``initial_weights`` has shape (components, texts); a zero weight stays zero.
    Convergence is checked per text, so results do not depend on the other texts in the batch.
    """
    weights = initial_weights / initial_weights.sum(axis=0)
    scores = np.zeros(len(word_counts))
    active = np.arange(len(word_counts))
    while len(active):
        offsets = sizes_to_offsets(word_counts)
        joint = likelihoods * np.repeat(
            weights[:, active].astype(np.float32), word_counts, axis=1
        )
        marginals = joint.sum(axis=0)
        scores[active] = segment_sums(np.log(marginals), offsets, np.float64)
        updated = segment_sums(joint / marginals, offsets, np.float64)
        updated /= updated.sum(axis=0)
        unconverged = np.abs(updated - weights[:, active]).max(axis=0) > _TOLERANCE
        weights[:, active] = updated
        if not unconverged.all():
            likelihoods = likelihoods.compress(
                np.repeat(unconverged, word_counts), axis=1
            )
            active = active[unconverged]
            word_counts = word_counts[unconverged]
    return weights, scores


def select_mixtures(log_likelihoods: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return each text's weights over its best subset of components, with zero for the rest.

    Components are added in descending order of their weight in the full mixture. The full
    mixture's likelihood is an upper bound for any subset, so a subset size is tried only for texts
    where that bound, minus the penalty, exceeds the best score so far.
    """
    n_components = len(log_likelihoods)
    likelihoods = np.exp(log_likelihoods)
    single_scores = segment_sums(
        log_likelihoods, sizes_to_offsets(word_counts), np.float64
    )
    best_weights = np.eye(n_components)[:, single_scores.argmax(axis=0)]
    best_scores = single_scores.max(axis=0)
    full_weights, full_scores = fit_mixtures(
        likelihoods, word_counts, best_weights + 0.1 / n_components
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    penalty = _COMPONENT_PENALTY + 0.5 * np.log(word_counts)
    for n_extra in range(1, n_components):
        can_improve = full_scores - n_extra * penalty > best_scores
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        weights, scores = fit_mixtures(
            active_likelihoods,
            word_counts[can_improve],
            (full_weights * (ranks <= n_extra))[:, can_improve],
        )
        scores -= n_extra * penalty[can_improve]
        is_better = scores > best_scores[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        best_weights[:, improved], best_scores[improved] = (
            weights[:, is_better],
            scores[is_better],
        )
    return best_weights


@dataclass(frozen=True)
class LanguageModel:
    """Log probability ratios to uniform for each n-gram bucket of the sorted ``languages``."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def _word_evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (components, words) log likelihoods and word counts, for words with a letter."""
        words = split_words(texts)
        log_likelihoods = np.zeros((len(self.languages) + 1, len(words.distinct)))
        has_letter = np.zeros(len(words.distinct), bool)
        for word_indices, buckets in Spelling.of(words.distinct).ngrams(
            NGRAM_LENGTHS, BUCKET_BITS
        ):
            has_letter[word_indices] = True
            for row, ratios in zip(log_likelihoods, self.log_ratios):
                row += _NGRAM_WEIGHT * np.bincount(
                    word_indices, ratios[buckets], len(row)
                )
        log_likelihoods = np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0), -_MAX_WORD_LOG_ODDS
        )
        words = words.only(has_letter)
        return log_likelihoods.astype(np.float32).take(words.codes, axis=1), np.diff(
            words.bounds
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return a ``lang_pred, score, languages`` struct for each text."""
        log_likelihoods, word_counts = self._word_evidence(texts)
        n_languages = len(self.languages)
        non_empty = np.flatnonzero(word_counts)
        shares = np.zeros((len(texts), n_languages + 1))
        predictions = np.full(len(texts), n_languages)
        if n_languages and len(non_empty):
            shares[non_empty, :n_languages] = select_mixtures(
                log_likelihoods, word_counts[non_empty]
            )[:n_languages].T
            nearest = segment_sums(
                log_likelihoods[:n_languages], sizes_to_offsets(word_counts), np.float64
            ).argmax(axis=0)
            predictions[non_empty] = np.where(
                shares.any(axis=1), shares.argmax(axis=1), nearest
            )[non_empty]
        labels = pa.array([*self.languages, UNDETERMINED])
        rows, lang_indices = np.nonzero(shares)
        lang_indices = lang_indices[np.lexsort([-shares[rows, lang_indices], rows])]
        fields = [labels.take(lang_indices), shares[rows, lang_indices]]
        mixtures = to_list_array(
            pa.StructArray.from_arrays(fields, ["lang", "share"]),
            sizes_to_offsets(np.count_nonzero(shares, axis=1)),
        )
        return pa.StructArray.from_arrays(
            [labels.take(predictions), shares.max(axis=1), mixtures],
            ["lang_pred", "score", "languages"],
        )

    def identifier(self, spark: SparkSession) -> TextFunction:
        """Wrap ``identify`` in a UDF whose chunk size shrinks as the number of languages grows."""
        chunk_bytes = CHUNK_BYTES // (1 + len(self.languages) // 8)
        return make_text_udf(spark, self.identify, _RESULT_SCHEMA, chunk_bytes)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the n-gram ``count`` for each ``lang`` and ``bucket`` present in a partition."""
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = counts_by_lang.setdefault(lang, np.zeros(_BUCKETS))
            for words in (
                split_words(texts[chunk]) for chunk in iter_chunk_slices(texts)
            ):
                word_freqs = np.bincount(words.codes, minlength=len(words.distinct))
                spelling = Spelling.of(words.distinct)
                for word_indices, buckets in spelling.ngrams(
                    NGRAM_LENGTHS, BUCKET_BITS
                ):
                    counts += np.bincount(buckets, word_freqs[word_indices], _BUCKETS)
    for lang, counts in counts_by_lang.items():
        nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
        columns = [
            pa.repeat(lang, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "bucket", "count"])


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model by counting n-grams in the full ``text`` of every row, grouped by ``lang``.

    Rows with a null language or no letters are ignored. The model uses half a megabyte per language
    regardless of corpus size. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    configure_workers(documents.sparkSession)
    labelled = documents.where(col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} languages")
    counts = (
        labelled.select("lang", sanitize_text(col("text")).alias("text"))
        .mapInArrow(_count_ngrams, "lang string, bucket int, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(counts["lang"]).sort()
    lang_indices = pc.index_in(counts["lang"], languages).to_numpy()
    frequencies = np.zeros((len(languages), _BUCKETS), np.float32)
    frequencies[lang_indices, counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    frequencies *= (1 - _SMOOTHING) * _BUCKETS / frequencies.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.to_pylist()), np.log(frequencies + _SMOOTHING))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``languages`` detected in each row's full ``text``, sorted by descending share.

    ``lang_pred`` is the top language and ``score`` is its share of the words; ties are broken
    alphabetically. A text in none of the model's languages gets the nearest one, with score 0. The
    result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    Existing columns with these three names are overwritten, duplicate rows are preserved, and no
    shuffle is needed.
    """
    prediction = model.identifier(documents.sparkSession)(col("text"))
    output_cols = ("lang_pred", "score", "languages")
    return documents.withColumns({name: prediction[name] for name in output_cols})


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose top language is in ``languages`` with a word share of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages.
    """
    prediction = model.identifier(documents.sparkSession)(col("text"))
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return documents.where(is_allowed & (prediction["score"] >= min_score))
