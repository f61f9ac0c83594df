"""Language identification for documents, including the share of each language in mixed texts.

Each language is modelled as a distribution over the byte n-grams of lower-cased words. A document
is split into short spans, each assumed to be monolingual, and its language proportions are fitted
by maximum likelihood. A language is added only if its log-likelihood gain exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gavel.llm.batches import (
    map_text_batches,
    make_struct_array,
    make_text_udf,
    with_struct_fields,
)
from gavel.llm.mixtures import select_mixtures, sum_by_text
from gavel.llm.model_files import get_current_version, read_arrays, write_arrays
from gavel.llm.texts import SPACE, Runs, normalize_texts, lengths_to_offsets
from gavel.sources.folders import Folder

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

NGRAM_BYTES = (2, 4)
BUCKET_BITS = 17
SPAN_BYTES = 32
# Pseudo-count, in n-grams, for smoothing each language towards the average distribution.
SMOOTHING = 1000.0
# Cap on the log-likelihood a language can lose on one span, which may be a name or an address.
MAX_SPAN_NATS = 12.0

_NUM_BUCKETS = 1 << BUCKET_BITS
_PACKED_SPACES = np.uint32(int.from_bytes(b"    "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and log-probabilities indexed by n-gram size, hash bucket and language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty_nats: float = 8.0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the latest complete version of the model from ``folder``."""
        arrays = read_arrays(get_current_version(spark, folder))
        return cls(tuple(arrays.pop("languages").tolist()), **arrays)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``."""
        Folder(spark, folder).add_version(
            lambda version: write_arrays(version, asdict(self))
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a ``PREDICTION_SCHEMA`` struct for each text."""
        has_letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        valid_indices = np.flatnonzero(
            has_letters.to_numpy(zero_copy_only=False) & bool(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        if len(valid_indices):
            shares[valid_indices, :-1], scores[valid_indices] = self._infer(
                texts.take(valid_indices)
            )

        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        is_present = sorted_shares > 0
        return make_struct_array(
            lang_pred=labels.take(
                np.where(is_present[:, 0], order[:, 0], len(self.languages))
            ),
            score=scores,
            languages=pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(is_present.sum(axis=1)), pa.int32()),
                make_struct_array(
                    lang=labels.take(order[is_present]), share=sorted_shares[is_present]
                ),
            ),
        )

    def _infer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padded = _pad_to_spans(texts)
        n_spans = padded.lengths // SPAN_BYTES
        span_scores = np.zeros((n_spans.sum(), len(self.languages)), np.float32)
        for log_probs, buckets in zip(
            self.log_probabilities, _buckets(padded), strict=True
        ):
            for column in buckets.reshape(-1, SPAN_BYTES).T:
                span_scores += log_probs.take(column, axis=0)
        # Rescale the log-likelihoods because overlapping n-grams count each byte several times.
        span_scores = np.ascontiguousarray(span_scores.T) / sum(NGRAM_BYTES)
        span_scores = np.maximum(span_scores - span_scores.max(axis=0), -MAX_SPAN_NATS)

        shares = select_mixtures(
            span_scores, n_spans, self.penalty_nats + np.log(n_spans) / 2
        )
        text_scores = sum_by_text(span_scores, n_spans)
        confidence = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
        is_mixed = np.count_nonzero(shares, axis=0) > 1
        return shares.T, np.where(is_mixed, shares.max(axis=0), confidence).clip(0, 1)


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a model on the full ``text`` of all rows with a non-null ``lang`` and ``text``.

    N-gram counts are pre-aggregated in each task, so a dominant language does not cause skew. The
    model takes one megabyte per language, regardless of corpus size.
    """
    labelled_df = documents.select(col("lang").cast("string"), "text").dropna()
    counts = (
        map_text_batches(
            labelled_df, _count_ngrams, "lang string, cell long, count long"
        )
        .groupBy("lang", "cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts["lang"].unique().sort()
    table = np.zeros((len(NGRAM_BYTES) * _NUM_BUCKETS, len(languages)))
    lang_indices = pc.index_in(counts["lang"], languages).to_numpy()
    table[counts["cell"].to_numpy(), lang_indices] = counts["count"].to_numpy()

    table = table.reshape(len(NGRAM_BYTES), _NUM_BUCKETS, len(languages))
    totals = table.sum(axis=1, keepdims=True)
    prior = ((table / totals).sum(axis=2, keepdims=True) + 1 / _NUM_BUCKETS) / (
        len(languages) + 1
    )
    log_probabilities = np.log((table + SMOOTHING * prior) / (totals + SMOOTHING))
    # Ignore unseen n-grams, which would otherwise favour the language with the least training data.
    log_probabilities[~table.any(axis=2)] = 0
    return LanguageModel(
        tuple(languages.to_pylist()), log_probabilities.astype(np.float32)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's main language ``lang_pred``, its ``score``, and all detected ``languages``.

    The score is the main language's share for a mixed text, and its probability for a monolingual
    text. Ties are broken alphabetically.

    Texts are never truncated. Null texts and texts without letters are labelled ``und`` with a score
    of 0, as are all texts if the model has no languages. Predictions depend only on the text, not
    the id. Existing output columns are overwritten, and empty input gives an empty result.
    """
    return with_struct_fields(documents, _predict_language(documents, model))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose main language scores at least ``min_score``, preserving all columns.

    This drops texts without letters and texts with no dominant language. If the model has no
    languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.where(col("text").rlike(r"\p{L}"))
    return documents.where(_predict_language(documents, model)["score"] >= min_score)


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        lambda texts: broadcast_model.value.predict(texts), PREDICTION_SCHEMA
    )("text")


def _pad_to_spans(texts: pa.Array) -> Runs:
    """Normalize each text and pad both ends with spaces to a whole number of spans."""
    normalized = normalize_texts(texts, digits=False)
    offsets = lengths_to_offsets(
        -(-(normalized.lengths + max(NGRAM_BYTES)) // SPAN_BYTES) * SPAN_BYTES
    )
    values = np.full(offsets[-1] + max(NGRAM_BYTES), SPACE, np.uint8)
    for start, text_bytes in zip(offsets.tolist(), normalized, strict=False):
        values[start + 1 : start + 1 + len(text_bytes)] = text_bytes
    return Runs(values, offsets)


def _buckets(padded: Runs) -> Iterator[np.ndarray]:
    """Yield the hash bucket at each byte offset, per n-gram size. Blank n-grams map to bucket 0."""
    windows = (
        np.ndarray(padded.offsets[-1], "<u4", padded.values, strides=(1,))
        ^ _PACKED_SPACES
    )
    # Mask the last n-grams of the padding, which would overlap the next text.
    windows[padded.offsets[1:, None] - np.arange(1, max(NGRAM_BYTES))] = 0
    for size in NGRAM_BYTES:
        yield (
            (windows & np.uint32(256**size - 1)) * _HASH_MULTIPLIER >> 32 - BUCKET_BITS
        ).view(np.int32)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros((len(NGRAM_BYTES), _NUM_BUCKETS), np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            padded = _pad_to_spans(batch["text"].filter(pc.equal(batch["lang"], lang)))
            for bucket_counts, buckets in zip(
                counts[lang.as_py()], _buckets(padded), strict=True
            ):
                np.add.at(bucket_counts, buckets, 1)
    for lang, table in counts.items():
        table[:, 0] = 0
        cells = np.flatnonzero(table)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(cells)),
                "cell": cells,
                "count": table.take(cells),
            }
        )
