"""Score documents by how much better a target model predicts them than a background model.

Implements Moore-Lewis cross-entropy difference. Both models are word bigram models with a shared
vocabulary, and each is smoothed towards its own unigram distribution in the same way::

    P(word | previous) = (count(previous, word) + prior * P(word)) / (count(previous) + prior)

The background model uses the whole corpus, with counts scaled down to the size of the target.
Bigram counts are leave-one-out, so a document gets no advantage from being in the target.
Documents outside the training data are scored with the full counts.

The vocabulary contains every word that occurs at least twice, regardless of corpus size. All other
words map to one unknown token, which estimates the probability of new words. Bigrams are not pruned.

A token's loss is its unseen-bigram loss minus a *gain* derived from the bigram's count. The first
term needs only per-word tables. Frequent words and the gains of frequent bigrams are broadcast,
since they are few and would be hot keys in a join; the rest stay distributed and are joined.
One row per bigram would be several times larger than the text, so keys are shuffled in buckets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_set,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gavel.llm.batches import map_batches, map_text_batches
from gavel.llm.corpus import flag_documents_by_id
from gavel.llm.model_files import get_current_version, read_arrays, write_arrays
from gavel.llm.texts import Runs, lengths_to_offsets, chunk_by_size, words
from gavel.runtime import (
    estimate_size_bytes,
    materialize_and_clean_shuffle,
    get_shuffle_partitions,
    create_small_df,
)
from gavel.sources.folders import Folder

UNKNOWN, BOUNDARY, FIRST_WORD = range(3)
MIN_WORD_COUNT = 2
# Target model gains for tokens outside and inside the target set, then the background model gain.
GAIN_COLUMNS = ("outside_gain", "inside_gain", "background_gain")

_COUNTS_SCHEMA = "key long, n_target long, n_all long"
_RARE_WORDS_SCHEMA = f"{_COUNTS_SCHEMA}, token long"
_ENCODED_SCHEMA = (
    "doc_id long, in_target boolean, text binary, target double, background double"
)
_LOSS_TERMS_SCHEMA = "doc_id long, n_tokens long, target double, background double"
_BUCKETED_COUNTS_SCHEMA = (
    "bucket long, key array<long>, n_target array<long>, n_all array<long>"
)
_SHUFFLE_BLOCK_SCHEMA = "bucket long, parcel binary"
_TOKENS_PER_COUNT_BATCH = 1 << 22
_TOKENS_PER_SHUFFLE_BATCH = 1 << 20
_STORED_BYTES_PER_BUCKET = 1 << 21
_DECODED_BATCH_BYTES = 1 << 21
_BUCKETS_PER_TASK = 8
# Keys are reduced modulo this prime first, so a word's bigrams do not all land in one bucket.
_BUCKET_PRIME = 2**31 - 1
# ``monotonically_increasing_id`` stores the row index in these low bits and the partition id above.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class LanguageModelConfig:
    """Settings shared by the target and background models.

    Words with a corpus share of at least ``min_word_share`` and bigrams with at least
    ``broadcast_share`` are broadcast, giving at most 1 / share entries each. Neither affects scores.
    """

    min_word_share: float = 1e-6
    prior: float = 1000.0
    broadcast_share: float = 5e-7


@dataclass(frozen=True)
class MatchedModels:
    """Counts for both models: broadcast for frequent words, distributed for rare words and bigrams."""

    modelling: LanguageModelConfig
    unigrams: Broadcast
    rare_words: DataFrame
    bigrams: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MatchedModels":
        """Load the latest fully written version of the models from a folder."""
        version = get_current_version(spark, folder)
        arrays = read_arrays(version)
        hashes = arrays.pop("vocabulary")
        counts = arrays.pop("counts")
        unigrams = _UnigramModel(
            hashes, counts, arrays["prior"], *arrays.pop("rare_totals", ())
        )
        rare_words = create_small_df(spark, [], StructType.fromDDL(_RARE_WORDS_SCHEMA))
        if unigrams.size > unigrams.first_rare:
            rare_words = spark.read.schema(_RARE_WORDS_SCHEMA).parquet(
                (version / "rare_words").path
            )
        bigrams = spark.read.schema(_COUNTS_SCHEMA).parquet((version / "bigrams").path)
        return cls(
            LanguageModelConfig(**arrays),
            spark.sparkContext.broadcast(unigrams),
            rare_words,
            bigrams,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the models as a new version in the folder."""
        unigrams = self.unigrams.value
        arrays = {
            "vocabulary": unigrams.vocabulary.to_numpy(),
            "counts": unigrams.counts,
        }
        arrays["rare_totals"] = unigrams.rare_totals

        def write_version(version: Folder) -> None:
            self.rare_words.write.parquet((version / "rare_words").path)
            self.bigrams.write.parquet((version / "bigrams").path)
            write_arrays(version, arrays | asdict(self.modelling))

        Folder(spark, folder).add_version(write_version)


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_tokens``, both models' losses and their difference.

    The target model is trained on the documents listed in ``target_ids``. ``target_loss`` and
    ``background_loss`` are in bits per token. ``score`` is their difference; a lower score means
    the document is more similar to the target.

    Tokens are the unnormalized words of the full text plus an end token; a null or empty text has
    only the end token. Rows with the same id, including null, are scored as one document. Null,
    duplicate and unknown target ids are ignored. With an empty target the two models are identical
    and every score is 0. Empty input gives empty output, and other columns are ignored.
    """
    texts = flag_documents_by_id(_select_texts(documents), target_ids, "in_target")
    return _score_encoded(*_fit(texts, config), left_out=1)


def fit_matched_models(
    documents: DataFrame,
    target_ids: DataFrame,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> MatchedModels:
    """Fit the ``cross_entropy_difference`` models once for reuse on other documents."""
    _, models = _fit(
        flag_documents_by_id(_select_texts(documents), target_ids, "in_target"), config
    )
    return replace(models, bigrams=materialize_and_clean_shuffle(models.bigrams))


def score_new_documents(documents: DataFrame, models: MatchedModels) -> DataFrame:
    """Compute ``cross_entropy_difference`` scores for documents outside the training data.

    Edge cases are handled the same way. Each document is scored independently, so scores are
    comparable across batches and duplicates do not inflate each other's likelihood.
    """
    texts = _select_texts(documents).withColumn("in_target", lit(False))
    return _score_encoded(
        _encode_texts(texts, models.unigrams, models.rare_words), models, left_out=0
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), "text")


def _fit(
    texts: DataFrame, config: LanguageModelConfig
) -> tuple[DataFrame, MatchedModels]:
    """Return the encoded texts and the models fitted on them."""
    unigram_model, rare_words = _fit_unigrams(texts, config)
    unigrams = texts.sparkSession.sparkContext.broadcast(unigram_model)
    encoded = _encode_texts(texts, unigrams, rare_words)
    bigrams = _count_keys(encoded, lambda batch: unigrams.value.bigrams(batch))
    return encoded, MatchedModels(config, unigrams, rare_words, bigrams)


def _encode_texts(
    texts: DataFrame, unigrams: Broadcast, rare_words: DataFrame
) -> DataFrame:
    """Materialize each ``text`` as token ids, with its unseen-bigram loss under both models."""
    # Digest collisions are harmless: a text just receives extra rare words that it does not use.
    texts = texts.withColumn("digest", xxhash64("doc_id", "text"))
    lookup_keys = map_text_batches(
        texts.select("digest", "text"),
        partial(_extract_rare_words, unigrams),
        "digest long, key long",
    )
    rare_words_per_text = (
        lookup_keys.join(rare_words, "key")
        .repartition("digest")
        .groupBy("digest")
        .agg(
            collect_set(struct("key", "token", "n_target", "n_all")).alias("rare_words")
        )
    )
    enriched = texts.join(rare_words_per_text, "digest", "left")
    return materialize_and_clean_shuffle(
        map_text_batches(enriched, partial(_encode_batches, unigrams), _ENCODED_SCHEMA)
    )


def _score_encoded(
    encoded: DataFrame, models: MatchedModels, left_out: int
) -> DataFrame:
    """Compute per-document losses, subtracting ``left_out`` occurrences from each bigram count."""
    spark = encoded.sparkSession
    unigrams = models.unigrams
    # A bigram has no gain once its only occurrence is left out.
    counts = _with_word_counts(models.bigrams.where(col("n_all") > left_out), models)
    schema = ", ".join(
        ["key long, n_all long", *(f"{name} float" for name in GAIN_COLUMNS)]
    )
    gains = map_batches(counts, partial(_compute_gains, unigrams, left_out), schema)
    gains = materialize_and_clean_shuffle(gains)
    is_frequent = (
        col("n_all") >= unigrams.value.n_tokens * models.modelling.broadcast_share
    )
    gain_table = _GainTable(gains.where(is_frequent).drop("n_all").toArrow())
    frequent_gains = spark.sparkContext.broadcast(gain_table)

    stored_bytes = max(estimate_size_bytes(encoded), estimate_size_bytes(gains))
    n_buckets = max(
        get_shuffle_partitions(spark), stored_bytes // _STORED_BYTES_PER_BUCKET
    )
    blocks = map_text_batches(
        encoded,
        partial(_extract_rare_bigrams, unigrams, frequent_gains, n_buckets),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    rare_gains = gains.where(~is_frequent).select("key", *GAIN_COLUMNS)
    rare_gains = rare_gains.withColumn("bucket", _get_bucket(col("key"), n_buckets))
    by_bucket = rare_gains.unionByName(blocks, allowMissingColumns=True).repartition(
        "bucket"
    )
    by_bucket = by_bucket.sortWithinPartitions(
        expr("2 * bucket + int(parcel IS NOT NULL)")
    )
    totals = (
        map_text_batches(
            encoded,
            partial(_compute_loss_terms, unigrams, frequent_gains),
            _LOSS_TERMS_SCHEMA,
        )
        .union(map_batches(by_bucket, _compute_rare_loss_terms, _LOSS_TERMS_SCHEMA))
        .groupBy("doc_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_tokens", "target", "background"))
        )
    )
    return totals.selectExpr(
        "doc_id",
        "n_tokens",
        "target / n_tokens AS target_loss",
        "background / n_tokens AS background_loss",
        "(target - background) / n_tokens AS score",
    )


def _with_word_counts(bigrams: DataFrame, models: MatchedModels) -> DataFrame:
    """Add the counts of each bigram's second word if that word is rare, and zeros otherwise."""
    unigrams = models.unigrams.value
    second_word = col("key") % unigrams.size
    # Negative join keys match no word; deriving them from the bigram key avoids skew.
    join_key = when(second_word >= unigrams.first_rare, second_word).otherwise(
        -1 - col("key")
    )
    rare_counts = models.rare_words.selectExpr(
        "token", "n_target AS word_target", "n_all AS word_all"
    )
    return (
        bigrams.withColumn("token", join_key)
        .join(rare_counts, "token", "left")
        .drop("token")
        .fillna(0)
    )


class _UnigramModel:
    """Frequent words and their counts. Arrays have a target row and a background row.

    For rare words, whose token ids start at ``first_rare``, only the number of distinct words and
    their total counts are stored.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        prior: float,
        n_rare: int = 0,
        rare_in_target: int = 0,
        rare_in_all: int = 0,
    ):
        self.vocabulary = pd.Index(hashes)
        self.counts = counts
        self._prior = prior
        self.rare_totals = (n_rare, rare_in_target, rare_in_all)
        self.first_rare = counts.shape[1]
        self.size = self.first_rare + int(n_rare)
        if self.size**2 > 2**63:
            raise OverflowError(
                f"Pairs of {self.size} different words do not fit a 64-bit key."
            )
        self._n_target, self.n_tokens = (
            counts.sum(axis=1) + self.rare_totals[1:]
        ).tolist()
        self._scale = self._n_target / max(self.n_tokens, 1)
        self._losses = self._unseen_losses(counts)

    def encode(
        self, texts: pa.Array, rare_words: pa.StructArray
    ) -> tuple[Runs, np.ndarray]:
        """Return each text's boundary-terminated token ids and its unseen-bigram losses in bits."""
        hashes = words(texts)
        keys = hashes.values.view(np.int64)
        indices = self.vocabulary.get_indexer(keys)
        tokens = np.where(indices < 0, UNKNOWN, indices + FIRST_WORD)
        losses = self._losses.take(tokens, axis=1)

        rare_keys, rare_tokens, *counts = (
            field.to_numpy() for field in rare_words.flatten()
        )
        rare_keys, first_indices = np.unique(rare_keys, return_index=True)
        unmatched = np.flatnonzero(indices < 0)
        rare_indices = pd.Index(rare_keys).get_indexer(keys[unmatched])
        rare_positions = unmatched[rare_indices >= 0]
        rare_rows = first_indices[rare_indices[rare_indices >= 0]]
        tokens[rare_positions] = rare_tokens[rare_rows]
        losses[:, rare_positions] = self._unseen_losses(
            np.stack(counts).take(rare_rows, axis=1)
        )

        ends = hashes.offsets[1:]
        offsets = lengths_to_offsets(hashes.lengths + 1)
        tokens = np.insert(tokens.astype(np.uint32), ends, BOUNDARY)
        losses = np.insert(losses, ends, self._losses[:, [BOUNDARY]], axis=1)
        return Runs(tokens, offsets), np.add.reduceat(losses, offsets[:-1], axis=1)

    def bigrams(self, encoded: pa.Array) -> Runs:
        """Return a key per (previous, current) token pair; each text starts and ends at a boundary."""
        texts = encoded.to_pylist()
        tokens = np.frombuffer(b"".join(texts), np.uint32)
        offsets = lengths_to_offsets([len(text) // tokens.itemsize for text in texts])
        return Runs(np.roll(tokens, 1).astype(np.int64) * self.size + tokens, offsets)

    def gains(
        self,
        keys: np.ndarray,
        n_target: np.ndarray,
        n_all: np.ndarray,
        word_target: np.ndarray,
        word_all: np.ndarray,
        left_out: int,
    ) -> np.ndarray:
        """Compute the ``GAIN_COLUMNS`` values, in bits, from bigram and rare-word counts."""
        inside_counts = np.maximum(n_target - left_out, 0)
        adjusted_counts = np.stack(
            [n_target, inside_counts, (n_all - left_out) * self._scale]
        )
        second_word = keys % self.size
        frequent_counts = self.counts.take(second_word, axis=1, mode="clip")
        prior_mass = self._mass(
            np.where(
                second_word < self.first_rare, frequent_counts, [word_target, word_all]
            )
        )
        return (np.log1p(adjusted_counts / prior_mass[[0, 0, 1]]) / math.log(2)).astype(
            np.float32
        )

    def _mass(self, counts: np.ndarray) -> np.ndarray:
        return (
            self._prior
            * (counts * [[1], [self._scale]] + 1)
            / (self._n_target + self.size)
        )

    def _unseen_losses(self, counts: np.ndarray) -> np.ndarray:
        """Return each token's unseen-bigram loss: its context term plus its predicted-word term."""
        return np.log2(
            (counts * [[1], [self._scale]] + self._prior) / self._mass(counts)
        )


class _GainTable:
    """Lookup table of bigram gains, with a trailing column of zeros for missing keys."""

    def __init__(self, table: pa.Table):
        self.keys = pd.Index(table["key"].to_numpy())
        self.gains = np.pad(
            np.stack([table[name].to_numpy() for name in GAIN_COLUMNS]),
            ((0, 0), (0, 1)),
        )


def _fit_unigrams(
    texts: DataFrame, config: LanguageModelConfig
) -> tuple[_UnigramModel, DataFrame]:
    """Return a unigram model of the frequent words and a DataFrame of the remaining vocabulary."""
    counts = materialize_and_clean_shuffle(_count_keys(texts, words))
    sum_exprs = ("nvl(sum(n_target), 0)", "nvl(sum(n_all), 0)")
    n_words = counts.selectExpr(*sum_exprs).first()
    n_texts = texts.selectExpr("count_if(in_target)", "count(*)").first()
    vocabulary = counts.where(col("n_all") >= MIN_WORD_COUNT)
    is_frequent = col("n_all") >= n_words[1] * config.min_word_share
    frequent_words = vocabulary.where(is_frequent).toArrow().sort_by("key")
    rare_words = vocabulary.where(~is_frequent)
    n_rare, *rare_totals = rare_words.selectExpr("count(*)", *sum_exprs).first()
    frequent_counts = np.stack(
        [frequent_words["n_target"].to_numpy(), frequent_words["n_all"].to_numpy()]
    )
    token_counts = np.column_stack(
        [
            np.array(n_words) - frequent_counts.sum(axis=1) - rare_totals,
            n_texts,
            frequent_counts,
        ]
    )
    unigrams = _UnigramModel(
        frequent_words["key"].to_numpy(),
        token_counts,
        config.prior,
        n_rare,
        *rare_totals,
    )
    return unigrams, _assign_token_ids(rare_words, unigrams.first_rare)


def _assign_token_ids(df: DataFrame, start_id: int) -> DataFrame:
    """Add consecutive ``token`` ids from ``start_id``, collecting only the partition sizes."""
    materialized = materialize_and_clean_shuffle(
        df.withColumn("token", monotonically_increasing_id())
    )
    materialized = materialized.withColumn("part", shiftright("token", _ROW_INDEX_BITS))
    offsets = []
    for partition_id, n_rows in sorted(materialized.groupBy("part").count().collect()):
        offsets.append((partition_id, start_id - (partition_id << _ROW_INDEX_BITS)))
        start_id += n_rows
    offsets = create_small_df(
        df.sparkSession, offsets, StructType.fromDDL("part long, shift long")
    )
    with_offsets = materialized.join(broadcast(offsets), "part")
    return with_offsets.selectExpr(*df.columns, "token + shift AS token")


def _count_keys(texts: DataFrame, extract_keys) -> DataFrame:
    """Count the occurrences of each key in the target and in all texts."""
    n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_keys, target_keys = [], []
        for batch in batches:
            keys = extract_keys(batch["text"])
            all_keys.append(keys.values.view(np.int64))
            target_keys.append(
                all_keys[-1][_repeat_per_token(batch["in_target"], keys)]
            )
            if sum(map(len, all_keys)) >= _TOKENS_PER_COUNT_BATCH:
                yield from _build_bucketed_counts(all_keys, target_keys, n_buckets)
                all_keys, target_keys = [], []
        if all_keys:
            yield from _build_bucketed_counts(all_keys, target_keys, n_buckets)

    sum_exprs = (F.sum(name).alias(name) for name in ("n_target", "n_all"))
    # Tasks pre-aggregate their keys, so repartition first to skip Spark's map-side aggregation.
    buckets = map_text_batches(
        texts, count_partition, _BUCKETED_COUNTS_SCHEMA
    ).repartition("bucket")
    partial_counts = buckets.select(
        "bucket", inline_outer(arrays_zip("key", "n_target", "n_all"))
    )
    return partial_counts.groupBy("bucket", "key").agg(*sum_exprs).drop("bucket")


def _build_bucketed_counts(
    all_key_arrays: list[np.ndarray],
    target_key_arrays: list[np.ndarray],
    n_buckets: int,
) -> Iterable[pa.RecordBatch]:
    keys, n_all = np.unique(np.concatenate(all_key_arrays), return_counts=True)
    target_keys, target_counts = np.unique(
        np.concatenate(target_key_arrays), return_counts=True
    )
    n_target = np.zeros_like(n_all)
    n_target[np.searchsorted(keys, target_keys)] = target_counts
    for bucket, indices in _group_by_bucket(keys, n_buckets):
        offsets = lengths_to_offsets([len(indices)])
        list_columns = (
            Runs(values[indices], offsets).to_lists()
            for values in (keys, n_target, n_all)
        )
        yield pa.record_batch(
            [pa.array([bucket]), *list_columns], ["bucket", "key", "n_target", "n_all"]
        )


def _get_bucket(keys, n_buckets: int):
    """Return the bucket of each key in a NumPy array or Spark column."""
    return keys % _BUCKET_PRIME % n_buckets


def _group_by_bucket(
    keys: np.ndarray, n_buckets: int
) -> Iterable[tuple[int, np.ndarray]]:
    """Return each non-empty bucket with the indices of its keys in ascending order."""
    buckets = _get_bucket(keys, n_buckets).astype(np.min_scalar_type(n_buckets))
    sizes = np.bincount(buckets)
    non_empty = np.flatnonzero(sizes)
    return zip(
        non_empty.tolist(),
        np.split(buckets.argsort(kind="stable"), sizes[non_empty].cumsum()),
    )


def _repeat_per_token(flags: pa.Array, tokens: Runs) -> np.ndarray:
    return np.repeat(flags.to_numpy(zero_copy_only=False), tokens.lengths)


def _extract_rare_words(
    unigrams: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per occurrence of an infrequent word, with the ``digest`` of its text."""
    for batch in batches:
        hashes = words(batch["text"])
        indices = unigrams.value.vocabulary.get_indexer(hashes.values.view(np.int64))
        rare_hashes = hashes.where(indices < 0)
        digests = batch["digest"].take(rare_hashes.owners())
        yield pa.record_batch(
            {"digest": digests, "key": rare_hashes.values.view(np.int64)}
        )


def _encode_batches(
    unigrams: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, losses = unigrams.value.encode(
            batch["text"], batch["rare_words"].flatten()
        )
        columns = [batch["doc_id"], batch["in_target"], tokens.to_binary(), *losses]
        yield pa.record_batch(
            columns, ["doc_id", "in_target", "text", "target", "background"]
        )


def _compute_gains(
    unigrams: Broadcast, left_out: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gains = unigrams.value.gains(
            *(column.to_numpy() for column in batch.columns), left_out
        )
        yield pa.record_batch(
            [batch["key"], batch["n_all"], *gains], ["key", "n_all", *GAIN_COLUMNS]
        )


def _compute_loss_terms(
    unigrams: Broadcast, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each text's token count and its losses after subtracting frequent-bigram gains."""
    for batch in batches:
        keys = unigrams.value.bigrams(batch["text"])
        indices = frequent.value.keys.get_indexer(keys.values)
        outside, inside, background = frequent.value.gains.take(indices, axis=1)
        gains = [
            np.where(_repeat_per_token(batch["in_target"], keys), inside, outside),
            background,
        ]
        losses = np.stack([batch["target"].to_numpy(), batch["background"].to_numpy()])
        losses -= np.add.reduceat(gains, keys.offsets[:-1], axis=1, dtype=np.float64)
        columns = [batch["doc_id"], keys.lengths.astype(np.int64), *losses]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "target", "background"])


def _extract_rare_bigrams(
    unigrams: Broadcast,
    frequent: Broadcast,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit every rare-bigram occurrence with its document id, packed into shuffle blocks."""
    buffer = []
    for batch in batches:
        keys = unigrams.value.bigrams(batch["text"])
        rare_keys = keys.where(frequent.value.keys.get_indexer(keys.values) < 0)
        fields = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
            batch["in_target"],
        )
        doc_metadata = np.stack(
            [field.to_numpy(zero_copy_only=False) for field in fields]
        )
        buffer.append(
            np.vstack(
                [rare_keys.values, doc_metadata.repeat(rare_keys.lengths, axis=1)]
            )
        )
        if sum(chunk.shape[1] for chunk in buffer) >= _TOKENS_PER_SHUFFLE_BATCH:
            yield from _serialize_shuffle_blocks(np.hstack(buffer), n_buckets)
            buffer = []
    if buffer:
        yield from _serialize_shuffle_blocks(np.hstack(buffer), n_buckets)


def _serialize_shuffle_blocks(
    occurrences: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Serialize one block per bucket, grouping bytes by significance for better compression."""
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = {}
    for bucket, indices in _group_by_bucket(occurrences[0], n_buckets):
        byte_matrix = occurrences.take(indices, axis=1).view(np.uint8).reshape(-1, 8)
        blocks[bucket] = compressor.compress(np.ascontiguousarray(byte_matrix.T))
    if blocks:
        yield pa.record_batch({"bucket": list(blocks), "parcel": list(blocks.values())})


def _deserialize_shuffle_block(block: bytes) -> np.ndarray:
    """Decode a block into four rows: keys, document ids, null-id flags and in-target flags."""
    byte_matrix = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(byte_matrix.T).view(np.int64).reshape(4, -1)


def _compute_rare_loss_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash join rows sorted by bucket: buffer its gains, which sort first, then stream its blocks."""
    segments = (
        segment for batch in batches for segment in _split_at_bucket_boundaries(batch)
    )
    for _, bucket_segments in groupby(
        segments, lambda segment: segment["bucket"][0].as_py()
    ):
        gain_batches, gain_table = [], None
        for segment in bucket_segments:
            n_gains = segment["parcel"].null_count
            if gain_table is None:
                gain_batches.append(segment[:n_gains])
            if blocks := segment["parcel"][n_gains:].to_pylist():
                gain_table = gain_table or _GainTable(
                    pa.Table.from_batches(gain_batches)
                )
                sizes = np.array(
                    [zstandard.frame_content_size(block) for block in blocks]
                )
                for chunk in chunk_by_size(sizes, _DECODED_BATCH_BYTES):
                    yield _lookup_gains(
                        gain_table,
                        *np.hstack(
                            [
                                _deserialize_shuffle_block(block)
                                for block in blocks[chunk]
                            ]
                        ),
                    )


def _split_at_bucket_boundaries(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    boundaries = np.flatnonzero(
        np.diff(batch["bucket"].to_numpy(), prepend=-1, append=-1)
    )
    return [batch[start:end] for start, end in pairwise(boundaries.tolist())]


def _lookup_gains(
    gain_table: _GainTable,
    keys: np.ndarray,
    doc_ids: np.ndarray,
    is_null_id: np.ndarray,
    in_target: np.ndarray,
) -> pa.RecordBatch:
    """Return the gains of each bigram occurrence as negative loss terms for its document."""
    gains = gain_table.gains.take(gain_table.keys.get_indexer(keys), axis=1)
    outside, inside, background = gains.astype(np.float64)
    doc_columns = {
        "doc_id": pa.array(doc_ids, mask=is_null_id.astype(bool)),
        "n_tokens": np.zeros_like(doc_ids),
    }
    loss_columns = {
        "target": -np.where(in_target, inside, outside),
        "background": -background,
    }
    return pa.record_batch(doc_columns | loss_columns)
