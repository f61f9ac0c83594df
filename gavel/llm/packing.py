"""Bin-packing of documents into training sequences, splitting only those that exceed the capacity.

The packing plan is computed once for the whole corpus from its length histogram, whose size is
bounded by the sequence capacity. Each piece is then assigned a slot by its rank among the pieces
of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gavel.llm.batches import map_text_batches, unique_column_name
from gavel.llm.bin_patterns import BinPattern, pack_histogram
from gavel.llm.texts import Runs, lengths_to_offsets, concat_ranges
from gavel.llm.tokenizing import CHUNK_BYTES, DocumentEncoder
from gavel.runtime import materialize, get_shuffle_partitions, create_small_df

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, "
    "first_sequence long, first_offset long"
)


def split_into_pieces(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize each text and split it into the fewest pieces of at most ``capacity`` tokens.

    Only a document's first piece may be shorter than ``capacity``. Each row has ``doc_id``, the
    ``piece`` index, its ``start`` in the document, its ``length`` and its token ``ids`` as
    little-endian uint32. A null or empty text gives one piece with only the end-of-document token.
    Rows with null or duplicate ids are split like any other, and other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    return map_text_batches(
        texts,
        partial(_encode_and_split, encoder, capacity),
        _PIECES_SCHEMA,
        CHUNK_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, aiming for the fewest sequences.

    Sequences are numbered from 0 and filled without gaps. Pieces require ``doc_id``, ``piece`` and a
    ``length`` from 1 to ``capacity``. Other columns are passed through, and existing output columns
    are overwritten. Pieces of equal length are ordered by id, duplicate rows each get their own
    slot, and empty input gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    # Most pieces may have the same length, so salt the ranking window to avoid skew.
    salt = pmod(xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(spark)))
    row_col = unique_column_name(pieces, "row")
    salted_df = pieces.select("length", salt.alias("part"), struct("*").alias(row_col))
    counts = materialize(salted_df.groupBy("length", "part").count())

    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    patterns = pack_histogram(histogram, capacity)
    slots = create_small_df(
        spark, _generate_slots(patterns), StructType.fromDDL(_SLOTS_SCHEMA)
    )

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = counts.select(
        "length", "part", (running_total - col("count")).alias("base")
    )
    rank_window = Window.partitionBy("length", "part").orderBy(
        f"{row_col}.doc_id", f"{row_col}.piece"
    )
    return (
        salted_df.join(rank_offsets, ["length", "part"])
        .withColumn("rank", col("base") + row_number().over(rank_window) - 1)
        .join(broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            f"{row_col}.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _encode_and_split(
    encoder: DocumentEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids = encoder.encode(batch["text"])
        n_pieces = -(-token_ids.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(token_ids)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = (
            token_ids.lengths[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": Runs(
                    token_ids.values.astype("<u4", copy=False),
                    lengths_to_offsets(lengths),
                ).to_binary(),
            }
        )


def _generate_slots(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Map each length's rank ranges to sequences and offsets. The capacity bounds the row count."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for runs, n_bins in patterns:
        offset = 0
        for length, per_bin in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * n_bins, per_bin, sequence_id, offset
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins
