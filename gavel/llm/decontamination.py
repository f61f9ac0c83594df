"""Find documents that contain a benchmark item or a long excerpt of one, allowing for some edits.

Items are broadcast in size-bounded blocks, so a widely quoted item does not cause task skew. For
each block after the first, only its matches are materialized to the shared folder, and all of those
matches are joined back to the documents once.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from gavel.llm.batches import unique_column_name, make_text_udf
from gavel.llm.passage_search import MATCHES_SCHEMA, PassageIndex, MatchTolerance
from gavel.runtime import materialize

# The index for a block of this size uses over 100 MB per Python worker, mostly for excerpts.
BLOCK_BYTES = 1 << 20
# Each materialized match takes 64 bytes.
MAX_BROADCAST_MATCHES = 250_000
# Word n-grams of this length rarely match by chance.
EXCERPT_WORDS = 13


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
    into: str = "matches",
    excerpt_words: int | None = EXCERPT_WORDS,
) -> DataFrame:
    """Add an array column named ``into`` with the benchmark items found in each row's text.

    ``benchmark`` has ``item_id`` and ``text``. Each match has the ``item_id``, the exact word-level
    edit distance (``edits``), and the ``first_word`` and ``n_words`` of the closest occurrence, with
    ties going to the earliest. Each ``block_bytes`` of item text costs one pass over the documents.

    A text also matches if it contains ``excerpt_words`` consecutive words of an item, or matches an
    item line of at least that length within the tolerance. The result is then the whole item's best
    alignment around that excerpt, counting missing words as edits. Pass None for whole items only.

    Texts are never truncated. Null texts and texts without words, on either side, match nothing.
    Duplicate items count once, and an item without an id is reported with a null id. Each document
    row is searched independently, regardless of its id, and an existing ``into`` column is
    replaced. An empty benchmark gives empty arrays, and empty input gives empty output.
    """
    indexes = _broadcast_indexes(benchmark, tolerance, block_bytes, excerpt_words)
    empty_matches = array().cast(MATCHES_SCHEMA)
    if (first_index := next(indexes, None)) is None:
        return documents.withColumn(into, empty_matches)
    matches = _search_index(first_index)
    if block_matches := [_materialize_matches(documents, index) for index in indexes]:
        documents = _with_matches(documents, block_matches, into)
        matches = concat(coalesce(into, empty_matches), matches)
    return documents.withColumn(into, sort_array(array_distinct(matches)))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    excerpt_words: int | None = EXCERPT_WORDS,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, preserving all input columns."""
    matches_column = unique_column_name(documents, "matches")
    annotated = find_contamination(
        documents,
        benchmark,
        tolerance,
        into=matches_column,
        excerpt_words=excerpt_words,
    )
    return annotated.where(size(matches_column) == 0).drop(matches_column)


def _search_index(index: Broadcast) -> Column:
    return make_text_udf(lambda texts: index.value.search(texts), MATCHES_SCHEMA)(
        "text"
    )


def _row_digest() -> Column:
    """Build a join key that distinguishes texts sharing an id and avoids skew on duplicate texts."""
    return unhex(sha2(concat_ws(" ", xxhash64("doc_id"), "text"), 256))


def _materialize_matches(documents: DataFrame, index: Broadcast) -> DataFrame:
    """Materialize each ``match`` for one block with its row ``digest``, then destroy the broadcast."""
    matches = documents.select(
        "doc_id", "text", explode(_search_index(index)).alias("match")
    )
    materialized = materialize(matches.select(_row_digest().alias("digest"), "match"))
    index.destroy()
    return materialized


def _with_matches(
    documents: DataFrame, block_matches: list[DataFrame], into: str
) -> DataFrame:
    """Left join each row's matches. Texts are shuffled only if there are too many to broadcast."""
    matches = reduce(lambda acc, df: acc.union(df), block_matches)
    digest_column = unique_column_name(documents, f"{into}_digest".lower())
    matches_per_row = (
        matches.groupBy("digest").agg(collect_set("match")).toDF(digest_column, into)
    )
    if matches.count() <= MAX_BROADCAST_MATCHES:
        matches_per_row = broadcast(matches_per_row)
    keyed_documents = documents.drop(into).withColumn(digest_column, _row_digest())
    return keyed_documents.join(matches_per_row, digest_column, "left").drop(
        digest_column
    )


def _broadcast_indexes(
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    block_bytes: int,
    excerpt_words: int | None,
) -> Iterator[Broadcast]:
    for block in _partition_benchmark(benchmark, block_bytes):
        item_ids, texts = (column.combine_chunks() for column in block.columns)
        index = PassageIndex(item_ids, texts, tolerance, excerpt_words)
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into blocks of about ``block_bytes`` of text."""
    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(n_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
