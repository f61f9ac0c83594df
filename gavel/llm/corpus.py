"""Text corpus tables and helpers for selecting documents without shuffling their text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64

from gavel.runtime import estimate_size_bytes, materialize

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
# Spark's minimum input split size, which does not account for per-row processing cost.
MIN_SPLIT_BYTES = 4 << 20
MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Corpus:
    """A directory with one Parquet file or dataset per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def documents(self) -> DataFrame:
        """Read all documents, repartitioning if needed to use every core."""
        return repartition_if_small(self.read("documents"))


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition a table only if it is too small to give each core an input split."""
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(documents) < n_cores * MIN_SPLIT_BYTES:
        return documents.repartition(n_cores, "doc_id")
    return documents


def fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` as a string, so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and boolean ``label`` for up to ``max_examples`` documents.

    ``labels`` has ``doc_id`` and ``label``. Sampling uses a hash of the id, so it is pseudo-random
    but deterministic. Null ids and labels are ignored, and conflicting labels resolve to false.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def flag_documents_by_id(
    documents: DataFrame, ids: DataFrame, flag_column: str
) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and a ``flag_column`` that is true if in ``ids``."""
    flagged_ids = materialize(ids.select("doc_id").dropna().distinct()).withColumn(
        flag_column, lit(True)
    )
    joined = documents.select("doc_id", "text").join(
        broadcast_if_small(flagged_ids), "doc_id", "left"
    )
    return joined.fillna({flag_column: False})


def broadcast_if_small(materialized_ids: DataFrame) -> DataFrame:
    """Count the ids and add a broadcast hint if there are few enough to avoid a shuffle join."""
    return (
        broadcast(materialized_ids)
        if materialized_ids.count() <= MAX_BROADCAST_IDS
        else materialized_ids
    )
