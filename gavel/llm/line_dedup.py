"""Cross-document line deduplication, using an index that supports incremental inserts and deletes.

A line's *key* is the 128-bit hash of the line after stripping surrounding ASCII whitespace and
lower-casing A to Z. The index has three tables:

- ``references``: the mapping between keys and the documents that contain them;
- ``counts``: per key, the exact document count and the ``keeper``, the largest id among those
  documents;
- ``filters``: per key shard, a cuckoo filter of the *common* keys, those whose document count
  reaches the threshold.

Most lines are not common, and the filters rule them out without a lookup in the counts. Texts are
never modified in place, so deleting documents from the index restores the lines that were removed
from other documents because of them.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, flatten, lit, pmod
from pyspark.sql.types import StructType

from gavel.llm.batches import (
    map_text_batches,
    make_struct_array,
    unique_column_name,
    make_text_udf,
    with_struct_fields,
)
from gavel.llm.corpus import broadcast_if_small
from gavel.llm.cuckoo import CuckooFilter
from gavel.llm.model_files import get_current_version
from gavel.operators.skew import skew_aware_join, add_salt
from gavel.runtime import (
    materialize,
    ship_library,
    get_shuffle_partitions,
    create_small_df,
)
from gavel.sources.folders import Folder

KEY_COLUMNS = ["key_high", "key_low"]
TABLE_SCHEMAS = {
    "references": "key_high long, key_low long, doc_id long",
    "counts": "key_high long, key_low long, count long, keeper long",
    "filters": "shard long, filter binary",
}
SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for a common line: ``min_chars`` code points and ``min_documents`` documents."""

    min_chars: int = 20
    min_documents: int = 3

    def keys(self, text: bytes) -> list[bytes | None]:
        """Return the key of each line in a UTF-8 text, or None for lines that are too short."""
        min_chars = self.min_chars
        return [
            (
                xxhash.xxh3_128_digest(line)
                if len(line) >= 4 * min_chars
                or len(line.decode(errors="replace")) >= min_chars
                else None
            )
            for line in map(bytes.strip, text.lower().split(b"\n"))
        ]


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of document lines. Updates return a new index and leave this one valid."""

    rules: LineDedupConfig
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        rules: LineDedupConfig = LineDedupConfig(),
        shards: int | None = None,
    ) -> "LineIndex":
        """Create an empty index, by default with one shard per shuffle partition."""
        tables = (
            create_small_df(spark, [], StructType.fromDDL(ddl))
            for ddl in TABLE_SCHEMAS.values()
        )
        return cls(rules, shards or get_shuffle_partitions(spark), *tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load the latest complete version of the index from ``folder``."""
        version = get_current_version(spark, folder)
        settings = json.loads(version.read_text(SETTINGS_FILE))
        tables = (
            spark.read.schema(ddl).parquet((version / name).path)
            for name, ddl in TABLE_SCHEMAS.items()
        )
        return cls(LineDedupConfig(**settings["rules"]), settings["shards"], *tables)

    def save(self, folder: str) -> None:
        """Save the index as a new version in ``folder``."""

        def write_version(version: Folder) -> None:
            for name in TABLE_SCHEMAS:
                getattr(self, name).write.parquet((version / name).path)
            settings = {"rules": asdict(self.rules), "shards": self.shards}
            version.write_text(SETTINGS_FILE, json.dumps(settings))

        Folder(self.counts.sparkSession, folder).add_version(write_version)

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Return a new index with these documents added, without rereading earlier texts.

        Inserts are idempotent. To update a document's text, delete the document first.
        """
        new_refs = self._references_of(documents).distinct()
        if not self.references.isEmpty():
            existing_refs = self.references.join(
                _ids_of(documents), "doc_id", "left_semi"
            )
            new_refs = new_refs.join(
                existing_refs, [*KEY_COLUMNS, "doc_id"], "left_anti"
            )
        added_refs = materialize(new_refs)
        return self._recounted(
            self.references.union(added_refs),
            self.counts.union(_to_partial_counts(added_refs)),
        )

    def delete(self, documents: DataFrame) -> "LineIndex":
        """Return a new index as if these ``doc_id`` values had never been inserted.

        No texts are needed, and only the affected keys are recounted. Null, duplicate and unknown
        ids are tolerated.
        """
        ids = _ids_of(documents)
        deleted_refs = self.references.join(ids, "doc_id", "left_semi")
        affected_keys = materialize(deleted_refs.select(KEY_COLUMNS).distinct())
        remaining_refs = self.references.join(ids, "doc_id", "left_anti").select(
            *KEY_COLUMNS, "doc_id"
        )
        remaining_refs = materialize(remaining_refs)
        key_counts = self.counts.drop("keeper")
        affected_refs = skew_aware_join(
            remaining_refs,
            affected_keys,
            KEY_COLUMNS,
            "left_semi",
            ["doc_id"],
            key_counts,
        )
        unchanged_counts = self.counts.join(affected_keys, KEY_COLUMNS, "left_anti")
        return self._recounted(
            remaining_refs, unchanged_counts.union(_to_partial_counts(affected_refs))
        )

    def deduplicate(self, documents: DataFrame, report: bool = True) -> DataFrame:
        """Remove each common line from the given indexed documents, except from its ``keeper``.

        ``text`` is overwritten. With ``report``, ``n_lines`` and ``n_dropped`` give the original
        and removed line counts. See ``drop_common_lines`` for edge cases.
        """
        common_keys = self.counts.where(col("count") >= self.rules.min_documents)
        candidate_refs = self._probe(self._references_of(documents))
        keepers = common_keys.drop("count")
        counts = common_keys.drop("keeper")
        id_col = unique_column_name(documents, "loser")
        drop_keys_col = unique_column_name(documents, "lost")
        keys_to_drop = (
            skew_aware_join(
                candidate_refs,
                keepers,
                KEY_COLUMNS,
                spread_by=["doc_id"],
                counts=counts,
            )
            .where("doc_id != keeper")
            .groupBy(col("doc_id").alias(id_col))
            .agg(flatten(collect_set(array(*KEY_COLUMNS))).alias(drop_keys_col))
        )
        remove_lines_udf = make_text_udf(
            partial(_remove_lines, self.rules),
            "text string, n_lines long, n_dropped long",
        )
        joined_df = documents.join(keys_to_drop, col("doc_id") == col(id_col), "left")
        result = remove_lines_udf("text", drop_keys_col)
        cleaned_df = (
            with_struct_fields(joined_df, result)
            if report
            else joined_df.withColumn("text", result.text)
        )
        return cleaned_df.drop(id_col, drop_keys_col)

    def _references_of(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(col("doc_id").cast("long"), "text").dropna()
        return map_text_batches(
            texts, partial(_extract_line_keys, self.rules), TABLE_SCHEMAS["references"]
        )

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", pmod("key_high", lit(self.shards)))

    def _recounted(
        self, references: DataFrame, partial_counts: DataFrame
    ) -> "LineIndex":
        """Aggregate the partial counts and update the filters for keys that cross the threshold."""
        ship_library(references.sparkSession)
        previous_counts = self.counts.select(*KEY_COLUMNS, col("count").alias("before"))
        min_documents = self.rules.min_documents
        counts = materialize(
            partial_counts.unionByName(previous_counts, allowMissingColumns=True)
            .groupBy(KEY_COLUMNS)
            .agg(
                coalesce(F.sum("count"), lit(0)).alias("count"),
                F.max("keeper").alias("keeper"),
                (coalesce(F.sum("before"), lit(0)) >= min_documents).alias(
                    "was_common"
                ),
            )
        )
        keys = counts.select(
            *KEY_COLUMNS,
            "was_common",
            (col("count") >= min_documents).alias("is_common")
        )
        filters = (
            self._sharded(keys.where("was_common OR is_common"))
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(_update_cuckoo_filter, TABLE_SCHEMAS["filters"])
        )
        counts = counts.where("count > 0").drop("was_common")
        return replace(
            self, references=references, counts=counts, filters=materialize(filters)
        )

    def _probe(self, references: DataFrame) -> DataFrame:
        """Return the references whose key may be common. Hot shards are salted across tasks."""
        shard_counts = (
            self._sharded(self.counts)
            .groupBy("shard")
            .agg(F.sum("count").alias("count"))
        )
        salted_refs, filters = add_salt(
            self._sharded(references), self.filters, shard_counts, ["doc_id"]
        )
        return (
            salted_refs.groupBy("shard", "salt")
            .cogroup(filters.groupBy("shard", "salt"))
            .applyInArrow(_apply_cuckoo_filter, TABLE_SCHEMAS["references"])
        )


def drop_common_lines(
    documents: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate common lines, keeping each only in the highest-id document that contains it.

    All rows are returned, with ``text``, ``n_lines`` and ``n_dropped`` overwriting any existing
    columns of those names. Texts of any length are split on line feeds; a null or empty text counts
    as one empty line and is returned as an empty string. Rows with the same id count as one
    document. Rows with a null id are not counted and keep all their lines. Empty input gives an
    empty result.
    """
    return (
        LineIndex.empty(documents.sparkSession, rules)
        .insert(documents)
        .deduplicate(documents)
    )


def _ids_of(documents: DataFrame) -> DataFrame:
    """Return the distinct non-null ids, broadcast if small to avoid shuffling the references."""
    ids = documents.select(col("doc_id").cast("long")).dropna().distinct()
    return broadcast_if_small(materialize(ids))


def _to_partial_counts(references: DataFrame) -> DataFrame:
    return references.select(
        *KEY_COLUMNS, lit(1).alias("count"), col("doc_id").alias("keeper")
    )


def _extract_line_keys(
    rules: LineDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        keys = [
            b"".join(dict.fromkeys(filter(None, rules.keys(text)))) for text in texts
        ]
        high, low = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2).T
        doc_indices = np.repeat(
            np.arange(len(keys)), [len(doc_keys) // 16 for doc_keys in keys]
        )
        yield pa.record_batch(
            [high, low, batch["doc_id"].take(doc_indices)], [*KEY_COLUMNS, "doc_id"]
        )


def _update_cuckoo_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(keys):
        return stored
    hashes = keys["key_low"].to_numpy().view(np.uint64)
    was_common = keys["was_common"].to_numpy()
    is_common = keys["is_common"].to_numpy()
    if len(stored):
        cuckoo_filter = CuckooFilter.from_bytes(stored["filter"][0].as_py())
        cuckoo_filter.remove(hashes[was_common & ~is_common])
    if not len(stored) or not cuckoo_filter.insert(hashes[is_common & ~was_common]):
        cuckoo_filter = CuckooFilter.of(hashes[is_common])
    return pa.table({"shard": keys["shard"][:1], "filter": [cuckoo_filter.to_bytes()]})


def _apply_cuckoo_filter(references: pa.Table, stored: pa.Table) -> pa.Table:
    references = references.select([*KEY_COLUMNS, "doc_id"])
    if not len(stored):
        return references[:0]
    cuckoo_filter = CuckooFilter.from_bytes(stored["filter"][0].as_py())
    return references.filter(
        cuckoo_filter.contains(references["key_low"].to_numpy().view(np.uint64))
    )


def _remove_lines(
    rules: LineDedupConfig, texts: pa.Array, losses: pa.Array
) -> pa.Array:
    cleaned_texts, n_lines, n_dropped = [], [], []
    raw_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
    for text, key_halves in zip(
        raw_texts, losses.to_numpy(zero_copy_only=False), strict=True
    ):
        lines = retained_lines = text.split(b"\n")
        if key_halves is not None:
            keys_to_drop = {
                key.tobytes() for key in key_halves.astype("<i8").reshape(-1, 2)
            }
            keyed_lines = zip(lines, rules.keys(text), strict=True)
            retained_lines = [
                line for line, key in keyed_lines if key not in keys_to_drop
            ]
        cleaned_texts.append(b"\n".join(retained_lines))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(retained_lines))
    return make_struct_array(
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_lines=pa.array(n_lines, pa.int64()),
        n_dropped=pa.array(n_dropped, pa.int64()),
    )
