"""Verifying circles of candidate near duplicates, in tasks that do not grow with a circle.

A circle is a ``leader`` and the documents that share a bucket with it. Each task takes one block of
a circle, or two, and returns only a spanning forest of the links that it finds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from gavel.llm.batches import make_text_udf
from gavel.llm.corpus import broadcast_if_small
from gavel.llm.minhash import MinHash
from gavel.operators.skew import skew_aware_join
from gavel.runtime import materialize

_BLOCK_ASSIGNMENT_SQL = """
    transform(if(doc_id = leader, sequence(0L, blocks - 1), array(block)),
              own -> named_struct('low', own, 'high', own))"""
_UNRESOLVED_BLOCK_PAIRS_SQL = """
    transform(sequence(0L, if(settled, open_blocks, blocks) - 1),
              other -> named_struct('low', least(block, other), 'high', greatest(block, other)))"""


@dataclass(frozen=True)
class CandidateGroupVerifier:
    """Finds near-duplicate edges among group members, given as ``(leader, doc_id, weight)``."""

    texts: DataFrame
    minhash: MinHash
    block_bytes: int

    def link_within_blocks(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the edges found in one linear pass, and the members of multi-block groups.

        The leader is replicated to every block, and each group is hash-partitioned differently.
        This connects the blocks of a large duplicate cluster, even if some of its leaders are not
        duplicates themselves.
        """
        singletons = members.withColumns(
            {"component": col("doc_id"), "settled": lit(False)}
        )
        assignments = self._dealt(singletons)
        multi_block_members = assignments.where("blocks > 1").select(members.columns)
        return self._link(
            assignments, self._texts_of(members), _BLOCK_ASSIGNMENT_SQL
        ), materialize(multi_block_members)

    def link_across_blocks(
        self, multi_block_members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return the remaining edges between ``components`` in multi-block groups.

        Members that provably cannot match any other are pruned, and pairs within a group's largest
        component are skipped. All other pairs are compared.
        """
        texts = materialize(self._texts_of(multi_block_members))
        members = materialize(
            multi_block_members.join(self._partner_sizes(texts), "doc_id")
            .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", coalesce("component", "doc_id"))
        )
        group_stats = materialize(
            members.groupBy("leader", "component")
            .agg(count("*").alias("count"), F.min("size").alias("size"))
            .groupBy("leader")
            .agg(
                max_by("component", struct("count", "component")).alias("main"),
                F.min("size").alias("smallest"),
                F.sum("count").alias("count"),
            )
        )
        candidates = _join_candidate_groups(members, group_stats, "inner").where(
            "largest_partner >= smallest"
        )
        candidates = materialize(
            candidates.withColumn("settled", col("component") == col("main"))
        )
        assignments = self._dealt(candidates).where("open_blocks > 0")
        return self._link(assignments, texts, _UNRESOLVED_BLOCK_PAIRS_SQL)

    def _texts_of(self, members: DataFrame) -> DataFrame:
        return self.texts.join(broadcast_if_small(members), "doc_id", "left_semi")

    def _partner_sizes(self, texts: DataFrame) -> DataFrame:
        """Return the shingle count and its upper bound for a match, per text that can have one.

        These are ``size`` and ``largest_partner``. Shingles unique to one text cannot be in any
        intersection, which prunes, for example, pages that have only a template in common.
        """
        minhash = self.minhash
        threshold = self.minhash.threshold
        shingles_udf = make_text_udf(
            lambda batch: pa.array(
                [hashes.view(np.int64) for hashes in minhash.shingle_sets(batch)]
            ),
            "array<long>",
        )
        # The text hash distinguishes different texts that share a doc_id.
        key_columns = ["doc_id", "text_hash", "size"]
        shingle_sets = materialize(
            texts.withColumns(
                {"text_hash": xxhash64("text"), "shingles": shingles_udf("text")}
            )
            .withColumn("size", size("shingles"))
            .select(*key_columns, "shingles")
        )
        unique_shingles = (
            shingle_sets.withColumn("shingle", explode("shingles"))
            .groupBy("shingle")
            .agg(
                *(F.max(name).alias(name) for name in key_columns),
                count("*").alias("n_private")
            )
            .where("n_private = 1")
            .drop("shingle")
        )
        max_overlap = col("size") - F.sum("n_private")
        # Round the bound up so that floating-point error cannot drop a valid pair.
        max_match_size = ceil(max_overlap * (1 + 1 / threshold) - col("size"))
        return (
            unique_shingles.union(shingle_sets.select(*key_columns, lit(0)))
            .groupBy(key_columns)
            .agg(max_match_size.alias("largest_partner"))
            .where(col("largest_partner") >= floor(col("size") * threshold))
            .groupBy("doc_id")
            .agg(
                F.min("size").alias("size"),
                F.max("largest_partner").alias("largest_partner"),
            )
        )

    def _dealt(self, members: DataFrame) -> DataFrame:
        """Hash-partition each group into ``blocks`` blocks.

        The first ``open_blocks`` hold the members that are not ``settled``; the rest hold those
        that are.
        """

        def count_blocks(condition: Column) -> Column:
            return ceil(
                F.sum(when(condition, col("weight")).otherwise(0)) / self.block_bytes
            )

        is_settled = col("settled")
        non_default_counts = materialize(
            members.groupBy("leader")
            .agg(
                count_blocks(~is_settled).alias("open_blocks"),
                (count_blocks(~is_settled) + count_blocks(is_settled)).alias("blocks"),
                count("*").alias("count"),
            )
            .where("blocks > 1 OR open_blocks = 0")
        )
        block_sql = """if(settled, open_blocks + pmod(xxhash64(leader, doc_id), blocks - open_blocks),
                      pmod(xxhash64(leader, doc_id), open_blocks))"""
        with_counts = _join_candidate_groups(
            members, non_default_counts, "left"
        ).fillna(1, ["open_blocks", "blocks"])
        return with_counts.withColumn("block", expr(block_sql))

    def _link(
        self, assignments: DataFrame, texts: DataFrame, block_pairs_sql: str
    ) -> DataFrame:
        minhash = self.minhash

        def find_edges(table: pa.Table) -> pa.Table:
            components = table["component"].to_numpy()
            is_single_block = table["low"][0] == table["high"][0]
            sides = (
                np.arange(len(table)) if is_single_block else table["block"].to_numpy()
            )
            roots = minhash.merge_similar(
                table["text"].combine_chunks(), components, sides
            )
            return pa.table({"component": components, "root": roots}).filter(
                roots != components
            )

        return materialize(
            assignments.join(texts, "doc_id")
            .select(
                "leader", "component", "text", "block", inline(expr(block_pairs_sql))
            )
            .groupBy("leader", "low", "high")
            .applyInArrow(find_edges, "component long, root long")
        )


def _join_candidate_groups(
    members: DataFrame, group_stats: DataFrame, how: str
) -> DataFrame:
    counts = group_stats.select("leader", "count")
    return skew_aware_join(
        members, group_stats.drop("count"), ["leader"], how, ["doc_id"], counts
    )
