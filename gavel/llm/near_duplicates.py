"""Near-duplicate detection using MinHash LSH, exact verification and connected components.

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that
   representative goes on to LSH.
2. The smallest id in an LSH bucket is its *leader*. All documents with the same leader in any band
   form a *candidate group*, so two documents that share a bucket also share a candidate group.
3. Candidate groups are verified block by block, and the edges are merged into connected components.
4. In groups that span several blocks, pairs that could still connect two components are also
   verified, so no candidate is skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, octet_length

from gavel.llm.batches import make_text_udf
from gavel.llm.circles import CandidateGroupVerifier
from gavel.llm.components import connected_components
from gavel.llm.corpus import broadcast_if_small
from gavel.llm.groups import Grouping
from gavel.llm.minhash import SKETCH_SCHEMA, MinHash
from gavel.runtime import materialize

BLOCK_BYTES = 8 << 20
# Per-document overhead added to the text size, which limits the number of short documents per block.
DOCUMENT_BYTES = 16 << 10


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest id in the connected component, and that document is kept. Every
    edge is verified on the full shingle sets, regardless of text length. ``block_bytes`` controls
    task size and does not affect the result.

    Null texts and texts without words match nothing. Rows with the same id are treated as one
    document with the union of their edges. Rows with a null id are kept and have no component.
    Empty input gives an empty result, and other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketches = _compute_sketches(texts, minhash)
    n_rows = sketches.count()
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = materialize(
        Grouping("digest", "doc_id", n_rows)
        .with_range(valid_sketches)
        .selectExpr("doc_id", "lowest AS original", "weight", "buckets")
    )
    candidate_groups = _build_candidate_groups(
        digest_groups.where("doc_id = original"), n_rows * minhash.bands
    )
    verifier = CandidateGroupVerifier(texts, minhash, block_bytes)
    edges, multi_block_groups = verifier.link_within_blocks(candidate_groups)
    components = connected_components(
        edges.union(digest_groups.select("doc_id", "original"))
    )
    if not multi_block_groups.isEmpty():
        cross_block_edges = verifier.link_across_blocks(multi_block_groups, components)
        if not cross_block_edges.isEmpty():
            components = connected_components(components.union(cross_block_edges))
    return sketches.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, minhash)
        .where("NOT kept")
        .select("doc_id")
    )
    return documents.join(
        broadcast_if_small(materialize(duplicate_ids)), "doc_id", "left_anti"
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    return materialize(
        texts.select(
            "doc_id",
            (octet_length("text").cast("long") + DOCUMENT_BYTES).alias("weight"),
            make_text_udf(minhash.sketch, SKETCH_SCHEMA)("text").alias("sketch"),
        ).select("doc_id", "weight", "sketch.*")
    )


def _build_candidate_groups(sketches: DataFrame, n_band_rows: int) -> DataFrame:
    """Pair each ``leader`` with every document in the buckets it leads, including itself."""
    bands = sketches.select("doc_id", "weight", explode("buckets").alias("bucket"))
    members = (
        Grouping("bucket", "doc_id", n_band_rows)
        .with_range(bands)
        .where("lowest < highest")
    )
    return materialize(
        members.selectExpr("lowest AS leader", "doc_id", "weight").distinct()
    )
