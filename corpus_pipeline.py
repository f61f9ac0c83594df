"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
but the last preserve their input columns, regardless of column names. Texts are never truncated,
and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gavel.llm import decontamination, language_id, line_dedup, near_duplicates, queries
from gavel.llm.corpus import Corpus, repartition_if_small
from gavel.runtime import create_scratch_folder, scratch_scope


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on rows labeled with ``lang``, and keep texts with a dominant language.

    Null texts and texts with no letters are dropped. Each row is scored on its text alone, so
    duplicate rows get the same result and nulls in other columns have no effect.
    """
    docs = repartition_if_small(docs)
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three documents, keeping the last, and recompute ``n_chars``.

    No rows are dropped, even if all their lines are removed; null text becomes an empty string.
    Duplicate rows count as one document, and rows with a null id keep all their lines.
    """
    index = line_dedup.LineIndex.empty(spark).insert(docs)
    deduplicated_df = index.deduplicate(docs, report=False)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a similarity threshold of 0.8.

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the corpus's benchmark; null and empty texts are kept.

    Long partial matches also count, since line deduplication can leave only the ends of an item.
    """
    return decontamination.drop_contaminated(
        docs, Corpus(spark, sf_dir).read("benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's chunks to sequence positions; null or empty text is just an end token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents, materializing each stage's output as Parquet.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = Corpus(spark, sf_dir).read("documents")
    output_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
