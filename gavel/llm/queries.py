"""Queries that run each corpus operator with production settings on a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, crc32, sha2, size

from gavel.llm import (
    cross_entropy,
    decontamination,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    token_files,
    warc,
)
from gavel.llm.corpus import Corpus, fold
from gavel.llm.minhash import MinHash
from gavel.llm.tokenizing import DocumentEncoder, tokenizer_path
from gavel.runtime import create_scratch_folder

SEQUENCE_TOKENS = 2048
MIN_QUALITY_SCORE = 0.3


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed and learned quality rules."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents()
    rules = quality_rules.learn_quality_rules(documents, _read_quality_labels(corpus))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = quality_rules.apply_quality_rules(documents, rules)
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edits."""
    corpus = Corpus(spark, data_dir)
    contamination = decontamination.find_contamination(
        corpus.documents(), corpus.read("benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        col("matches.item_id").alias("item_ids"),
        array_min("matches.edits").alias("min_edits"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, at a similarity of 0.85 on five-word shingles."""
    documents = Corpus(spark, data_dir).documents()
    return near_duplicates.find_near_duplicate_groups(
        documents, MinHash(threshold=0.85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of each piece."""
    return build_packing_plan(Corpus(spark, data_dir).documents())


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, size and checksum."""
    encoder = DocumentEncoder.load(spark, tokenizer_path("word_bpe_49k.json"), end_id=2)
    folder = create_scratch_folder(spark)
    token_files.write_token_files(
        Corpus(spark, data_dir).read("documents"), folder, encoder
    )
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines; return each document's line counts and the remaining text's SHA-256."""
    return line_dedup.drop_common_lines(Corpus(spark, data_dir).documents()).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled good and non-toxic; lower is more similar."""
    corpus = Corpus(spark, data_dir)
    target = corpus.read("labels").where("quality = 1 AND toxic = 0")
    return cross_entropy.cross_entropy_difference(corpus.documents(), target)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files and read back each page's record metadata."""
    folder = create_scratch_folder(spark)
    warc.write_archives(Corpus(spark, data_dir).read("pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, with a quarter of them ``held_out`` from training."""
    documents = Corpus(spark, data_dir).documents().withColumn("held_out", fold(4) == 2)
    model = language_id.fit_language_model(documents.where("NOT held_out"))
    return language_id.identify_languages(documents, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, with a fifth ``held_out`` from training."""
    corpus = Corpus(spark, data_dir)
    held_out = fold(5) == 0
    documents = corpus.documents()
    model = quality_classifier.fit_quality_model(
        documents, _read_quality_labels(corpus).where(~held_out)
    )
    return quality_classifier.score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of token ids."""
    path = tokenizer_path("byte_bpe_50k.json")
    encoder = DocumentEncoder.load(documents.sparkSession, path, end_id=0)
    pieces = packing.split_into_pieces(documents, encoder, SEQUENCE_TOKENS)
    checksummed_pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_pieces, SEQUENCE_TOKENS)


def _read_quality_labels(corpus: Corpus) -> DataFrame:
    return corpus.read("labels").select("doc_id", (col("quality") == 1).alias("label"))
