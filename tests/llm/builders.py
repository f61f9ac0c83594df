"""Builders for small test corpora. All prose, low-quality text and pages are synthetic."""

import random
import re
import struct
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from gavel.llm.corpus import TABLE_SCHEMAS
from gavel.llm.tokenizing import tokenizer_path
from gavel.runtime import create_small_df

SYLLABLES = {
    "xa": ["ka", "ro", "mi", "tu", "se", "na", "lo", "pe", "ta", "ri"],
    "xb": ["sch", "ung", "berg", "wä", "zim", "ü", "keit", "pf", "ach", "ver"],
    "xc": ["да", "ми", "ро", "сто", "лю", "же", "ка", "ны", "че", "вы"],
}
# Edge cases for word splitting, line splitting and letter classification.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 345 ...",
    "a\x00b \x1c c d e f \u0085 g",
    "É é ß İ 😀😀 é “quoted” — 漢字",
    "w" * 5000,
]


def prose(seed, n_words=60, lang="xa"):
    """Generate text in a synthetic language with a skewed word frequency distribution."""
    rng = random.Random(f"{seed} {lang}")
    syllable_counts = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def junk(seed, n_words=60):
    """Generate low-quality text by appending symbols to, uppercasing or repeating each word."""
    words = prose(seed, n_words).split()
    corruptions = [
        lambda word: word + "###",
        lambda word: word.upper(),
        lambda word: f"{word} " * 12,
    ]
    return " ".join(map(corruptions[seed % 3], words))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def table(spark, ddl, rows):
    return create_small_df(spark, rows, StructType.fromDDL(ddl))


def documents(spark, texts):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from plain texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return table(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df, names):
    """Add a string column for each of the space-separated names."""
    return df.withColumns({name: lit("mine") for name in names.split()})


def to_string_array(texts):
    return pa.array(texts, pa.string())


def encode_text(tokenizer, text):
    """Return reference token ids by encoding the whole text directly with the tokenizer."""
    return _tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids


def as_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def write_corpus(folder, **tables):
    """Write a corpus from lists of dicts and return its path. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))
