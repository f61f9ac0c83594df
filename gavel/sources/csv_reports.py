"""CSV reports and exports that round-trip losslessly.

A report folder holds numbered versions, and readers use the latest complete one. Each write
therefore replaces the report atomically, and a failed run leaves the previous version in place.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gavel.sources.folders import Folder

# Multiline CSV files are not splittable, so keep each file small.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_report(df: DataFrame, folder: str) -> str:
    """Write a new report version in ``folder`` and return the subfolder that holds its CSV files.

    Nulls are written as empty fields and empty strings as a pair of quotes.
    """
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    return (
        Folder(df.sparkSession, folder)
        .add_version(lambda version: writer.csv(version.path))
        .path
    )


def read_report(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the latest report in ``folder``. Headers and values must match ``schema``."""
    versions = Folder(spark, folder).versions()
    if not versions:
        raise FileNotFoundError(f"No report has been written to {folder}.")
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        # Empty fields are always read as null. The default nullValue would null empty strings too.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(versions[-1].path)
