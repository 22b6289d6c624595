"""CSV feed files read with Spark's CSV reader: fixed schemas, header skipped, any malformed row fails.

Ratings files are comma separated with no quoting; title files may quote
fields that hold commas, with doubled quotes inside. Every field is read as
text and validated afterwards with the same id and score rules as the landed
feeds, so a bad value is quarantined rather than silently cast. ``FAILFAST``
stops on rows with the wrong number of fields; because Spark only parses the
columns an action needs, loads validate with a write that reads every
column.

Each row carries ``file_name`` and ``landed_at`` from the file's metadata, so
these readers produce the landed-feed shape (without a line number, which
CSV readers do not expose).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.sources.feeds import TITLE_FIELDS

RATING_CSV_SCHEMA = "user_id string, anime_id string, rating string"
TITLE_CSV_SCHEMA = ", ".join(f"{c} string" for c in ["anime_id", *TITLE_FIELDS])


def _with_file(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def read_rating_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings files: three unquoted text fields per line after the header."""
    df = (
        spark.read.schema(RATING_CSV_SCHEMA)
        .option("header", True)
        .option("quote", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _with_file(df)


def read_title_csv(spark: SparkSession, path: str) -> DataFrame:
    """Title files: seven text fields, quoted fields may hold commas and doubled quotes."""
    df = (
        spark.read.schema(TITLE_CSV_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _with_file(df)
