"""Read and write dataset downloads as CSV files with headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from roadledger.sources.csv_files import CsvFiles
from roadledger.sources.datasets import Dataset

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The column that holds the raw text of records that cannot be parsed into fields.
MALFORMED = "malformed"


class MissingColumnsError(ValueError):
    """Raised when a download is missing columns that its dataset requires."""


def read_download(
    spark: SparkSession,
    dataset: Dataset,
    paths: str | list[str],
    may_be_blank: bool = False,
) -> DataFrame:
    """Read a download's raw columns as strings from one or more CSV files in any column order.

    Headers are validated eagerly. :class:`MissingColumnsError` is raised if one lacks a required
    column, or if there is no header and ``may_be_blank`` is false. Missing optional columns are null.

    A record with too many values or an unclosed quote keeps only its raw text, in ``malformed``.
    """
    files = CsvFiles(spark, paths)
    for header in files.headers or ([] if may_be_blank else [()]):
        if missing := [name for name in dataset.required_headers if name not in header]:
            raise MissingColumnsError(
                f"the {dataset.name} download lacks {', '.join(missing)}"
            )
    raw_df = files.read([dataset.header(name) for name in dataset.raw_columns])
    return raw_df.toDF(*dataset.raw_columns, MALFORMED)


def write_download(
    dataset: Dataset, raw_df: DataFrame, path: str, rows_per_file: int = 0
) -> None:
    """Export raw rows to a new folder in the format that :func:`read_download` expects.

    Each file holds at most ``rows_per_file`` rows; 0 means no limit.
    """
    export_df = raw_df.toDF(*map(dataset.header, raw_df.columns))
    export_df.write.options(
        **CSV_DIALECT, quoteAll=True, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_landing_folder(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read a landing folder of small CSV files as one row per file, keyed by its path hash."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            xxhash64("path").alias("file_id"),
            lit(kind).alias("kind"),
            col("modificationTime").alias("landed_at"),
            make_valid_utf8(col("content").cast("string")).alias("body"),
            "path",
        )
    )
