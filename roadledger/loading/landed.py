"""Validation and loading of many small CSV files, each with its own header.

``files`` holds one whole file per row, as ``file_id``, ``kind`` and ``body``. Each file is parsed
independently with column expressions, so a malformed one cannot fail or slow down the others.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    when,
)

from roadledger.functions.csv_text import (
    csv_fields,
    csv_header,
    csv_records,
    is_well_formed,
)
from roadledger.loading.ingest import get_loadable_rows
from roadledger.operators.columns import with_column_no_inline
from roadledger.operators.skew import salted_join
from roadledger.sources.datasets import DATASETS, REPORTING_YEARS, Dataset
from roadledger.sources.deliveries import StagedWrite
from roadledger.sources.scratch import materialize, materialize_with_metrics, release
from roadledger.sources.warehouse import (
    YEAR_PARTITION_COLUMNS,
    Warehouse,
    repartition_if_many_years,
)

LEDGER_SCHEMA = (
    "file_id bigint, kind string, digest string, status string, delivery int"
)
REJECT_SCHEMA = "file_id bigint, record_number int, reason string, detail string"


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's validation status and counts of records with too few or too many fields.

    ``status`` is ``bad_kind``, ``empty``, ``missing_columns`` (which ``missing`` then lists) or
    ``ok``. Record counts are null for the first two.
    """
    has_header = col("status").isin("ok", "missing_columns")
    field_counts = transform(_data_records(), lambda record: size(csv_fields(record)))

    def count_elements(array: Column) -> Column:
        return array_size(array).cast("bigint")

    return (
        _with_validation_status(files)
        .withColumn("widths", when(has_header, field_counts))
        .select(
            "file_id",
            "status",
            "missing",
            count_elements(col("widths")).alias("records"),
            count_elements(F.filter("widths", lambda n: n < size("header"))).alias(
                "short_records"
            ),
            count_elements(F.filter("widths", lambda n: n > size("header"))).alias(
                "long_records"
            ),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files with the same kind and content as an earlier file, which would load twice.

    Contents are compared by SHA-256 digest to avoid shuffling file bodies.
    """
    dedup_keys = ["kind", "digest"]
    digests = materialize(
        files.filter(col("body") != "").select(
            "file_id",
            "landed_at",
            coalesce("kind", lit("")).alias("kind"),
            sha2("body", 256).alias("digest"),
        )
    )
    originals = digests.groupBy(dedup_keys).agg(
        min_by("file_id", struct("landed_at", "file_id")).alias("original_id"),
        count("*").alias("deliveries"),
    )
    return (
        salted_join(digests, originals.filter(col("deliveries") > 1), dedup_keys)
        .filter(col("file_id") != col("original_id"))
        .select("file_id", "original_id", "deliveries")
    )


def load_files(
    warehouse: Warehouse,
    dataset: Dataset,
    files: DataFrame,
    years: Collection[int] = REPORTING_YEARS,
) -> DataFrame:
    """Rebuild ``landed_<dataset>`` from the files of that kind, and return its rows.

    Each row keeps its ``file_id``. Rejected files and records go to ``landed_<dataset>_rejects``.
    """
    validated = _with_validation_status(files.filter(col("kind") == dataset.kind))
    warehouse.save(f"landed_{dataset.name}_rejects", _rejects(validated))
    rows = get_loadable_rows(
        dataset, _extract_raw_rows(dataset, validated), years, keep=["file_id"]
    )
    return warehouse.save(
        f"landed_{dataset.name}",
        repartition_if_many_years(rows, years),
        YEAR_PARTITION_COLUMNS,
    )


def append_files(
    warehouse: Warehouse, files: DataFrame, years: Collection[int] = REPORTING_YEARS
) -> DataFrame:
    """Append the files' records to the stored tables, and return the rejects from all runs.

    ``loaded_files`` tracks the kind and digest of processed files, so resends and reruns are
    idempotent. Appended rows cannot be traced to their source file later, so a file is also
    rejected for duplicate column names or for malformed quoting or line endings.
    """
    ledger = warehouse.table("loaded_files", LEDGER_SCHEMA)
    rejects = warehouse.table("landed_rejects", REJECT_SCHEMA)
    tables = [*map(warehouse.dataset, DATASETS), rejects, ledger]
    delivery_id = ledger.read().agg(F.max("delivery")).first()[0] or 1
    while (staged_write := StagedWrite(warehouse, f"deliveries/{delivery_id}")).finish(
        tables
    ):
        delivery_id += 1

    kind, body = (coalesce(name, lit("")) for name in ("kind", "body"))
    new_files = (
        files.groupBy(kind.alias("kind"), sha2(body, 256).alias("digest"))
        .agg(F.min("file_id").alias("file_id"))
        .join(ledger.read(), ["kind", "digest"], "anti")
    )
    status = (
        when(col("status") != "ok", col("status"))
        .when(size(array_distinct("header")) < size("header"), "repeated_column")
        .when(is_well_formed(col("body")), "ok")
        .otherwise("malformed")
    )
    validated, metrics = materialize_with_metrics(
        _with_validation_status(
            files.drop("kind").join(new_files, "file_id")
        ).withColumn("status", status),
        files=count("*"),
    )
    if metrics["files"]:
        parsed = (
            get_loadable_rows(
                dataset,
                _extract_raw_rows(
                    dataset, validated.filter(col("kind") == dataset.kind)
                ),
                years,
            )
            for dataset in DATASETS
        )
        repartitioned = (repartition_if_many_years(df, years) for df in parsed)
        entries = validated.withColumn("delivery", lit(delivery_id)).select(
            ledger.schema.names
        )
        staged_write.append(
            list(zip(tables, [*repartitioned, _rejects(validated), entries]))
        )
    release(validated)
    return rejects.read()


def _with_validation_status(files: DataFrame) -> DataFrame:
    """Add ``header``, ``status`` and ``missing``, based only on each file's first record."""
    required = coalesce(
        *(
            when(col("kind") == dataset.kind, lit(dataset.required_headers))
            for dataset in DATASETS
        )
    )
    missing = array_except(required, "header")
    status = (
        when(required.isNull(), "bad_kind")
        .when(col("header").isNull(), "empty")
        .when(col("missing").isNotNull(), "missing_columns")
        .otherwise("ok")
    )
    return (
        with_column_no_inline(files, "header", csv_header(col("body")))
        .withColumn("missing", nullif(array_join(missing, ","), lit("")))
        .withColumn("status", status)
    )


def _data_records() -> Column:
    return F.filter(csv_records(col("body")), lambda _, index: index > 0)


def _extract_raw_rows(dataset: Dataset, validated: DataFrame) -> DataFrame:
    """Extract the records of valid files as raw columns. Short records are padded with nulls."""
    headers = lit([dataset.header(name) for name in dataset.raw_columns])
    offsets = transform(
        headers, lambda name: array_position("header", name).cast("int") - 1
    )
    records = when(col("status") == "ok", transform(_data_records(), csv_fields))
    columns = (
        get("fields", col("offsets")[index]).alias(name)
        for index, name in enumerate(dataset.raw_columns)
    )
    return (
        validated.withColumns({"offsets": offsets, "width": size("header")})
        .select("file_id", "offsets", "width", explode(records).alias("fields"))
        .filter(size("fields") <= col("width"))
        .select("file_id", *columns)
    )


def _rejects(validated: DataFrame) -> DataFrame:
    """Return one row per rejected file, and per record with more fields than its header."""
    is_rejected = col("status") != "ok"
    records = posexplode_outer(when(~is_rejected, _data_records())).alias(
        "offset", "record"
    )
    return (
        validated.select("file_id", "status", "missing", "header", records)
        .filter(is_rejected | (size(csv_fields(col("record"))) > size("header")))
        .select(
            "file_id",
            (col("offset") + 1).alias("record_number"),
            when(is_rejected, col("status")).otherwise("long_record").alias("reason"),
            coalesce("missing", "record").alias("detail"),
        )
    )
