"""Ingestion of downloads into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from roadledger.functions.parsing import parse_date
from roadledger.loading.progress import LoadProgress
from roadledger.operators.columns import with_column_no_inline
from roadledger.operators.years import with_year
from roadledger.sources.datasets import DATE, ID, REPORTING_YEARS, Dataset
from roadledger.sources.downloads import MALFORMED, read_download
from roadledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def parse_raw_rows(
    dataset: Dataset, raw: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse raw rows into the dataset's schema. ``keep`` columns pass through.

    Rows are dropped only for a missing or invalid date; any other unparseable value becomes null.
    Duplicate rows, duplicate ids and null ids are all preserved.
    """
    dated = with_column_no_inline(raw, "crash_date", parse_date(col("crash_date")))
    typed_columns = {
        name for name, sql_type in dated.dtypes if sql_type in (DATE.sql, ID.sql)
    }
    columns = (
        field.name if field.name in typed_columns else field.parsed.alias(field.name)
        for field in dataset.fields
    )
    return dated.filter(isnotnull("crash_date")).select(*keep, *columns)


def get_loadable_rows(
    dataset: Dataset, raw: DataFrame, years: Collection[int], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the parsed rows that fall within ``years``, with a ``year`` column added."""
    return with_year(parse_raw_rows(dataset, raw, keep)).filter(
        col("year").isin(*years)
    )


def load(
    warehouse: Warehouse,
    dataset: Dataset,
    raw: DataFrame,
    years: Collection[int] = REPORTING_YEARS,
    progress: LoadProgress | None = None,
) -> int:
    """Overwrite the ``years`` partitions with a download's rows, and return the loaded row count.

    A requested year with no rows in the download ends up empty, and other years are untouched.
    The load is therefore idempotent and can be retried after a failure without duplicating rows.

    Progress is logged during the load. If progress logging is off and no ``progress`` is given,
    no row leaves the JVM to be counted. Malformed records are quarantined in
    ``malformed_<dataset>``.
    """
    if not years:
        return 0
    malformed = col(MALFORMED) if MALFORMED in raw.columns else lit(None).cast("string")
    observation = Observation()
    rows = get_loadable_rows(
        dataset, raw.observe(observation, F.count(malformed).alias(MALFORMED)), years
    )
    overwrite = partial(
        warehouse.dataset(dataset).replace, rows, [(year,) for year in years]
    )
    if progress or LoadProgress.is_logged():
        progress = progress or LoadProgress(warehouse.spark, dataset)
        with progress.running():
            loaded_count = overwrite(progress.count)
    else:
        loaded_count = overwrite()
    # Spark can drop the observation from a plan that turns out to have no rows.
    if MALFORMED in raw.columns and (not loaded_count or observation.get[MALFORMED]):
        records = raw.select(malformed.alias("record")).dropna()
        if count := warehouse.save(f"{MALFORMED}_{dataset.name}", records).count():
            log.warning("set %d malformed records of %s aside", count, dataset.name)
    return loaded_count


def load_csv(
    warehouse: Warehouse,
    dataset: Dataset,
    path: str,
    years: Collection[int] = REPORTING_YEARS,
) -> DataFrame:
    """:func:`load` a CSV download, and return the updated table.

    A download that lacks a required column is rejected before anything is written.
    """
    load(warehouse, dataset, read_download(warehouse.spark, dataset, path), years)
    return warehouse.dataset(dataset).read()
