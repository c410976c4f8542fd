"""Migration from one table per year to a single table partitioned by year."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadledger.sources.datasets import Dataset
from roadledger.sources.downloads import MissingColumnsError
from roadledger.sources.warehouse import Warehouse


def combine_year_tables(
    warehouse: Warehouse, dataset: Dataset, tables: Mapping[int, DataFrame]
) -> DataFrame:
    """Write each of ``tables`` to its year partition, and return the combined table.

    Schemas changed over the years, so columns are matched by name. Columns outside the dataset's
    schema, such as a row number, are dropped; missing optional columns are filled with nulls.
    """
    table = warehouse.dataset(dataset)
    if tables:
        conformed = (
            _conform_to_schema(dataset, year, df) for year, df in tables.items()
        )
        table.replace(
            reduce(DataFrame.unionByName, conformed), [(year,) for year in tables]
        )
    return table.read()


def _conform_to_schema(dataset: Dataset, year: int, df: DataFrame) -> DataFrame:
    missing = [field for field in dataset.fields if field.name not in df.columns]
    missing_required = [field.name for field in missing if field.required]
    if missing_required:
        raise MissingColumnsError(
            f"the {dataset.name} table of {year} lacks {', '.join(missing_required)}"
        )
    cast_exprs = (
        f"CAST({'NULL' if field in missing else field.name} AS {field.type.sql}) AS {field.name}"
        for field in dataset.fields
    )
    return df.selectExpr(*cast_exprs).withColumn("year", lit(year))
