"""Tests for loading downloads. All input files, including the malformed ones, are synthetic."""

import csv
import io
import logging
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from roadledger.loading import landed, queries
from roadledger.loading.ingest import load, load_csv, get_loadable_rows
from roadledger.loading.progress import LoadProgress
from roadledger.loading.resumable import get_completed_years, load_resumably
from roadledger.loading.year_tables import combine_year_tables
from roadledger.session import create_small_dataframe, temporary_settings
from roadledger.sources import warehouse as warehouse_module
from roadledger.sources.datasets import (
    CRASHES,
    DATASET_BY_KIND,
    DATASETS,
    REPORTING_YEARS,
)
from roadledger.sources.downloads import (
    MissingColumnsError,
    read_download,
    write_download,
)
from roadledger.sources.tables import read_landed_files, read_raw
from tests.support.results import (
    query_duckdb,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.support.tables import (
    crash,
    day,
    frame,
    parse_utc_timestamp,
    read_table,
    write_csv,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "1",
}


def download(spark, **ids_by_year):
    rows = [
        {
            "collision_id": collision_id,
            "crash_date": f"6/1/{year_key.removeprefix('in_')}",
        }
        for year_key, collision_id in ids_by_year.items()
    ]
    return frame(spark, "raw_crashes", rows).repartition(2)


def inject_failure(raw_df, collision_id):
    error_expr = when(
        col("collision_id") == collision_id, raise_error("the download broke off")
    )
    return raw_df.withColumn("borough", error_expr.cast("string"))


def stored(warehouse):
    return collect_sorted_rows(
        warehouse.dataset(CRASHES).read(), "year", "collision_id"
    )


@pytest.fixture
def filled(spark, warehouse):
    existing_rows = [
        crash(1, "2012-06-01"),
        crash(2, "2013-06-01"),
        crash(3, "2014-06-01"),
    ]
    warehouse.adopt(CRASHES, frame(spark, "crashes", existing_rows))
    return warehouse


def test_load_csv_returns_typed_rows(spark, tables, warehouse, caplog):
    write_download(
        CRASHES, read_raw(spark, tables, CRASHES), warehouse.path("download")
    )
    with caplog.at_level(logging.INFO, "roadledger"):
        loaded_df = load_csv(warehouse, CRASHES, warehouse.path("download"))
    expected = query_duckdb(
        tables, "FROM typed_crashes WHERE year(crash_date) BETWEEN 2012 AND 2023"
    )
    assert_same_rows(loaded_df.drop("year"), expected)
    assert f"loaded {len(expected)} rows of crashes" in caplog.text


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_csv_round_trip_preserves_all_values(spark, city, messy, warehouse, dataset):
    raw_df = read_raw(spark, city, dataset).unionByName(
        read_raw(spark, messy, dataset), True
    )
    write_download(dataset, raw_df, warehouse.path("download"))
    loaded_df = load_csv(warehouse, dataset, warehouse.path("download"))
    assert_same_rows(
        loaded_df,
        collect_sorted_rows(get_loadable_rows(dataset, raw_df, REPORTING_YEARS)),
    )


@pytest.mark.parametrize(
    ("kind", "downloaded", "typed"),
    [
        (
            "V",
            ["Van ", "NA", "F", "Licensed", "2.0e3", "two", "", "None"],
            ["Van ", None, "F", "Licensed", 2000, None, None, "None"],
        ),
        (
            "P",
            [
                "Ejected",
                "Head",
                "Killed",
                "n/a",
                "Helmet",
                "Bicyclist",
                "42.5",
                "M",
                "NA",
                "Glare",
            ],
            [
                "Ejected",
                "Head",
                "Killed",
                None,
                "Helmet",
                "Bicyclist",
                42,
                "M",
                None,
                "Glare",
            ],
        ),
    ],
)
def test_load_csv_casts_vehicle_and_person_columns(
    warehouse, tmp_path, kind, downloaded, typed
):
    dataset = DATASET_BY_KIND[kind]
    row = dict(
        zip(
            dataset.raw_columns,
            ["7", "8.0", "1/2/2020", "9:5", *downloaded],
            strict=True,
        )
    )
    loaded_df = load_csv(
        warehouse, dataset, write_csv(tmp_path / "download.csv", dataset, [row])
    )
    assert collect_sorted_rows(loaded_df) == [
        (7, 8, day("2020-01-02"), "09:05:00", *typed, 2020)
    ]


def test_record_with_extra_fields_is_quarantined(spark, warehouse, tmp_path, caplog):
    rows = [
        {"collision_id": n, "crash_date": "1/2/2020", "borough": f"van {n}"}
        for n in "12"
    ]
    path = Path(write_csv(tmp_path / "crashes.csv", CRASHES, rows))
    path.write_bytes(path.read_bytes().replace(b"van 2", b"van, small"))
    assert collect_sorted_rows(
        load_csv(warehouse, CRASHES, str(path)), "collision_id"
    ) == [(1,)]
    ((record,),) = collect_sorted_rows(
        spark.read.parquet(warehouse.path("malformed_crashes.parquet"))
    )
    assert "van, small" in record and "set 1 malformed records" in caplog.text


def test_load_reports_progress_before_last_task_finishes(spark, warehouse, tmp_path):
    progress_marker = tmp_path / "heard"

    def block_last_task_until_progress(batches):
        for batch in batches:
            deadline = time.monotonic() + 60
            while batch[0][0].as_py() and not progress_marker.exists():
                assert time.monotonic() < deadline
                time.sleep(0.05)
            yield batch

    ids_df = spark.range(0, 60, 1, 2).mapInArrow(
        block_last_task_until_progress, "id bigint"
    )
    raw_df = ids_df.selectExpr("id AS collision_id", "'1/2/2020' AS crash_date")
    raw_df = raw_df.unionByName(
        frame(spark, "raw_crashes", []), allowMissingColumns=True
    )
    progress = LoadProgress(
        spark, CRASHES, progress_marker.write_text, rows_per_report=20
    )
    load(warehouse, CRASHES, raw_df, progress=progress)
    reports = collect_sorted_rows(progress.reports())
    assert [report[1:4] for report in reports] == [
        (1, 20, False),
        (2, 40, False),
        (3, 60, True),
    ]
    assert 0 < reports[0][4] < reports[1][4] <= reports[2][4]


def test_final_progress_report_has_total_row_count(spark, tables):
    count_sql = "SELECT kind, count(*) FROM parsed WHERE year(day) BETWEEN 2012 AND 2023 GROUP BY ALL"
    totals = dict.fromkeys(DATASET_BY_KIND, 0) | dict(query_duckdb(tables, count_sql))
    reports_df = queries.load_progress_log(spark, tables).drop("seconds")
    assert_same_rows(
        reports_df, [(kind, 1, total, True) for kind, total in totals.items()]
    )


def test_load_overwrites_only_requested_year_partitions(spark, filled):
    def list_2012_files():
        return [
            path
            for path in filled.dataset(CRASHES).read().inputFiles()
            if "=2012" in path
        ]

    files_before = list_2012_files()
    for _ in range(2):
        raw_df = download(spark, in_2012=7, in_2014=8, in_2015=9)
        assert load(filled, CRASHES, raw_df, [2013, 2014, 2015, 2030]) == 2
        assert stored(filled) == [(2012, 1), (2014, 8), (2015, 9)]
    assert list_2012_files() == files_before


def test_failed_load_preserves_existing_rows(spark, filled):
    with pytest.raises(SparkRuntimeException):
        load(filled, CRASHES, inject_failure(download(spark, in_2012=7, in_2014=8), 8))
    assert stored(filled) == [(2012, 1), (2013, 2), (2014, 3)]


@pytest.mark.parametrize(("sound_steps", "finished"), [(0, set()), (1, {2012, 2013})])
def test_resumed_load_skips_completed_years(spark, filled, sound_steps, finished):
    raw_df = download(spark, in_2012=7, in_2014=9)
    first_run_dfs = iter(
        [raw_df, inject_failure(raw_df, 9)]
        if sound_steps
        else [inject_failure(raw_df, 7)]
    )
    load_options = {
        "load_id": "monday",
        "years": range(2012, 2015),
        "years_per_step": 2,
    }
    with pytest.raises(SparkRuntimeException):
        load_resumably(filled, CRASHES, lambda: next(first_run_dfs), **load_options)
    assert get_completed_years(filled, CRASHES, "monday") == finished
    assert (
        load_resumably(filled, CRASHES, lambda: raw_df, **load_options)
        == 2 - sound_steps
    )
    assert stored(filled) == [(2012, 7), (2014, 9)]


def test_missing_column_is_reported_before_any_write(filled, tmp_path):
    path = write_csv(tmp_path / "crashes.csv", CRASHES, [], without=["borough"])
    with pytest.raises(MissingColumnsError, match="lacks BOROUGH$"):
        load_csv(filled, CRASHES, path)
    assert len(stored(filled)) == 3


def test_columns_are_resolved_by_name_and_coordinates_are_optional(warehouse, tmp_path):
    row = {
        "collision_id": "5.0",
        "crash_date": "1/2/2020",
        "borough": 'a "q", b\r\nc\\',
    }
    path = write_csv(
        tmp_path / "crashes.csv", CRASHES, [row], without=["latitude", "longitude"]
    )
    loaded_df = load_csv(warehouse, CRASHES, path)
    assert collect_sorted_rows(loaded_df, "collision_id", "borough", "latitude") == [
        (5, row["borough"], None)
    ]


@pytest.mark.parametrize("splits", [{}, SMALL_SPLITS_CONF], ids=["whole", "in splits"])
def test_reads_mixed_line_endings_blank_lines_and_short_records(
    spark, tmp_path, splits
):
    rng, buffer = random.Random(1), io.StringIO()
    columns = CRASHES.raw_columns
    tokens = ["a", " ", '"', ",", "\n", "\r\n", "\\", "é", "#"]
    field_counts = rng.choices([len(columns), len(columns) - 4], k=500)
    records = [
        ["".join(rng.choices(tokens, k=3)) for _ in range(count)]
        for count in field_counts
    ]
    for record in (map(CRASHES.header, columns), *records):
        line_ending = rng.choice(["\n", "\r\n", "\r\n\r\n\n"])
        csv.writer(buffer, lineterminator=line_ending).writerow(record)
    (tmp_path / "crashes.csv").write_bytes(buffer.getvalue().encode())
    with temporary_settings(spark, splits):
        expected = [
            record + [None] * (len(columns) + 1 - len(record)) for record in records
        ]
        assert_same_rows(read_download(spark, CRASHES, str(tmp_path)), expected)


def test_files_with_different_column_orders_are_read_by_header(spark, tmp_path):
    row = {"collision_id": "5", "crash_date": "1/2/2020"}
    write_csv(tmp_path / "one.csv", CRASHES, [row], order_seed=1)
    write_csv(tmp_path / "two.csv", CRASHES, [row], order_seed=2)
    assert_same_rows(
        read_download(spark, CRASHES, str(tmp_path)).select(*row), [row.values()] * 2
    )
    write_csv(tmp_path / "three.csv", CRASHES, [row], without=["borough"])
    with pytest.raises(MissingColumnsError):
        read_download(spark, CRASHES, str(tmp_path))


@pytest.mark.parametrize(
    "notes",
    [
        ["plain", 'a "q", b'],
        ["plain", "a\nb", 'a\r\n\r\n"b",\n', "\n", "long\n" * 2000],
    ],
    ids=["single lines", "line breaks"],
)
def test_large_file_is_split_across_partitions(spark, tmp_path, notes):
    notes = [*notes[:-1] * 300, notes[-1], *notes[:-1] * 100]
    rows = [
        {"collision_id": str(i), "borough": note, "on_street_name": notes[-i]}
        for i, note in enumerate(notes)
    ]
    path = write_csv(tmp_path / "crashes.csv", CRASHES, rows)
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        raw_df = read_download(spark, CRASHES, path).select(*rows[0])
        assert_same_rows(raw_df, [row.values() for row in rows])
        assert raw_df.select(spark_partition_id()).distinct().count() > 1


def test_unescaped_quote_in_large_file_does_not_drop_rows(spark, tmp_path):
    rows = [{"collision_id": str(i), "borough": "5 inch"} for i in range(400)]
    path = Path(write_csv(tmp_path / "crashes.csv", CRASHES, rows))
    path.write_bytes(path.read_bytes().replace(b" inch", b'" nail', 1))
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        raw_df = read_download(spark, CRASHES, str(path))
        assert collect_sorted_rows(raw_df.groupBy("borough").count()) == [
            ("5 inch", 399),
            ('5" nail', 1),
        ]


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_type_casting_avoids_shuffle_and_parses_dates_once(spark, city, dataset):
    typed_df = get_loadable_rows(
        dataset, read_raw(spark, city, dataset), REPORTING_YEARS
    )
    assert ", ".join(map(" ".join, typed_df.dtypes)) == f"{dataset.schema}, year int"
    assert "Exchange" not in get_physical_plan(typed_df)
    assert get_physical_plan(typed_df).count(r"\d\d?/\d\d?/") == 1


def test_year_slice_uses_partition_pruning(spark, city):
    partition_filters = get_physical_plan(queries.year_slice(spark, city)).split(
        "PartitionFilters:"
    )[1]
    assert "IN (2012,2016,2020,2030)" in partition_filters


def test_write_compacts_many_partitions_into_one_file_per_year(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MOST_DIRECT_WRITERS", 1)
    rows = [crash(i, f"{2012 + i % 2}-06-01") for i in range(100)]
    warehouse.adopt(CRASHES, frame(spark, "crashes", rows).repartition(8))
    assert len(warehouse.dataset(CRASHES).read().inputFiles()) == 2


def test_year_tables_are_combined_by_column_name(spark, warehouse):
    current_df = frame(spark, "crashes", [crash(2, "2019-06-01", latitude=41.0)])
    legacy_df = current_df.drop("latitude").withColumn("collision_id", lit(1))
    legacy_df = legacy_df.select(lit(0).alias("index"), *reversed(legacy_df.columns))
    combined_df = combine_year_tables(
        warehouse,
        CRASHES,
        {2012: legacy_df, 2019: current_df, 2020: current_df.limit(0)},
    )
    actual = collect_sorted_rows(combined_df, "year", "collision_id", "latitude")
    assert actual == [(2012, 1, None), (2019, 2, 41.0)]
    with pytest.raises(MissingColumnsError, match="2012 lacks borough"):
        combine_year_tables(warehouse, CRASHES, {2012: legacy_df.drop("borough")})


def read_with_csv_module(file):
    """Parse a landed file with the csv module into (status, missing columns, header, records)."""
    text = (file["body"] or "").removeprefix("\N{BOM}")
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    if file["kind"] not in DATASET_BY_KIND:
        return "bad_kind", None, None, []
    if not records:
        return "empty", None, None, []
    missing_columns = sorted(
        set(DATASET_BY_KIND[file["kind"]].required_headers) - set(records[0])
    )
    status = "missing_columns" if missing_columns else "ok"
    return status, ",".join(missing_columns) or None, records[0], records[1:]


def test_landed_file_validation_matches_csv_module(spark, tables):
    expected = []
    for file in read_table(tables, "landed_files"):
        status, missing_columns, header, records = read_with_csv_module(file)
        length_diffs = [len(record) - len(header) for record in records]
        counts = (
            len(length_diffs),
            sum(n < 0 for n in length_diffs),
            sum(n > 0 for n in length_diffs),
        )
        expected.append(
            (
                file["file_id"],
                status,
                missing_columns,
                *(counts if header else [None] * 3),
            )
        )
    assert_same_rows(queries.validate_landed_files(spark, tables), expected)


def test_landed_file_load_matches_csv_module(spark, tables, warehouse):
    columns = CRASHES.raw_columns
    raw_data, expected_rejects = [], []
    for file in (
        file for file in read_table(tables, "landed_files") if file["kind"] == "C"
    ):
        status, _, header, records = read_with_csv_module(file)
        if status != "ok":
            expected_rejects.append((file["file_id"], None, status))
            continue
        for record_number, record in enumerate(records, start=1):
            values = dict(zip(header, record))
            if len(record) > len(header):
                expected_rejects.append((file["file_id"], record_number, "long_record"))
            else:
                raw_data.append(
                    (
                        file["file_id"],
                        *(values.get(CRASHES.header(name)) for name in columns),
                    )
                )
    raw_data = create_small_dataframe(
        spark,
        raw_data,
        "file_id bigint, " + ", ".join(f"{name} string" for name in columns),
    )

    loaded_df = landed.load_files(warehouse, CRASHES, read_landed_files(spark, tables))
    assert_same_rows(
        loaded_df,
        collect_sorted_rows(
            get_loadable_rows(CRASHES, raw_data, REPORTING_YEARS, ["file_id"])
        ),
    )
    rejects_df = spark.read.parquet(warehouse.path("landed_crashes_rejects.parquet"))
    assert_same_rows(rejects_df.drop("detail"), expected_rejects)


def test_file_with_malformed_quoting_still_gets_validation_result(spark):
    bodies = ['A,"B\n1,2', 'A,B\n1,"2"x"\n"', "A,B\r1,2"]
    files = [
        {
            "file_id": file_id,
            "kind": "C",
            "landed_at": parse_utc_timestamp("2024-01-01"),
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]
    validation_df = landed.validate_files(frame(spark, "landed_files", files))
    assert collect_sorted_rows(validation_df, "file_id", "status") == [
        (n, "missing_columns") for n in range(3)
    ]
