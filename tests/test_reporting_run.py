"""Tests for data marts, dashboard cards, the row count check and request handling."""

from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException

from roadledger.plans import cards, marts, queries, requests
from roadledger.plans.full_run import refresh_dashboard
from roadledger.session import create_small_dataframe
from roadledger.sources.datasets import CRASHES, PERSONS, VEHICLES
from roadledger.sources.downloads import MissingColumnsError
from roadledger.sources.files import path_exists, write_text
from roadledger.sources.mart_store import MartStore
from roadledger.sources.tables import Records, read_raw, read_records
from tests.support.results import get_physical_plan, collect_sorted_rows
from tests.support.tables import crash, detail, frame
from tests.support.tasks import watching_shuffles


def collect_overview_by_year(spark, crashes, vehicles=(), persons=()):
    records = Records(
        *map(partial(frame, spark), Records._fields, (crashes, vehicles, persons))
    )
    return {row.year: row for row in marts.dataset_overview(records).collect()}


def test_overview_compares_yearly_counts_not_rows(spark):
    overview = collect_overview_by_year(
        spark,
        crashes=[crash(1), crash(1), crash(1), crash(None), crash(None, "2021-06-01")],
        vehicles=[detail(1, 7), detail(2, 8), detail(3, 9), detail(4, 1, "2019-06-01")],
    )
    assert set(overview) == {2020, 2021}
    assert (overview[2020].no_vhc_data_am, overview[2020]["no_vhc_data_%"]) == (
        -2,
        -200.0,
    )
    assert (
        overview[2020]["no_borough_data_%"],
        overview[2020]["no_person_data_%"],
    ) == (133.33, 100.0)
    assert (overview[2021]["no_borough_data_%"], overview[2021]["no_age_data_%"]) == (
        None,
        0.0,
    )


def test_crashes_without_valid_time_are_grouped_under_null_hour(spark):
    crashes = [
        crash(1, crash_time="08:15:00", injured=2),
        crash(2, crash_time="08:59:59"),
        crash(3, crash_time="8:15", killed=1),
    ]
    assert collect_sorted_rows(
        marts.crashes_per_hour(frame(spark, "crashes", crashes))
    ) == [
        (2020, 6, 8, "08:00 - 08:59", 2, 2, 0),
        (2020, 6, None, ":00 - :59", 1, 0, 1),
    ]


def test_slice_of_exactly_five_percent_is_not_collapsed(spark):
    slices = [("Sedan", 85), ("Other", 6), ("Bus", 5), ("Bike", 4)]
    collapsed_df = cards.collapse_small_slices(
        create_small_dataframe(spark, slices, "label string, amount bigint")
    )
    assert collect_sorted_rows(collapsed_df) == [
        ("Bus", 5),
        ("Other", 10),
        ("Sedan", 85),
    ]


def test_rebuild_overwrites_marts_and_published_cards_query_them(
    spark, city, warehouse
):
    records = read_records(spark, city)
    initial_totals = collect_sorted_rows(
        marts.compute_control_totals(marts.rebuild_marts(warehouse, records))
    )
    stored_marts = marts.rebuild_marts(warehouse, records)
    assert (
        collect_sorted_rows(marts.compute_control_totals(stored_marts))
        == initial_totals
    )
    assert (
        "no_sex_data_%" in spark.table(warehouse.mart_name("dataset_overview")).columns
    )

    cards.publish_cards(warehouse)
    published_cards = cards.publish_cards(warehouse).select("card", "query").collect()
    assert len(published_cards) == len(cards.CARDS)
    for card in cards.CARDS:
        result_df = spark.sql(dict(published_cards)[card.name])
        assert result_df.collect() == card.answer(stored_marts[card.mart]).collect()


def test_card_results_are_ordered_without_recomputing_aggregates(
    spark, warehouse, tmp_path
):
    duplicate = crash(
        1, "2021-02-01", vhc_1_code="PASSENGER VEHICLE", contr_f_vhc_1="", injured=2
    )
    crashes = [
        duplicate,
        duplicate,
        crash(None, "2016-11-01", vhc_1_code=""),
        crash(2, "2023-01-01"),
    ]
    warehouse.adopt(CRASHES, frame(spark, "crashes", crashes))
    stored_marts = marts.rebuild_marts(warehouse, warehouse.records())
    with watching_shuffles(spark, tmp_path) as shuffle_metrics:
        results = cards.run_card_queries(stored_marts).collect()
    assert list(map(tuple, results)) == [
        ("totals", "Total Crashes", 2, None),
        ("totals", "Total Vehicles", 0, None),
        ("totals", "Total Persons", 0, None),
        ("vehicle_types", "Passenger Vehicle", 2, None),
        ("vehicle_types", "Other", 1, None),
        ("top_factors", "", 2, None),
        ("by_month", "2016-11", 1, 0),
        ("by_month", "2021-02", 2, 4),
    ]
    assert shuffle_metrics["read"] == shuffle_metrics["written"]


def test_failed_rebuild_leaves_all_marts_unchanged(spark, city, warehouse):
    def collect_control_totals():
        catalog_marts = {
            name: spark.table(warehouse.mart_name(name)) for name in marts.MARTS
        }
        stored_marts = MartStore(warehouse).read()
        return [
            collect_sorted_rows(marts.compute_control_totals(mart_dfs))
            for mart_dfs in (catalog_marts, stored_marts)
        ]

    records = read_records(spark, city)
    marts.rebuild_marts(warehouse, records, years=[2020])
    totals_before = collect_control_totals()
    failing_records = records._replace(
        persons=records.persons.filter("assert_true(age IS NULL) IS NULL")
    )
    with pytest.raises(SparkRuntimeException):
        marts.rebuild_marts(warehouse, failing_records)
    # Simulate an edition manifest truncated by an interrupted write.
    write_text(spark, warehouse.path("marts/edition-0.json"), '{"number": 2, "ma')
    assert collect_control_totals() == totals_before
    totals_after = collect_sorted_rows(
        marts.compute_control_totals(marts.rebuild_marts(warehouse, records))
    )
    assert collect_control_totals() == [totals_after, totals_after] != totals_before


def test_card_on_unmaterialized_mart_prunes_partitions_and_columns(
    spark, city, warehouse
):
    warehouse.adopt(CRASHES, read_records(spark, city).crashes)
    plan = get_physical_plan(queries.card_by_month(spark, warehouse.root))
    assert ">= 2016" in plan.split("PartitionFilters:")[1].split("PushedFilters:")[0]
    assert "ReadSchema: struct<crash_date:date,crash_time:string,injured:int>" in plan


def test_dashboard_refresh_is_idempotent(spark, messy, warehouse):
    open_download = partial(read_raw, spark, messy)
    initial_results = collect_sorted_rows(refresh_dashboard(warehouse, open_download))
    assert {card for card, *_ in initial_results} == {card.name for card in cards.CARDS}
    assert (
        collect_sorted_rows(refresh_dashboard(warehouse, open_download))
        == initial_results
    )


def test_invalid_download_aborts_refresh_before_any_write(spark, city, warehouse):
    def open_download(dataset):
        if dataset is PERSONS:
            raise MissingColumnsError("the persons download lacks PERSON_AGE")
        return read_raw(spark, city, dataset)

    with pytest.raises(MissingColumnsError):
        refresh_dashboard(warehouse, open_download)
    assert not path_exists(spark, warehouse.dataset(CRASHES).path)
    assert not path_exists(spark, warehouse.path("marts"))


def test_row_count_check_reports_zero_for_unloaded_data(spark, warehouse, capsys):
    warehouse.adopt(
        VEHICLES, frame(spark, "vehicles", [detail(1, 1, "2013-06-01")] * 1234)
    )
    assert requests.run_request(warehouse, None, "check") == requests.RequestOutcome(
        "check"
    )
    lines = capsys.readouterr().out.splitlines()
    assert lines[:3] + lines[13:] == [
        "       year    Crashes   Vehicles     Person",
        "       2012          0          0          0",
        "       2013          0      1,234          0",
        "      total          0      1,234          0",
    ]


@pytest.mark.parametrize(
    ("data_type", "dataset"),
    [("C", CRASHES), ("V reload", VEHICLES), ("P full reload", PERSONS)]
    + [
        (text, None)
        for text in (None, "", "c", "C ", " reload", "Creload", "check reload")
    ],
)
def test_resolve_dataset_requires_exact_dataset_code(data_type, dataset):
    assert requests.resolve_dataset(data_type) is dataset
