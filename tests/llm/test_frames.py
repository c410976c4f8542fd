"""Tests for computing columns from text and filtering documents by ID."""

import pyarrow.compute as pc
import pytest

from roadledger.llm import frames
from roadledger.llm.frames import build_id_filter, sanitize_text, with_computed_columns
from roadledger.session import temporary_settings
from tests.support.results import get_physical_plan


def test_preserves_columns_of_any_type_and_sanitizes_invalid_utf8(spark):
    input_df = spark.range(3).selectExpr(
        "timestamp '2020-01-01 12:00:00' AS at",
        "map('a', array(named_struct('b', 1.50))) AS nested",
        "NULL AS nothing",
        # Synthetic byte sequence that is not valid UTF-8.
        "string(X'61FF') AS text",
    )
    result_df = with_computed_columns(
        input_df, [sanitize_text()], lambda texts: [pc.binary_length(texts)], "size int"
    )
    assert result_df.collect() == input_df.selectExpr("*", "4 AS size").collect()


@pytest.mark.parametrize(
    ("most", "join"), [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_threshold(spark, monkeypatch, most, join):
    monkeypatch.setattr(frames, "MOST_BROADCAST_IDS", most)
    docs_df = spark.range(20).toDF("doc_id")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = docs_df.join(
            build_id_filter(docs_df.filter("doc_id < 5")), "doc_id", "left_anti"
        )
        assert join in get_physical_plan(filtered_df) and filtered_df.count() == 15
