"""Tests that CSV parsing matches Python's ``csv`` module. All files are synthetic dirty data."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from roadledger.session import temporary_settings
from roadledger.sources.csv_files import CsvFiles
from tests.support.results import assert_same_rows, get_physical_plan

COLUMN_NAMES = ["a", "b", "c", "d"]
HEADER = ",".join(COLUMN_NAMES)
EDGE_CASE_RECORDS = [
    '26" bike,"a\nb",20" bike,x',
    "1,a￿b,2,3",
    '1,"Sedan\r",,',
    '1,2,3,"Sedan\r"',
    HEADER,
    "   ",
    '"",""""," a ","x"y"',
    '\N{BOM}1,"\r\n\r\n""b"",\n",\\,#',
    "short,record",
    "1,2\r3,4",
]


@pytest.fixture(params=[700, 2**27], ids=["small splits", "one split"])
def read(request, spark, tmp_path):
    def read_csv_text(text):
        (tmp_path / "file.csv").write_bytes(text.encode())
        with temporary_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(request.param)}
        ):
            return CsvFiles(spark, str(tmp_path)).read(COLUMN_NAMES)

    return read_csv_text


def parse_csv_records(text):
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [record + [None] * (len(COLUMN_NAMES) - len(record)) for record in records]


def test_parses_edge_case_records_with_mixed_line_endings(read):
    rng = random.Random(1)
    records = [
        HEADER,
        *rng.choices(EDGE_CASE_RECORDS, k=300),
        '1,"' + "long\n" * 500 + '",2,3',
    ]
    text = "".join(
        record + rng.choice(["\n", "\r\n", "\r\n\r\n\n"]) for record in records
    )
    assert_same_rows(
        read(f"\N{BOM}\r\n{text}"),
        [[*record, None] for record in parse_csv_records(text)],
    )


def test_parses_random_quotes_and_line_endings(read):
    random_text = "".join(
        random.Random(2).choices('aé",\n\r', [3, 1, 3, 3, 2, 1], k=8000)
    )
    text = f'{HEADER}\n{random_text}x"x\n'
    expected = [
        record if len(record) == 4 else [None] * 4 for record in parse_csv_records(text)
    ]
    assert_same_rows(read(text).drop("_4"), expected)


def test_records_with_extra_fields_or_unclosed_quotes_keep_only_raw_text(read):
    df = read(f'{HEADER}\n1,van, small,2,3\n1,2,3,4\n1,"never\nclosed')
    corrupt_records = ["1,van, small,2,3", '1,"never\nclosed']
    assert_same_rows(
        df,
        [
            ["1", "2", "3", "4", None],
            *([*[None] * 4, text] for text in corrupt_records),
        ],
    )


def test_unmatched_quote_preserves_rows_and_parallelism_without_shuffle(
    spark, tmp_path
):
    (tmp_path / "file.csv").write_text(f'{HEADER}\n5" nail,,,\n' + "1,2,3,4\n" * 1000)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        df = CsvFiles(spark, str(tmp_path)).read(COLUMN_NAMES)
    partition_counts = df.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts) == 4
        and sum(count for _, count in partition_counts) == 1001
    )
    assert "Exchange" not in get_physical_plan(df)
