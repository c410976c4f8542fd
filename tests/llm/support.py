"""Small synthetic corpora and helpers for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadledger.crosscheck import statement
from roadledger.session import create_small_dataframe
from tests.support.results import assert_same_rows

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "É é\N{NO-BREAK SPACE}ß\N{IDEOGRAPHIC SPACE}\N{IDEOGRAPHIC SPACE}語 🚲🚲 \x00\x1c\x85 ٣½",
    "it's  we'll 'VE ''re\n\n  x'd' ",
    "before <|endoftext|> after",
    "z" * 3000,
    "la " * 400,
)

# Short strings drawn from the character classes that the pre-tokenization rules distinguish.
edge_case_text_strategy = strategies.text(
    "'strevmld aZ9.!\n\t\x1c\x85\xa0é語٣🚲　", max_size=30
)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words that share no word sequences with those from another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeinorsté", k=rng.randint(3, 11))) for _ in range(count)
    ]


def replace_random_words(words: list[str], seed: int, count: int) -> list[str]:
    """Return a copy of ``words`` with ``count`` randomly chosen words replaced."""
    replaced_indices = set(random.Random(seed).sample(range(len(words)), count))
    return [
        f"new{seed}x{i}" if i in replaced_indices else word
        for i, word in enumerate(words)
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(id, text)`` pairs."""
    return create_small_dataframe(
        spark, rows, f"{id_column} bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one with a dotted name."""
    return df.withColumns({name: lit("clutter") for name in (*names, "_0", "odd.name")})


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str, table: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement("roadledger.llm", query_name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
