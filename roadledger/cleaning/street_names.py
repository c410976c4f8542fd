"""Resolve spelling variants of street names to canonical names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    max_by,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    str_to_map,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from roadledger.functions.geo import has_valid_coordinates, grid_cell_index
from roadledger.functions.measures import total, totals
from roadledger.functions.text import tidy
from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.sources.scratch import materialize

# Common postal abbreviations for street name prefixes and street type suffixes.
PREFIX_ABBREVIATIONS = {
    "e": "east",
    "ft": "fort",
    "mt": "mount",
    "n": "north",
    "s": "south",
    "st": "saint",
    "w": "west",
}
SUFFIX_ABBREVIATIONS = {
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "brg": "bridge",
    "cir": "circle",
    "ct": "court",
    "dr": "drive",
    "expwy": "expressway",
    "expy": "expressway",
    "hwy": "highway",
    "ln": "lane",
    "pkwy": "parkway",
    "pky": "parkway",
    "pl": "place",
    "plz": "plaza",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "str": "street",
    "ter": "terrace",
    "tpke": "turnpike",
}

_DIRECTIONS = ("n", "s", "e", "w", "north", "south", "east", "west")
# Numbers, letters and directions distinguish neighbouring streets, so never treat them as typos.
_DISTINGUISHING_WORDS_PATTERN = r"\d+|\b(?:\w\w?|north|south|east|west)\b"

CELLS_PER_DEGREE = 256
# A typo is only corrected to a name that is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 5


def resolve_street_names(crashes: DataFrame) -> DataFrame:
    """Return one row per ``spelling`` in either street column, with its canonical ``street``.

    ``matched_by`` is ``format`` for case and whitespace differences only, ``abbreviation`` for
    abbreviations or punctuation, and ``typo`` if the name was merged into a similar one at the same
    location. Ambiguous abbreviations are expanded only when spatial overlap confirms the match.
    ``mentions`` counts occurrences of the spelling, and ``street_mentions`` sums them per street.
    """
    cell = struct(
        *(grid_cell_index(axis, CELLS_PER_DEGREE) for axis in ("latitude", "longitude"))
    )
    mentions = materialize(
        crashes.select(
            explode(array("on_street_name", "cross_street_name")).alias("spelling"),
            when(has_valid_coordinates(), cell).alias("cell"),
        )
        .filter(trim("spelling") != "")
        .groupBy("spelling", "cell")
        .agg(count("*").alias("mentions"))
        .withColumn("name", normalize_street_name(col("spelling")))
    )
    mentions = materialize(
        salted_join(
            mentions, _resolve_ambiguous_abbreviations(mentions), ["name"], "left"
        )
        .withColumn("name", coalesce("fuller", "name"))
        .drop("fuller")
    )
    matched_by = (
        when(isnotnull("meant"), "typo")
        .when(col("name") != tidy("spelling"), "abbreviation")
        .otherwise("format")
    )
    return (
        mentions.groupBy("spelling", "name")
        .agg(F.sum("mentions").alias("mentions"))
        .join(_find_typos(mentions), "name", "left")
        .select(
            "spelling",
            coalesce("meant", "name").alias("street"),
            matched_by.alias("matched_by"),
            "mentions",
        )
        .withColumn(
            "street_mentions", F.sum("mentions").over(Window.partitionBy("street"))
        )
    )


def aggregate_resolved_intersections(crashes: DataFrame) -> DataFrame:
    """Count crashes and casualties per intersection, using canonical street names.

    ``spellings`` counts the intersection's distinct raw name pairs. ``commonest_spelling_crashes``
    is the crash count of the most frequent pair, the most that grouping by raw names would report.
    """
    streets = materialize(resolve_street_names(crashes).select("spelling", "street"))
    column_map = {"on_street_name": "one", "cross_street_name": "other"}
    pairs = (
        crashes.dropna(subset=list(column_map))
        .groupBy(*column_map)
        .agg(count("*").alias("crash_count"), *totals("injured", "killed"))
    )
    hot_keys = find_hot_keys(crashes, *([raw_col] for raw_col in column_map))
    for raw_col, street_col in column_map.items():
        pairs = salted_join(
            pairs, streets.toDF(raw_col, street_col), [raw_col], hot=hot_keys
        )
    street_cols = tuple(column_map.values())
    return (
        pairs.filter(col("one") != col("other"))
        .groupBy(
            least(*street_cols).alias("street_a"),
            greatest(*street_cols).alias("street_b"),
        )
        .agg(
            *totals("crash_count", "injured", "killed"),
            count("*").alias("spellings"),
            F.max("crash_count").alias("commonest_spelling_crashes"),
        )
    )


def normalize_street_name(spelling: Column) -> Column:
    """A street name tidied and written out: ``W. 12th St`` becomes ``west 12 street``."""
    unpunctuated = coalesce(tidy(translate(spelling, ".,'", "  ")), tidy(spelling))
    words = split(regexp_replace(unpunctuated, r"\b(\d+)(?:st|nd|rd|th)\b", "$1"), " ")

    def expand_abbreviation(word: Column, index: Column) -> Column:
        # In a two-word name such as "E Street", the first word is the name itself, not a prefix.
        prefix = when(size(words) > 2, _lookup_abbreviation(PREFIX_ABBREVIATIONS, word))
        # In "E St Johns Pl", "St" means "Saint" because the street type comes later.
        is_saint = (
            (word == "st")
            & (index == 1)
            & (size(words) > 3)
            & words[0].isin(*_DIRECTIONS)
        )
        later_word = when(is_saint, PREFIX_ABBREVIATIONS["st"]).otherwise(
            _lookup_abbreviation(SUFFIX_ABBREVIATIONS, word)
        )
        return coalesce(when(index == 0, prefix).otherwise(later_word), word)

    return array_join(transform(words, expand_abbreviation), " ")


def _count_names_by_cell(mentions: DataFrame) -> DataFrame:
    """Count each name's geolocated mentions per cell (``here``) and in total (``located``)."""
    cell_counts = mentions.filter(isnotnull("cell")).groupBy("name", "cell")
    cell_counts = cell_counts.agg(F.sum("mentions").alias("here"))
    name_totals = cell_counts.groupBy("name").agg(total("here").alias("located"))
    return salted_join(cell_counts, name_totals, ["name"])


def _resolve_ambiguous_abbreviations(mentions: DataFrame) -> DataFrame:
    """Map names with an ambiguous abbreviation to their expanded form (``fuller``).

    "E Broadway" may be East Broadway, but "E Street" need not be East Street. Names that are equal
    when fully expanded are merged if most mentions of either fall in the other's grid cells.
    """
    expansions = (
        PREFIX_ABBREVIATIONS
        | SUFFIX_ABBREVIATIONS
        | {PREFIX_ABBREVIATIONS["st"]: SUFFIX_ABBREVIATIONS["st"]}
    )
    expanded_words = transform(
        split("name", " "),
        lambda word: coalesce(_lookup_abbreviation(expansions, word), word),
    )
    sort_key = struct(length("name"), "located", "name", "here")
    longest_variant = F.max(sort_key).over(Window.partitionBy("cell", expanded_words))
    return (
        _count_names_by_cell(mentions)
        .withColumn("fullest", longest_variant)
        .filter(col("fullest.name") != col("name"))
        .groupBy("name", col("fullest.name").alias("fuller"))
        .agg(
            (F.sum("here") / F.max("located")).alias("own_share"),
            (F.sum("fullest.here") / F.max("fullest.located")).alias("other_share"),
        )
        .filter(greatest("own_share", "other_share") > 0.5)
        .groupBy("name")
        .agg(max_by("fuller", struct(length("fuller"), "fuller")).alias("fuller"))
    )


def _lookup_abbreviation(expansions: Mapping[str, str], word: Column) -> Column:
    entries = ",".join(f"{abbr}:{expansion}" for abbr, expansion in expansions.items())
    return try_element_at(str_to_map(lit(entries)), word)


def _find_typos(mentions: DataFrame) -> DataFrame:
    """Map misspelled names to their corrections (``meant``) using symmetric delete matching.

    Two names match if deleting at most one character from each makes them equal, which covers a
    substitution, deletion, insertion or transposition. String similarity alone would merge distinct
    streets, so most of a name's geolocated crashes must also fall in the other's grid cells. To
    avoid pairwise comparisons, each name is compared only with the most frequent match in a cell.
    """
    name = col("name")
    distinguishing_words = regexp_extract_all(
        name, lit(_DISTINGUISHING_WORDS_PATTERN), 0
    )
    delete_position = explode(sequence(lit(1), length(name) + 1))
    blocking_key = xxhash64("cell", "telling", overlay(name, lit(""), "dropped", 1))
    most_frequent = F.max(struct("located", "name")).over(Window.partitionBy("block"))
    typos = materialize(
        _count_names_by_cell(mentions)
        .withColumn("telling", distinguishing_words)
        .withColumn("dropped", delete_position)
        .withColumn("block", blocking_key)
        .select("name", "cell", "here", "located", most_frequent.alias("leader"))
        .filter(col("leader.located") >= TYPO_FREQUENCY_RATIO * col("located"))
        .distinct()
        .groupBy("name", "located", "leader")
        .agg(F.sum("here").alias("shared"))
        .filter(2 * col("shared") > col("located"))
        .groupBy("name")
        .agg(F.max("leader")["name"].alias("meant"))
    )
    # Skip chained corrections: a name that only matches another typo is too far from the real name.
    return typos.join(typos.select(name.alias("meant")), "meant", "anti")
