"""Detection of secondary crashes, such as those in traffic queued behind an earlier crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from roadledger.functions.clock import crash_epoch_seconds, has_valid_time
from roadledger.functions.geo import (
    COORDINATE_COLUMNS,
    SearchGrid,
    is_within_distance,
    has_valid_coordinates,
    position,
)
from roadledger.operators.crashes import CRASH_KEYS, drop_null_collision_ids
from roadledger.operators.skew import salted_join
from roadledger.sources.scratch import materialize

SITE_KEYS = (*COORDINATE_COLUMNS, "moment")


def find_secondary_crashes(
    crashes: DataFrame, radius_metres: float = 250, window_seconds: int = 3600
) -> DataFrame:
    """Find crashes with an earlier crash within ``radius_metres`` and ``window_seconds``.

    ``primary_id`` identifies the most recent of those earlier crashes.

    The join runs on crash groups (the ``party`` column) rather than rows. A site is a position and
    timestamp. Crashes reported only at the same single site have identical results and form one
    group, so a default position and time on a third of all reports is searched only once. A crash
    with conflicting reported sites forms its own multi-site group.
    """
    reports = drop_null_collision_ids(crashes).filter(
        has_valid_coordinates() & has_valid_time()
    )
    reports = reports.select(
        "collision_id", *COORDINATE_COLUMNS, crash_epoch_seconds().alias("moment")
    )
    group_members = materialize(_with_crash_group(reports))
    pairs = _join_nearby_sites(
        materialize(_aggregate_group_sites(reports, group_members)),
        radius_metres,
        window_seconds,
    )
    group_summaries = _summarise_pairs(pairs)
    return salted_join(group_members, group_summaries, ["party"]).select(
        "collision_id", "earlier_crashes", "closest.primary_id", "closest.delay_seconds"
    )


def _with_crash_group(reports: DataFrame) -> DataFrame:
    """Return one row per crash with its group key, ``party``.

    Single-site crashes are keyed by site. Multi-site crashes also include their own id as
    ``scattered_id``, which makes their key unique.
    """
    min_site = struct(*(F.min(name).alias(name) for name in SITE_KEYS))
    max_site = struct(*(F.max(name).alias(name) for name in SITE_KEYS))
    multi_site_id = when(min_site != max_site, col("collision_id"))
    group_key = struct(min_site.alias("site"), multi_site_id.alias("scattered_id"))
    return reports.groupBy("collision_id").agg(group_key.alias("party"))


def _aggregate_group_sites(reports: DataFrame, group_members: DataFrame) -> DataFrame:
    """Return the crash count (``ids``) and minimum crash id (``first_id``) per group and site."""
    is_multi_site = isnotnull("party.scattered_id")
    multi_site_reports = salted_join(
        reports, group_members.filter(is_multi_site), CRASH_KEYS
    ).distinct()
    return (
        group_members.filter(~is_multi_site)
        .select("*", "party.site.*")
        .unionByName(multi_site_reports)
        .groupBy("party", *SITE_KEYS)
        .agg(count("*").alias("ids"), F.min("collision_id").alias("first_id"))
    )


def _join_nearby_sites(
    sites: DataFrame, radius_metres: float, window_seconds: int
) -> DataFrame:
    """Join each site to nearby earlier sites, using grid cell and time bucket as join keys."""
    grid = SearchGrid(radius_metres)
    time_bucket = floor(col("moment") / window_seconds)
    is_multi_site = isnotnull("party.scattered_id")
    # Explode one side by grid cell and the other by time bucket: six copies rather than nine.
    earlier = sites.withColumn("there", position()).select(
        explode(grid.nearby_cells()).alias("cell"),
        time_bucket.alias("slot"),
        "there",
        col("moment").alias("then"),
        # Sort key: latest first, then by id. Unlike a struct, a number can be hash-aggregated.
        expr(f"first_id - CAST(moment AS DECIMAL(15)) * {2**64}").alias("recency"),
        is_multi_site.alias("met_scattered"),
        "ids",
        "first_id",
    )
    later = sites.select(
        "party", "moment", position().alias("here"), grid.home_cell().alias("cell")
    ).withColumn("slot", explode(array(time_bucket - 1, time_bucket)))
    return (
        salted_join(later, earlier, ["cell", "slot"])
        .withColumn("delay_seconds", col("moment") - col("then"))
        .filter(col("delay_seconds").between(1, window_seconds))
        .filter(is_within_distance(radius_metres, col("here"), col("there")))
        .filter(~col("party.scattered_id").eqNullSafe(col("first_id")))
        .withColumn("may_repeat", is_multi_site | col("met_scattered"))
    )


def _summarise_pairs(pairs: DataFrame) -> DataFrame:
    """Return each group's count of earlier crashes and the most recent of them (``closest``).

    Two groups can match more than once only if one is multi-site. Those matches are deduplicated
    with an extra grouping key. All other matches are summed by map-side partial aggregation.
    """
    match_count = when(isnull("met_again"), F.sum("ids")).otherwise(F.max("ids"))
    closest = struct(
        F.min("delay_seconds").alias("delay_seconds"),
        min_by("first_id", "recency").alias("primary_id"),
    )
    return (
        pairs.withColumn("met_again", when(col("may_repeat"), col("first_id")))
        .groupBy("party", "met_again")
        .agg(match_count.alias("met"), closest.alias("closest"))
        .groupBy("party")
        .agg(F.sum("met").alias("earlier_crashes"), F.min("closest").alias("closest"))
    )
