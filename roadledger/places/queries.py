"""Entry points that run the spatial analyses on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.places import grid, intersections, network
from roadledger.places.secondary import find_secondary_crashes
from roadledger.places.zones import cluster_response_zones
from roadledger.sources.tables import read_crashes


def worst_intersections_per_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the ten intersections with the most casualties in each borough."""
    return intersections.rank_intersections_by_borough(read_crashes(spark, sf_dir))


def intersection_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the linear trend in yearly crash counts per intersection."""
    return intersections.compute_trends(read_crashes(spark, sf_dir))


def intersection_change_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect change points in intersection crash rates relative to the citywide baseline."""
    return intersections.detect_change_points(read_crashes(spark, sf_dir))


def crash_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count crashes and casualties per grid cell, and crashes in each cell's neighbourhood."""
    return grid.compute_cell_density(read_crashes(spark, sf_dir))


def hotspot_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge adjacent grid cells with high crash counts into hotspot regions."""
    return grid.find_hotspots(read_crashes(spark, sf_dir))


def secondary_crashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find crashes that occurred within an hour and 250 metres of an earlier crash."""
    return find_secondary_crashes(read_crashes(spark, sf_dir))


def street_network_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each street's PageRank in the graph formed by intersections with crashes."""
    return network.compute_street_pagerank(read_crashes(spark, sf_dir))


def priority_streets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 15 streets for safety work by greedy maximum coverage of casualties."""
    return network.select_max_coverage_streets(read_crashes(spark, sf_dir))


def response_zone_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster crash locations into twelve response zones and return their centroids."""
    return cluster_response_zones(read_crashes(spark, sf_dir))
