"""Project map and location analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finflow.operators.geo import cluster_pyramid, geo_centre, geo_clusters, geo_points, kmeans_locations
from finflow.operators.stats import correlation_matrix, numeric_columns
from finflow.plans.common import publish, table


def project_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per located project, labelled by its sector (N/A when unknown)."""
    return geo_points(table(spark, data_dir, "activities"))


def map_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre of the project map: mean latitude and mean longitude."""
    return geo_centre(table(spark, data_dir, "activities"))


def map_clusters(spark: SparkSession, data_dir: str, zoom: int = 5, cell_px: int = 80) -> DataFrame:
    """Marker clusters: count and centroid of projects per map grid cell."""
    return geo_clusters(table(spark, data_dir, "activities"), zoom=zoom, cell_px=cell_px).orderBy("cell_x", "cell_y")


def publish_map_pyramid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the marker clusters of all zoom levels, so that zooming never goes back to the projects."""
    return publish(cluster_pyramid(table(spark, data_dir, "activities")), data_dir, out_dir, "map_pyramid")


def kmeans_project_locations(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Group valid project locations into k geographic clusters."""
    return kmeans_locations(table(spark, data_dir, "activities"), k=k, seed=seed)


def activity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of every numeric column of activities."""
    a = table(spark, data_dir, "activities")
    return correlation_matrix(a, numeric_columns(a))


# Reference SQL (DuckDB).
PROJECT_MAP_POINTS_SQL = """
SELECT activity_id, lat, lon, coalesce(sector, 'N/A') AS label FROM activities
WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
"""

MAP_CENTRE_SQL = """
SELECT avg(CASE WHEN NOT isnan(lat) THEN lat END) AS centre_lat, avg(CASE WHEN NOT isnan(lon) THEN lon END) AS centre_lon,
       count(CASE WHEN NOT isnan(lat) THEN lat END) AS n_lat, count(CASE WHEN NOT isnan(lon) THEN lon END) AS n_lon
FROM activities
"""

MAP_CLUSTERS_SQL = """
WITH p AS (SELECT lat, lon, greatest(-85.0511, least(85.0511, lat)) AS cl FROM activities
           WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon))
SELECT CAST(floor((lon + 180) / 360 * 102.4) AS BIGINT) AS cell_x,
       CAST(floor((1 - asinh(tan(radians(cl))) / pi()) / 2 * 102.4) AS BIGINT) AS cell_y,
       count(*) AS n, avg(lat) AS centre_lat, avg(lon) AS centre_lon
FROM p GROUP BY 1, 2
"""

PUBLISH_MAP_PYRAMID_SQL = """
WITH p AS (SELECT lat, lon, sector, greatest(-85.0511, least(85.0511, lat)) AS cl FROM activities
           WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)),
z AS (SELECT CAST(range AS INT) AS zoom, 256 * pow(2, range) / 80 AS w FROM range(19))
SELECT zoom, CAST(floor((lon + 180) / 360 * w) AS BIGINT) AS cell_x, CAST(floor((1 - asinh(tan(radians(cl))) / pi()) / 2 * w) AS BIGINT) AS cell_y,
       count(*) AS n, avg(lat) AS centre_lat, avg(lon) AS centre_lon, CASE WHEN count(*) = 1 THEN coalesce(min(sector), 'N/A') END AS popup
FROM p, z GROUP BY 1, 2, 3
"""

_NUMERIC = ["activity_id", "planned_years", "actual_years", "delay_years", "value_usd", "lat", "lon"]


def _corr_sql() -> str:
    parts = []
    for x in _NUMERIC:
        for y in _NUMERIC:
            cx = f"CASE WHEN NOT isnan(CAST({x} AS DOUBLE)) THEN CAST({x} AS DOUBLE) END"
            cy = f"CASE WHEN NOT isnan(CAST({y} AS DOUBLE)) THEN CAST({y} AS DOUBLE) END"
            parts.append(
                f"""SELECT '{x}' AS col_x, '{y}' AS col_y, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r
FROM (SELECT {cx} AS x, {cy} AS y FROM activities) WHERE x IS NOT NULL AND y IS NOT NULL"""
            )
    return "\nUNION ALL\n".join(parts)


ACTIVITY_CORRELATIONS_SQL = _corr_sql()
