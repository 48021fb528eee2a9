"""Map operators: centre, labelled points, grid clusters and k-means locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finflow.functions.geo import grid_width, mercator_cell_x, mercator_cell_y
from finflow.functions.numeric import nan_to_null, present


def geo_centre(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """One row: mean latitude and mean longitude, each skipping only its own missing values."""
    la, lo = nan_to_null(F.col(lat)), nan_to_null(F.col(lon))
    return df.agg(
        F.avg(la).alias("centre_lat"),
        F.avg(lo).alias("centre_lon"),
        F.count(la).alias("n_lat"),
        F.count(lo).alias("n_lon"),
    )


def located(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows with both coordinates present."""
    return df.where(present(lat) & present(lon))


def geo_points(df: DataFrame, lat: str = "lat", lon: str = "lon", label: str = "sector", key: str = "activity_id") -> DataFrame:
    """One labelled point per located row; a missing label (or label column) shows as N/A."""
    lab = F.coalesce(F.col(label).cast("string"), F.lit("N/A")) if label in df.columns else F.lit("N/A")
    return located(df, lat, lon).select(key, lat, lon, lab.alias("label"))


def geo_clusters(df: DataFrame, lat: str = "lat", lon: str = "lon", zoom: int = 5, cell_px: int = 80) -> DataFrame:
    """Count and centroid of located rows per Web Mercator grid cell at ``zoom``.

    Latitude is clamped to the map only to find the cell; centroids use the
    stored values.  The grid does not depend on row order, so the result is the
    same on any partitioning.
    """
    w = grid_width(zoom, cell_px)
    pts = located(df, lat, lon)
    return pts.groupBy(mercator_cell_x(lon, w).alias("cell_x"), mercator_cell_y(lat, w).alias("cell_y")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(lat).alias("centre_lat"),
        F.avg(lon).alias("centre_lon"),
    )


def cluster_pyramid(
    df: DataFrame, lat: str = "lat", lon: str = "lon", label: str = "sector", deepest: int = 18, cell_px: int = 80
) -> DataFrame:
    """Clusters of every zoom from 0 to ``deepest``, with the label of points that stand alone.

    Points are read once, into the cells of the deepest zoom; four cells make one of
    the zoom above, so all others are sums of these.  Each zoom has the cells and
    counts that :func:`geo_clusters` gives it.
    """
    width = grid_width(deepest, cell_px)
    finest = located(df, lat, lon).groupBy(mercator_cell_x(lon, width).alias("x"), mercator_cell_y(lat, width).alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(lat).alias("lat"), F.sum(lon).alias("lon"), F.max(F.coalesce(label, F.lit("N/A"))).alias("label"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    above = lambda axis: F.expr(f"shiftright({axis}, {deepest} - zoom)").alias(f"cell_{axis}")
    cells = levels.groupBy("zoom", above("x"), above("y")).agg(
        F.sum("n").alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"), F.max("label").alias("label"))
    return cells.select("zoom", "cell_x", "cell_y", "n", (F.col("lat") / F.col("n")).alias("centre_lat"), (F.col("lon") / F.col("n")).alias("centre_lon"),
                        F.when(F.col("n") == 1, F.col("label")).alias("popup"))


def valid_locations(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Located rows with coordinates on the globe and not the (0, 0) placeholder."""
    la, lo = F.col(lat), F.col(lon)
    return located(df, lat, lon).where(
        la.between(-90.0, 90.0) & lo.between(-180.0, 180.0) & ~((la == 0.0) & (lo == 0.0))
    )


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Number of the closest centre (the first of equals) and the squared distance to it."""
    return F.array_min(F.array(*[
        F.struct((F.pow(F.col("lat") - la, 2) + F.pow(F.col("lon") - lo, 2)).alias("distance"), F.lit(i).alias("cluster"))
        for i, (la, lo) in enumerate(centres)]))


def kmeans_locations(df: DataFrame, k: int = 8, key: str = "activity_id", seed: int = 42, warm_up: int = 500) -> DataFrame:
    """Cluster project locations with k-means (Euclidean in degrees) run to a fixed point.

    Spark ML's k-means, which keeps the points in memory, goes on until its centres rest
    or ``warm_up`` rounds have passed.  From there points
    are assigned and centres set to the means of their points until no point changes
    its cluster, however many rounds that takes; each round is one aggregation to k
    rows.  A cluster that empties gets the point farthest from its centre.  With
    fewer than ``k`` distinct points each one is a cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = valid_locations(df).select(key, F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    distinct = pts.select("lat", "lon").distinct().limit(k).collect()
    if len(distinct) < k:
        centres = sorted((r["lat"], r["lon"]) for r in distinct)
    else:
        feats = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
        centres = [tuple(map(float, c)) for c in KMeans(k=k, seed=seed, maxIter=warm_up, tol=0.0).fit(feats).clusterCenters()]
        centres += [None] * (k - len(centres))
    return settle_clusters(pts, centres).select(key, "cluster", "centre_lat", "centre_lon")


def settle_clusters(pts: DataFrame, centres: list[tuple[float, float] | None]) -> DataFrame:
    """``pts`` (``lat``, ``lon``) with the cluster and centre that they settle in from ``centres``; None stands for an empty cluster."""
    before = None
    while centres:
        live = [c for c in centres if c is not None]
        near = pts.select("lat", "lon", _nearest(live).alias("near"))
        if before is not None:
            near = near.withColumn("moved", _nearest(before)["cluster"] != F.col("near.cluster"))
        else:
            near = near.withColumn("moved", F.lit(True))
        found = near.groupBy("near.cluster").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count_if("moved").alias("moved"),
                                                 F.max(F.struct("near.distance", "lat", "lon")).alias("far")).collect()
        means = {r["cluster"]: (r["lat"], r["lon"]) for r in found}
        if len(means) == len(centres) and not any(r["moved"] for r in found):
            centres = [means[i] for i in range(len(centres))]
            break
        farthest = max(r["far"] for r in found)
        empty = len(centres) - len(means)
        before = live if not empty else None
        centres = [means[i] for i in sorted(means)]
        if empty:  # one at a time: the next round finds the next farthest point
            centres += [(farthest["lat"], farthest["lon"])] + [None] * (empty - 1)
    named = _nearest(centres)["cluster"] if centres else F.lit(0)
    centre = lambda i: F.get(F.array(*[F.lit(c[i]) for c in centres]), F.col("cluster")) if centres else F.lit(0.0)
    return pts.withColumn("cluster", named).select("*", centre(0).alias("centre_lat"), centre(1).alias("centre_lon"))
