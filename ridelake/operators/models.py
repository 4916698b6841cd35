"""Models over bronze: pickup hotspots, fare regression, duration and cancellation.

- Hotspots: Lloyd's k-means per market.  Points stay distributed; a pass
  assigns every point to its nearest centre with a row-local expression over
  the market's centre array (no shuffle).  Only points about as far from two
  centres can change sides in the next steps, so one task per market makes
  many steps over a bounded number of these and the sums of all others, until
  the centres have moved so far that a new pass is due.  Only the centres,
  ``k`` per market, reach the driver.
- Fare regression: ordinary least squares per market, solved in closed form
  from one pass of numerically stable moment aggregates
  (``var_pop``/``covar_pop`` merge partial results, so a hot market is
  combined map-side like any other).
- Duration and cancellation: Spark ML pipelines trained on a deterministic
  hash split by trip id and scored on the held-out trips.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ridelake.functions.columns import CANCELED, is_finite
from ridelake.session import ship_package

# ---------------------------------------------------------------- hotspots


#: Centres sent to every task; with more, the join shuffles.
MAX_BROADCAST_CENTRES = 100_000

#: Points of a market that one task moves centres over.
NEAR_POINTS = 100_000

#: Bands of gaps per doubling, and the band of points as far from two centres.
BANDS, LOWEST_BAND = 4, -10_000


def _pickup_points(trips: DataFrame) -> DataFrame:
    lat, lon = F.col("pickup_lat"), F.col("pickup_lon")
    return trips.where(
        F.col("market").isNotNull() & is_finite(lat) & is_finite(lon) & ~((lat == 0) & (lon == 0))
    ).select("market", lat.alias("lat"), lon.alias("lon"))


def _initial_centres(points: DataFrame, k: int, seed: int) -> list[tuple]:
    """Up to k distinct pseudo-random points per market, chosen by hashed maxima."""
    picks = [
        F.max_by(F.struct("lat", "lon"), F.xxhash64("lat", "lon", F.lit(seed + i))).alias(f"c{i}")
        for i in range(k)
    ]
    rows = points.groupBy("market").agg(*picks).collect()
    centres = []
    for r in rows:
        seen = []
        for i in range(k):
            c = r[f"c{i}"]
            pair = (c["lat"], c["lon"])
            if pair not in seen:
                seen.append(pair)
        centres.extend((r["market"], cid, la, lo) for cid, (la, lo) in enumerate(seen))
    return centres


def _with_market(rows: DataFrame, markets: DataFrame, few: bool) -> DataFrame:
    """Joins one row per market; that moves no other rows as long as there are few markets."""
    return rows.join(F.broadcast(markets) if few else markets, "market")


def _assign(points: DataFrame, centres: DataFrame, k: int, few: bool) -> DataFrame:
    """Nearest of each point's up to k centres: smallest squared distance, then smallest id.

    ``gap`` is how much farther away the next centre is; null if there is none.
    """
    per_market = centres.groupBy("market").agg(
        F.sort_array(F.collect_list(F.struct("cluster_id", "clat", "clon"))).alias("centres")
    )

    def squared(i: int) -> F.Column:
        centre = F.get("centres", F.lit(i))
        north, east = F.col("lat") - centre["clat"], F.col("lon") - centre["clon"]
        return north * north + east * east

    # One column per centre: array functions with lambdas take ten times as long.
    distances, none = [f"d{i}" for i in range(k)], F.lit(None).cast("double")
    at = F.coalesce(*[F.when(F.col(d) == F.col("nearest"), i) for i, d in enumerate(distances)])
    second = F.least(none, none, *[F.when(F.col("at") != i, F.col(d)) for i, d in enumerate(distances)])
    return (
        _with_market(points, per_market, few)
        .select("*", *[squared(i).alias(d) for i, d in enumerate(distances)])
        .withColumn("nearest", F.least(none, none, *distances))
        .withColumn("at", at)
        .select(
            "market",
            "lat",
            "lon",
            F.get("centres", "at")["cluster_id"].alias("cluster_id"),
            (F.sqrt(second) - F.sqrt("nearest")).alias("gap"),
        )
    )


def _means(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("market", "cluster_id").agg(
        F.avg("lat").alias("clat"), F.avg("lon").alias("clon"), F.count(F.lit(1)).alias("trips")
    )


def _near_and_far(assigned: DataFrame, near_points: int, few: bool) -> DataFrame:
    """Points that may soon change their centre, and all others added up per centre.

    Points are banded by the logarithm of ``gap``.  A market's lowest bands, together up to
    ``near_points`` points, are near and stay single, equal points in one row.  For the
    others ``near_lat`` is null.  ``last`` is the highest near band, null if none is.
    """
    band = F.when(F.col("gap") == 0, LOWEST_BAND).otherwise(F.floor(BANDS * F.log2("gap")))
    banded = assigned.withColumn("band", band.cast("int"))
    running = F.sum("n").over(Window.partitionBy("market").orderBy(F.col("band").asc_nulls_last()))
    last = (
        banded.groupBy("market", "band")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("market", "band", running.alias("n"))
        .groupBy("market")
        .agg(F.max(F.when(F.col("n") <= near_points, F.col("band"))).alias("last"))
    )
    near = F.col("band") <= F.col("last")
    single = [F.when(near, F.col(c)).alias(f"near_{c}") for c in ("lat", "lon")]
    return (
        _with_market(banded, last, few)
        .groupBy("market", "cluster_id", "last", *single)
        .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("n"))
    )


def _move_centres(centres: pd.DataFrame, rows: pd.DataFrame, tol: float) -> pd.DataFrame:
    """Steps of Lloyd's algorithm for one market, as many as its near points allow.

    A far point keeps its centre as long as no centre has moved by half the point's gap.
    """
    centres = centres.sort_values("cluster_id")
    ids, at = centres["cluster_id"].to_numpy(), centres[["clat", "clon"]].to_numpy()
    is_far = rows["near_lat"].isna().to_numpy()
    n = rows["n"].to_numpy(float)
    # The far points' sums and numbers by centre, and the near points one by one.
    far = np.zeros((len(ids), 3))
    sums = np.column_stack([rows["lat"] * n, rows["lon"] * n, n])
    far[np.searchsorted(ids, rows["cluster_id"][is_far])] = sums[is_far]
    near_lat, near_lon, weight = (column[~is_far] for column in (rows["near_lat"].to_numpy(), rows["near_lon"].to_numpy(), n))
    last = rows["last"].iloc[0]
    reach = np.inf if not is_far.any() else 0.0 if pd.isna(last) else 0.499 * 2 ** ((last + 1) / BANDS)
    start, settled = at, False
    while not settled and np.hypot(*(at - start).T).max() <= reach:
        nearest, least = np.zeros(len(weight), int), np.full(len(weight), np.inf)
        for i, (lat, lon) in enumerate(at):
            distance = (near_lat - lat) ** 2 + (near_lon - lon) ** 2
            nearest[distance < least] = i
            np.minimum(least, distance, out=least)
        added = (weight * near_lat, weight * near_lon, weight)
        sums = far + np.column_stack([np.bincount(nearest, value, len(ids)) for value in added])
        kept = sums[:, 2] > 0
        moved = sums[kept, :2] / sums[kept, 2:]
        scale = np.maximum(1, np.maximum(abs(moved), abs(at[kept])))
        settled = bool(kept.all() and (abs(moved - at[kept]) <= tol * scale).all())
        ids, at, start, far = ids[kept], moved, start[kept], far[kept]
    return pd.DataFrame(
        {"market": centres["market"].iloc[0], "cluster_id": ids, "clat": at[:, 0], "clon": at[:, 1], "settled": settled}
    )


def pickup_hotspot_clusters(
    trips: DataFrame, k: int = 8, tol: float = 1e-12, seed: int = 17, near_points: int = NEAR_POINTS
) -> DataFrame:
    """k pickup hotspots per market: centres equal the means of their nearest points.

    Iterates until the centres stop moving (a fixed point of Lloyd's
    algorithm); clusters that lose all points are dropped.  Each pass reads
    only the points of markets whose centres still move, so a market that
    converges early costs nothing further until the final pass.
    ``near_points`` bounds the points of a market that one task works on; it
    changes the number of passes, not the result.
    """
    spark = trips.sparkSession
    ship_package(spark)
    points = _pickup_points(trips).persist(StorageLevel.MEMORY_AND_DISK)
    schema = "market string, cluster_id int, clat double, clon double"
    centres_by_market: dict = {}
    try:
        for m, c, la, lo in _initial_centres(points, k, seed):
            centres_by_market.setdefault(m, []).append((m, c, la, lo))
        few = len(centres_by_market) * k <= MAX_BROADCAST_CENTRES
        active = set(centres_by_market)
        while active:
            centres = spark.createDataFrame([row for m in active for row in centres_by_market[m]], schema)
            # The join with the centres keeps the points of these markets only.
            rows = _near_and_far(_assign(points, centres, k, few), near_points, few)
            moved = (
                centres.groupBy("market")
                .cogroup(rows.groupBy("market"))
                .applyInPandas(partial(_move_centres, tol=tol), f"{schema}, settled boolean")
                .collect()
            )
            for m in active:
                centres_by_market[m] = []
            for m, c, la, lo, _ in moved:
                centres_by_market[m].append((m, c, la, lo))
            active = {r["market"] for r in moved if not r["settled"]}
        current = [row for rows_ in centres_by_market.values() for row in rows_]
        final = _means(_assign(points, spark.createDataFrame(current, schema), k, few)).collect()
    finally:
        points.unpersist()
    return spark.createDataFrame(
        [(r["market"], r["cluster_id"], r["clat"], r["clon"], r["trips"]) for r in final],
        "market string, cluster_id int, center_lat double, center_lon double, trips bigint",
    )


# ---------------------------------------------------------- fare regression


def fare_linear_model(trips: DataFrame, singular_tol: float = 1e-12) -> DataFrame:
    """Per market OLS of fare on distance_km and duration_sec, with r2.

    Coefficients are null with fewer than 3 rows or a singular design
    (collinear or constant regressors); r2 is null when the fare has no
    spread or the coefficients are null.
    """
    used = trips.where(
        F.col("market").isNotNull() & is_finite("fare") & is_finite("distance_km") & F.col("duration_sec").isNotNull()
    ).select(
        "market",
        F.col("distance_km").alias("x1"),
        F.col("duration_sec").cast("double").alias("x2"),
        F.col("fare").alias("y"),
    )
    m = used.groupBy("market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.avg("y").alias("my"),
        F.var_pop("x1").alias("v11"),
        F.var_pop("x2").alias("v22"),
        F.covar_pop("x1", "x2").alias("v12"),
        F.covar_pop("x1", "y").alias("v1y"),
        F.covar_pop("x2", "y").alias("v2y"),
        F.var_pop("y").alias("vyy"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    ok = (F.col("rows") >= 3) & (det > F.lit(singular_tol) * F.col("v11") * F.col("v22")) & (det > 0)
    a = F.when(ok, (F.col("v22") * F.col("v1y") - F.col("v12") * F.col("v2y")) / det)
    b = F.when(ok, (F.col("v11") * F.col("v2y") - F.col("v12") * F.col("v1y")) / det)
    fitted = m.select("*", a.alias("a"), b.alias("b"))
    intercept = F.col("my") - F.col("a") * F.col("m1") - F.col("b") * F.col("m2")
    explained = (F.col("a") * F.col("v1y") + F.col("b") * F.col("v2y")) / F.col("vyy")
    r2 = F.when(F.col("a").isNotNull() & (F.col("vyy") > 0), explained)
    return fitted.select(
        "market",
        intercept.alias("intercept"),
        F.col("a").alias("coef_distance_km"),
        F.col("b").alias("coef_duration_sec"),
        "rows",
        r2.alias("r2"),
    )


# ------------------------------------------------------- ML pipelines


def _category(c: str) -> F.Column:
    """A non-empty category label (ML attribute names may not be empty)."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("(none)")).otherwise(F.col(c))


def holdout_flag(trip_id: str = "trip_id", percent: int = 20, seed: int = 11) -> F.Column:
    """Deterministic held-out flag by hashed trip id (copies of a trip stay together)."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(trip_id), F.lit("")), F.lit(seed)), F.lit(100)) < percent


def _time_features(df: DataFrame) -> DataFrame:
    hour = F.hour("ts").cast("double")
    angle = hour * F.lit(2 * math.pi / 24)
    return df.withColumn("hour_sin", F.sin(angle)).withColumn("hour_cos", F.cos(angle))


def trip_duration_model(trips: DataFrame, max_iter: int = 40, max_depth: int = 5) -> DataFrame:
    """Gradient-boosted regression of duration on market, hour, distance and pickup point.

    Trains on valid trips outside the held-out split and returns the held-out
    trips with their predicted duration.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    valid = trips.where(
        F.col("ts").isNotNull()
        & F.col("duration_sec").between(0, 21600)
        & is_finite("distance_km")
        & is_finite("pickup_lat")
        & is_finite("pickup_lon")
    ).select(
        "trip_id",
        _category("market").alias("market"),
        "ts",
        "distance_km",
        "pickup_lat",
        "pickup_lon",
        F.col("duration_sec").cast("double").alias("label"),
    )
    data = _time_features(valid).withColumn("held_out", holdout_flag())
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="market", outputCol="market_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["market_idx"], outputCols=["market_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["market_vec", "hour_sin", "hour_cos", "distance_km", "pickup_lat", "pickup_lon"],
                outputCol="features",
            ),
            GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=5),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select(
        "trip_id",
        "market",
        "ts",
        "distance_km",
        F.col("label").cast("int").alias("duration_sec"),
        F.col("prediction").alias("predicted_duration_sec"),
    )


def with_rider_history(trips: DataFrame) -> DataFrame:
    """Adds the rider's training trips of earlier UTC days, and how many were canceled.

    ``trips`` has rider_id, ts, label (1 if canceled) and held_out.  Columns added: prior_trips and
    prior_cancels, both 0 without a rider or a history.  Only one row per rider and day is ordered.
    """
    known = ~F.col("held_out")
    earlier = Window.partitionBy("rider_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        trips.where(F.col("rider_id").isNotNull())
        .groupBy("rider_id", F.to_date("ts").alias("day"))
        .agg(F.count_if(known).alias("n"), F.sum(F.when(known, F.col("label")).otherwise(0.0)).alias("cancels"))
        .select("rider_id", "day", F.sum("n").over(earlier).alias("n"), F.sum("cancels").over(earlier).alias("cancels"))
    )
    joined = trips.withColumn("day", F.to_date("ts")).join(days, ["rider_id", "day"], "left")
    return joined.select(
        *trips.columns,
        F.coalesce("n", F.lit(0)).alias("prior_trips"),
        F.coalesce("cancels", F.lit(0.0)).alias("prior_cancels"),
    )


def cancellation_risk_model(trips: DataFrame, reg: float = 0.01) -> DataFrame:
    """Logistic model of the chance a trip is canceled, scored on held-out trips.

    Features: market, hour of day, distance and the rider's trips and
    cancellations on earlier days, as far as they are in the training split.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    status = F.lower(F.trim(F.col("status")))
    base = trips.where(F.col("status").isNotNull() & F.col("ts").isNotNull() & is_finite("distance_km")).select(
        "trip_id",
        _category("market").alias("market"),
        "rider_id",
        "ts",
        "distance_km",
        status.isin(CANCELED, "cancelled").cast("double").alias("label"),
    )
    data = _time_features(base).withColumn("held_out", holdout_flag())
    with_history = with_rider_history(data)
    with_history = with_history.withColumn(
        "prior_cancel_rate", (F.col("prior_cancels") + 0.1) / (F.col("prior_trips") + 1.0)
    ).withColumn("log_prior_trips", F.log1p("prior_trips"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="market", outputCol="market_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["market_idx"], outputCols=["market_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["market_vec", "hour_sin", "hour_cos", "distance_km", "log_prior_trips", "prior_cancel_rate"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )
    model = pipeline.fit(with_history.where(~F.col("held_out")))
    scored = model.transform(with_history.where(F.col("held_out")))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "trip_id",
        "market",
        "rider_id",
        "ts",
        F.col("label").cast("boolean").alias("canceled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


# Reference SQL (DuckDB dialect) for the fare regression, from population
# moments per market.
FARE_LINEAR_MODEL_SQL = """
WITH u AS (
  SELECT market, distance_km AS x1, CAST(duration_sec AS DOUBLE) AS x2, fare AS y FROM bronze_trips
  WHERE market IS NOT NULL AND fare IS NOT NULL AND isfinite(fare) AND distance_km IS NOT NULL
    AND isfinite(distance_km) AND duration_sec IS NOT NULL
), m AS (
  SELECT market, count(*) AS rows, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
         var_pop(x1) AS v11, var_pop(x2) AS v22, covar_pop(x1, x2) AS v12, covar_pop(x1, y) AS v1y,
         covar_pop(x2, y) AS v2y, var_pop(y) AS vyy
  FROM u GROUP BY market
), f AS (
  SELECT *, v11 * v22 - v12 * v12 AS det FROM m
), c AS (
  SELECT *, CASE WHEN rows >= 3 AND det > 1e-12 * v11 * v22 AND det > 0 THEN (v22 * v1y - v12 * v2y) / det END AS a,
            CASE WHEN rows >= 3 AND det > 1e-12 * v11 * v22 AND det > 0 THEN (v11 * v2y - v12 * v1y) / det END AS b
  FROM f
)
SELECT market, my - a * m1 - b * m2 AS intercept, a AS coef_distance_km, b AS coef_duration_sec, rows,
       CASE WHEN a IS NOT NULL AND vyy > 0 THEN (a * v1y + b * v2y) / vyy END AS r2
FROM c
"""
