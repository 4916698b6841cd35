"""Freshness and volume monitoring over object listings and scan history.

Object statistics aggregate a listing table (path, size, last_modified), so a
single job covers any number of watched prefixes and objects.  Prefix matching
is plain text: a path is under a prefix when it starts with it, so
``bronze/trips`` also covers ``bronze/trips_v2``.  The match is computed as an
equi-join on ``substring(path, 1, len(prefix))``, one probe per distinct
prefix length, so it shuffles by key instead of comparing every path with
every prefix.

Scan-history operators order each prefix's scans in time.  To keep any one
task's share bounded however long the history grows, ordering windows run
per (prefix, UTC day) and the day boundaries are stitched with a small per-day
aggregate.

Ages: a scan breaches when its newest object exists, the SLA is positive and
the age truncated toward zero to whole seconds exceeds the SLA (900.9 s does
not breach 900 s; 901 s does).  An empty prefix reports the age 1e12 and never
breaches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.columns import minute_of, seconds_between, trunc_to_long

NO_OBJECT_AGE = 1e12
# Watch lists up to this many prefixes are broadcast to the listing scan.
MAX_BROADCAST_PREFIXES = 100_000
DEFAULT_SLA_SECONDS = 900

STATS_COLUMNS = ["prefix", "objects_total", "last_modified", "last_modified_seconds"]


def epoch_seconds_floor(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(1_000_000.0)).cast("bigint")


def prefixes_frame(spark: SparkSession, prefixes: list[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in dict.fromkeys(prefixes)], "prefix string")


def objects_under(listing: DataFrame, prefixes: list[str]) -> DataFrame:
    """(prefix, path, size, last_modified) for every listed row under a watched prefix.

    One object may fall under several prefixes.  The prefix list is small
    configuration; the listing is matched by equi-join per prefix length.
    """
    spark = listing.sparkSession
    watch = prefixes_frame(spark, prefixes).withColumn("__len", F.length("prefix"))
    lengths = sorted({len(p) for p in prefixes})
    probes = listing.select(
        "*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("__len")
    ).where(F.length("path") >= F.col("__len"))
    keyed = probes.withColumn("prefix", F.substring("path", 1, F.col("__len")))
    # The watch list's size is known here; a long list is joined by shuffle instead.
    if len(prefixes) <= MAX_BROADCAST_PREFIXES:
        watch = F.broadcast(watch)
    return keyed.join(watch, ["prefix", "__len"]).drop("__len")


def prefix_object_stats(listing: DataFrame, prefixes: list[str]) -> DataFrame:
    """Per watched prefix: distinct objects, newest modification, its epoch seconds.

    Every given prefix gets a row; an empty one has 0 objects, a null time
    and 0 seconds.
    """
    spark = listing.sparkSession
    under = objects_under(listing, prefixes)
    stats = under.groupBy("prefix").agg(
        F.count_distinct("path").alias("objects_total"),
        F.max("last_modified").alias("last_modified"),
    )
    # One row per watched prefix at most, so its size is bounded by the list.
    if len(prefixes) <= MAX_BROADCAST_PREFIXES:
        stats = F.broadcast(stats)
    return (
        prefixes_frame(spark, prefixes)
        .join(stats, "prefix", "left")
        .select(
            "prefix",
            F.coalesce("objects_total", F.lit(0)).cast("bigint").alias("objects_total"),
            "last_modified",
            F.coalesce(epoch_seconds_floor("last_modified"), F.lit(0)).cast("bigint").alias("last_modified_seconds"),
        )
    )


def with_freshness(stats: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Add scan_ts (= as_of) and the age of the newest object in seconds.

    The age has microsecond precision, is negative for objects newer than
    as_of, and is 1e12 for a prefix without objects.
    """
    scan_ts = F.lit(as_of).cast("timestamp")
    age = F.coalesce(seconds_between(scan_ts, "last_modified"), F.lit(NO_OBJECT_AGE))
    return stats.select(*STATS_COLUMNS, scan_ts.alias("scan_ts"), age.alias("freshness_seconds"))


def breach_flag(last_modified: Column, age: Column, sla_seconds: int) -> Column:
    return last_modified.isNotNull() & F.lit(sla_seconds > 0) & (trunc_to_long(age) > F.lit(sla_seconds))


def freshness_watch(
    listing: DataFrame, prefixes: list[str], as_of, sla_seconds: int = DEFAULT_SLA_SECONDS
) -> DataFrame:
    """One scan: stats, age and breach flag per watched prefix at ``as_of``."""
    scans = with_freshness(prefix_object_stats(listing, prefixes), as_of)
    return scans.select(
        "prefix",
        "scan_ts",
        "objects_total",
        "last_modified",
        "last_modified_seconds",
        "freshness_seconds",
        breach_flag(F.col("last_modified"), F.col("freshness_seconds"), sla_seconds).alias("breach"),
    )


def distinct_scans(scans: DataFrame, prefer: str) -> DataFrame:
    """One row per (prefix, scan_ts): exact repeats collapse, else the largest ``prefer`` wins."""
    cols = [c for c in scans.columns if c not in ("prefix", "scan_ts")]
    order = F.struct(F.col(prefer), *[F.col(c) for c in cols if c != prefer])
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order)
    return scans.groupBy("prefix", "scan_ts").agg(best.alias("__s")).select("prefix", "scan_ts", "__s.*")


def _breaching(scans: DataFrame, sla_seconds: int) -> DataFrame:
    d = distinct_scans(scans, "freshness_seconds")
    return d.withColumn("age_seconds", trunc_to_long("freshness_seconds")).withColumn(
        "breach", breach_flag(F.col("last_modified"), F.col("freshness_seconds"), sla_seconds)
    )


def sla_breaches(scans: DataFrame, sla_seconds: int = DEFAULT_SLA_SECONDS) -> DataFrame:
    """Scans whose truncated age exceeds the SLA, with an alert message."""
    message = F.format_string(
        "freshness SLA breached: newest object under %s is %d s old (SLA %d s)",
        F.col("prefix"),
        F.col("age_seconds"),
        F.lit(sla_seconds),
    )
    return (
        _breaching(scans, sla_seconds)
        .where("breach")
        .select("prefix", "scan_ts", "age_seconds", message.alias("message"))
    )


def alert_minute_dedupe(breaches: DataFrame) -> DataFrame:
    """At most one alert per prefix and UTC minute: the first breach of the minute."""
    first = F.min_by(F.struct("scan_ts", "age_seconds"), F.col("scan_ts"))
    return (
        breaches.groupBy("prefix", minute_of("scan_ts").alias("minute"))
        .agg(first.alias("__a"))
        .select("prefix", "minute", "__a.scan_ts", "__a.age_seconds")
    )


def _day(ts: str) -> Column:
    return F.date_trunc("day", F.col(ts))


def with_previous_time(df: DataFrame, key: str, ts: str, out: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add the previous ``ts`` of the same key (null for the first), and ``prev_<c>`` for each carried column.

    Ordered per (key, day); the first row of a day takes the newest row of the
    key's latest earlier day, from a per-day aggregate, so no window holds more
    than one day of a key's rows.
    """
    d = df.withColumn("__day", _day(ts))
    in_day = Window.partitionBy(key, "__day").orderBy(ts)
    d = d.withColumn(out, F.lag(ts).over(in_day))
    for c in carry:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(in_day))
    days = d.groupBy(key, "__day").agg(
        F.max(ts).alias("__last"), *[F.max_by(c, ts).alias(f"__last_{c}") for c in carry]
    )
    by_day = Window.partitionBy(key).orderBy("__day")
    days = days.select(
        key,
        "__day",
        F.lag("__last").over(by_day).alias("__prev_day_last"),
        *[F.lag(f"__last_{c}").over(by_day).alias(f"__prev_day_{c}") for c in carry],
    )
    joined = d.join(days, [key, "__day"], "left")
    first_of_day = F.col(out).isNull()
    for c in carry:
        joined = joined.withColumn(
            f"prev_{c}", F.when(first_of_day, F.col(f"__prev_day_{c}")).otherwise(F.col(f"prev_{c}"))
        )
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("__prev_day_last"))).drop(
        "__day", "__prev_day_last", *[f"__prev_day_{c}" for c in carry]
    )


def with_latest_before(df: DataFrame, key: str, ts: str, value: Column, out: str) -> DataFrame:
    """Add the largest ``value`` of earlier rows of the same key (strictly before in ``ts``).

    Same per-day layout as ``with_previous_time``: a running max within the
    day, seeded by the running max over earlier days' aggregates.
    """
    before = Window.partitionBy(key, "__day").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    d = df.withColumn("__day", _day(ts)).withColumn("__v", value)
    d = d.withColumn(out, F.max("__v").over(before))
    days = d.groupBy(key, "__day").agg(F.max("__v").alias("__day_max"))
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "__day", F.max("__day_max").over(earlier).alias("__seed"))
    return (
        d.join(days, [key, "__day"], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col("__seed")))
        .drop("__day", "__v", "__seed")
    )


def breach_episodes(scans: DataFrame, sla_seconds: int = DEFAULT_SLA_SECONDS) -> DataFrame:
    """Maximal runs of consecutive breaching scans per prefix.

    A breaching scan belongs to the episode opened after the latest earlier
    non-breaching scan of its prefix, so an episode is keyed by that scan's
    time (null before the first one).  Gaps in scanning do not end an episode.
    """
    s = _breaching(scans, sla_seconds)
    anchored = with_latest_before(s, "prefix", "scan_ts", F.when(~F.col("breach"), F.col("scan_ts")), "__anchor")
    return (
        anchored.where("breach")
        .groupBy("prefix", "__anchor")
        .agg(
            F.min("scan_ts").alias("started"),
            F.max("scan_ts").alias("ended"),
            F.count(F.lit(1)).alias("scans"),
            F.max("age_seconds").alias("max_age_seconds"),
        )
        .drop("__anchor")
    )


def watcher_scan_gaps(scans: DataFrame, max_gap_seconds: float = 60) -> DataFrame:
    """Consecutive scans of a prefix more than ``max_gap_seconds`` apart."""
    s = scans.select("prefix", "scan_ts").distinct()
    s = with_previous_time(s, "prefix", "scan_ts", "gap_start")
    gap = seconds_between("scan_ts", "gap_start")
    return s.where(gap > max_gap_seconds).select(
        "prefix", "gap_start", F.col("scan_ts").alias("gap_end"), gap.alias("gap_seconds")
    )


def prefix_volume_trend(scans: DataFrame) -> DataFrame:
    """Per prefix and hour: object count at the hour's last scan and its change.

    The change is against the prefix's previous hour with a scan, found per
    (prefix, day) and across days through a per-day aggregate.
    """
    s = distinct_scans(scans, "objects_total")
    hourly = s.groupBy("prefix", F.date_trunc("hour", "scan_ts").alias("hour")).agg(
        F.max_by("objects_total", "scan_ts").alias("objects_end"),
        F.count(F.lit(1)).alias("scans"),
    )
    linked = with_previous_time(hourly, "prefix", "hour", "__prev_hour", ("objects_end",))
    return linked.select(
        "prefix", "hour", "objects_end", (F.col("objects_end") - F.col("prev_objects_end")).alias("change"), "scans"
    )


def latest_freshness_metrics(scans: DataFrame) -> DataFrame:
    """Values of each prefix's newest scan (ties: most objects, newest data, oldest age)."""
    order = F.struct("scan_ts", "objects_total", "last_modified_seconds", "freshness_seconds")
    latest = F.max_by(F.struct("scan_ts", "objects_total", "last_modified_seconds", "freshness_seconds"), order)
    return scans.groupBy("prefix").agg(latest.alias("__l")).select("prefix", "__l.*")


def bronze_partition_file_stats(listing: DataFrame, small_bytes: int) -> DataFrame:
    """Data files, bytes and small files per bronze storage partition.

    Paths must be exactly ``<bucket>/bronze/trips/event_date=<d>/market=<m>/<name>.parquet``;
    ``__HIVE_DEFAULT_PARTITION__`` stands for null.
    """
    pattern = r"^([^/]*)/bronze/trips/event_date=([^/]*)/market=([^/]*)/([^/]*\.parquet)$"
    files = listing.where(F.col("path").rlike(pattern)).groupBy("path").agg(F.max("size").alias("size"))

    def part(i: int) -> Column:
        return F.regexp_extract("path", pattern, i)

    def value(c: Column) -> Column:
        return F.when(c != F.lit("__HIVE_DEFAULT_PARTITION__"), c)

    return files.groupBy(
        part(1).alias("bucket"),
        F.try_to_date(value(part(2)), "yyyy-MM-dd").alias("event_date"),
        value(part(3)).alias("market"),
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.count_if(F.col("size") < small_bytes).alias("small_files"),
    )


SCAN_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("prefix", T.StringType()),
        T.StructField("scan_ts", T.TimestampType()),
        T.StructField("objects_total", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("last_modified_seconds", T.LongType()),
        T.StructField("freshness_seconds", T.DoubleType()),
        T.StructField("breach", T.BooleanType()),
    ]
)


# Reference SQL (DuckDB dialect) with the default job parameters: the watch
# list below, as_of 2025-09-29 00:00:00 UTC, a 900 s SLA, 60 s maximum gap and
# 16 KiB small-file size.
_WATCH_LIST = """(VALUES ('lake00/bronze/trips'), ('lake00/silver/silver_trips'),
  ('lake00/gold/gold_market_hourly_kpis'), ('lake00/gtfs'), ('lake00/checkpoints/bronze_trips'),
  ('lake00/bronze/trips_archive')) AS p(prefix)"""

PREFIX_OBJECT_STATS_SQL = f"""
WITH o AS (SELECT path, max(last_modified) AS lm FROM object_listing GROUP BY path)
SELECT p.prefix, count(o.path)::BIGINT AS objects_total, max(o.lm) AS last_modified,
       coalesce(CAST(floor(epoch_us(max(o.lm)) / 1e6) AS BIGINT), 0) AS last_modified_seconds
FROM {_WATCH_LIST} LEFT JOIN o ON starts_with(o.path, p.prefix)
GROUP BY p.prefix
"""

PREFIX_FRESHNESS_SQL = f"""
WITH s AS ({PREFIX_OBJECT_STATS_SQL})
SELECT prefix, objects_total, last_modified, last_modified_seconds,
       TIMESTAMPTZ '2025-09-29 00:00:00+00' AS scan_ts,
       coalesce((epoch_us(TIMESTAMPTZ '2025-09-29 00:00:00+00') - epoch_us(last_modified)) / 1e6, 1e12)
         AS freshness_seconds
FROM s
"""

FRESHNESS_WATCH_SQL = f"""
WITH f AS ({PREFIX_FRESHNESS_SQL})
SELECT prefix, scan_ts, objects_total, last_modified, last_modified_seconds, freshness_seconds,
       last_modified IS NOT NULL AND trunc(freshness_seconds) > 900 AS breach
FROM f
"""

_DISTINCT_SCANS = """
SELECT prefix, scan_ts, max(freshness_seconds) AS f, arg_max(last_modified, freshness_seconds) AS lm
FROM freshness_scans GROUP BY prefix, scan_ts
"""

SLA_BREACHES_SQL = f"""
WITH d AS ({_DISTINCT_SCANS})
SELECT prefix, scan_ts, CAST(trunc(f) AS BIGINT) AS age_seconds,
       printf('freshness SLA breached: newest object under %s is %d s old (SLA %d s)', prefix,
              CAST(trunc(f) AS BIGINT), 900) AS message
FROM d WHERE lm IS NOT NULL AND trunc(f) > 900
"""

ALERT_MINUTE_DEDUPE_SQL = f"""
WITH b AS ({SLA_BREACHES_SQL})
SELECT prefix, date_trunc('minute', scan_ts) AS minute, min(scan_ts) AS scan_ts,
       arg_min(age_seconds, scan_ts) AS age_seconds
FROM b GROUP BY 1, 2
"""

STREAM_FRESHNESS_ALERTS_SQL = f"""
SELECT DISTINCT prefix, minute FROM ({ALERT_MINUTE_DEDUPE_SQL})
"""

BREACH_EPISODES_SQL = f"""
WITH d AS ({_DISTINCT_SCANS}),
b AS (SELECT prefix, scan_ts, CAST(trunc(f) AS BIGINT) AS age, lm IS NOT NULL AND trunc(f) > 900 AS breach FROM d),
g AS (SELECT *, sum(CASE WHEN breach THEN 0 ELSE 1 END)
                  OVER (PARTITION BY prefix ORDER BY scan_ts ROWS UNBOUNDED PRECEDING) AS grp FROM b)
SELECT prefix, min(scan_ts) AS started, max(scan_ts) AS ended, count(*) AS scans, max(age) AS max_age_seconds
FROM g WHERE breach GROUP BY prefix, grp
"""

WATCHER_SCAN_GAPS_SQL = """
WITH s AS (SELECT DISTINCT prefix, scan_ts FROM freshness_scans),
l AS (SELECT prefix, lag(scan_ts) OVER (PARTITION BY prefix ORDER BY scan_ts) AS gs, scan_ts AS ge FROM s)
SELECT prefix, gs AS gap_start, ge AS gap_end, (epoch_us(ge) - epoch_us(gs)) / 1e6 AS gap_seconds
FROM l WHERE (epoch_us(ge) - epoch_us(gs)) / 1e6 > 60
"""

PREFIX_VOLUME_TREND_SQL = """
WITH d AS (SELECT prefix, scan_ts, max(objects_total) AS ot FROM freshness_scans GROUP BY ALL),
h AS (SELECT prefix, date_trunc('hour', scan_ts) AS hour, arg_max(ot, scan_ts) AS objects_end, count(*) AS scans
      FROM d GROUP BY ALL)
SELECT prefix, hour, objects_end, objects_end - lag(objects_end) OVER (PARTITION BY prefix ORDER BY hour) AS change,
       scans
FROM h
"""

LATEST_FRESHNESS_METRICS_SQL = """
SELECT prefix, scan_ts, objects_total, last_modified_seconds, freshness_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY scan_ts DESC, objects_total DESC,
                               last_modified_seconds DESC, freshness_seconds DESC) AS rn
  FROM freshness_scans) WHERE rn = 1
"""

_FILE_PATTERN = r"^([^/]*)/bronze/trips/event_date=([^/]*)/market=([^/]*)/([^/]*\.parquet)$"

BRONZE_PARTITION_FILE_STATS_SQL = f"""
WITH f AS (SELECT path, max(size) AS size FROM object_listing
           WHERE regexp_matches(path, '{_FILE_PATTERN}') GROUP BY path)
SELECT regexp_extract(path, '{_FILE_PATTERN}', 1) AS bucket,
       TRY_CAST(nullif(regexp_extract(path, '{_FILE_PATTERN}', 2), '__HIVE_DEFAULT_PARTITION__') AS DATE)
         AS event_date,
       nullif(regexp_extract(path, '{_FILE_PATTERN}', 3), '__HIVE_DEFAULT_PARTITION__') AS market,
       count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes, count(*) FILTER (WHERE size < 16384) AS small_files
FROM f GROUP BY ALL
"""
