"""One callable per job, taking ``(spark, lake_dir)``.

``lake_dir`` is a folder holding the source tables as ``<name>.parquet``.
Each job pins the session to UTC, reads what it needs with declared schemas,
applies the library's operators with the default parameters below and returns
the result DataFrame (streams and writes run to completion first, and the
written table is returned).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.schemas import BRONZE_SCHEMA, TABLE_SCHEMAS
from ridelake.operators import (
    analytics,
    feeds,
    forecast,
    freshness,
    growth,
    marts,
    messages,
    models,
    quality,
    shifts,
    transit,
)
from ridelake.plans import cycles, gold_merge, quality_runs, repair, trip_state
from ridelake.plans.backfill import backfill_from_replay
from ridelake.plans.refresh import GOLD, SILVER, refresh_marts, replace_marts
from ridelake.plans.watch import run_watch
from ridelake.session import STORE_SETTING, job_folder, new_run_folder, shared_root, use_utc
from ridelake.sources import feeds as feed_files
from ridelake.sources.store import LakeStore
from ridelake.sources.tables import lake_table, publish_table, read_table, source_stamp, stored_table
from ridelake.streaming import feeds as stream_feeds
from ridelake.streaming import freshness as stream_freshness
from ridelake.streaming import ingest
from ridelake.streaming import kpis as stream_kpis
from ridelake.streaming.common import read_by_day, run_to_end, table_stream

# Default parameters of the jobs.
AS_OF = dt.date(2025, 9, 28)
SILVER_DAYS = 7
SINCE = dt.date(2025, 9, 21)
MARKET = "CA-AB"
RUN_TS = dt.datetime(2025, 9, 29, 0, 0, 0, tzinfo=dt.timezone.utc)
BRONZE_SUITE_NAME = "bronze_trips"
RUN_DATES = [dt.date(2025, 9, 7) + dt.timedelta(days=7 * i) for i in range(5)]
FORECAST_FROM = dt.date(2025, 9, 22)
ALERTS_UNTIL = dt.date(2025, 9, 29)
LATE_SECONDS = 3600
# Watched storage prefixes: the bronze, silver and gold tables, landed feeds,
# the ingest checkpoint, and an archive prefix that holds no objects.
PREFIXES = [
    "lake00/bronze/trips",
    "lake00/silver/silver_trips",
    "lake00/gold/gold_market_hourly_kpis",
    "lake00/gtfs",
    "lake00/checkpoints/bronze_trips",
    "lake00/bronze/trips_archive",
]
WATCH_AS_OF = dt.datetime(2025, 9, 29, 0, 0, 0, tzinfo=dt.timezone.utc)
SLA_SECONDS = 900
ALERT_DELAY = "10 minutes"
MAX_GAP_SECONDS = 60
SMALL_FILE_BYTES = 16 * 1024
# Downloaded archives landed in one go; a file that is larger lands alone.
LANDING_BATCH = 256 << 20


def _arriving(spark: SparkSession, lake_dir: str, name: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files."""
    return table_stream(spark, f"{lake_dir.rstrip('/')}/{name}.parquet", TABLE_SCHEMAS[name], max_bytes_per_trigger)


def _bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    use_utc(spark)
    return lake_table(spark, lake_dir, "bronze_trips")


def _marts(spark: SparkSession, lake_dir: str) -> LakeStore:
    """Store of the marts built from ``lake_dir``: lasting with a store setting, else this session's."""
    if spark.conf.get(STORE_SETTING, None):
        return LakeStore(spark, job_folder(spark, lake_dir, "marts"))
    lake = hashlib.sha1(lake_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return LakeStore(spark, f"{shared_root(spark)}/ridelake/marts/{lake}")


def _publish_marts(spark: SparkSession, lake_dir: str) -> LakeStore:
    """Replace both marts with those of current bronze, and note which bronze that was."""
    store = _marts(spark, lake_dir)
    change = store.change()
    change.note("bronze", source_stamp(spark, _bronze_path(lake_dir)))
    replace_marts(change, _bronze(spark, lake_dir), AS_OF, SILVER_DAYS)
    change.commit()
    return store


def silver_trips(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Replace the silver table with this run's rows and return the published version."""
    change = _marts(spark, lake_dir).change()
    change.replace(SILVER, marts.silver_trips(_bronze(spark, lake_dir), AS_OF, SILVER_DAYS))
    change.commit()
    return change.read(SILVER)


def gold_market_hourly_kpis(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Replace the gold table with this run's hourly KPIs and return the published version."""
    change = _marts(spark, lake_dir).change()
    change.note("bronze", source_stamp(spark, _bronze_path(lake_dir)))
    change.replace(GOLD, marts.gold_market_hourly_kpis(_bronze(spark, lake_dir), AS_OF, SILVER_DAYS))
    change.commit()
    return change.read(GOLD)


def hourly_kpis_full_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hourly per-market trips and mean duration, distance and fare over all of bronze."""
    return marts.market_hourly_kpis(_bronze(spark, lake_dir))


def latest_kpis(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 20 newest gold KPI rows (hour descending, then market), for the dashboard's latest view.

    Reads published gold, which is rebuilt first only if bronze has changed since.
    """
    use_utc(spark)
    store = _marts(spark, lake_dir)
    if GOLD in store.tables() and store.note("bronze") == source_stamp(spark, _bronze_path(lake_dir)):
        return marts.latest_kpis(store.read(GOLD), 20)
    return marts.latest_kpis(gold_market_hourly_kpis(spark, lake_dir), 20)


def bronze_partition_filter(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze rows of one market from a date on, read only from matching partitions."""
    return marts.bronze_partition_filter(_bronze(spark, lake_dir), SINCE, MARKET)


def market_trip_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze row count for one market since a date; no row when nothing matches."""
    return marts.market_trip_counts(_bronze(spark, lake_dir), SINCE, MARKET)


def bronze_preview(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A handful of bronze rows with all columns, in no particular order."""
    return marts.bronze_preview(_bronze(spark, lake_dir), 5)


def bronze_partition_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows, distinct trips and time span per bronze storage partition."""
    return marts.bronze_partition_counts(_bronze(spark, lake_dir))


def market_daily_kpis(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per day and market: trips, completed and canceled counts, gross fare, mean duration."""
    return marts.market_daily_kpis(_bronze(spark, lake_dir))


def mart_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Publish both marts from current bronze, and check that stored gold adds up to stored silver."""
    store = _publish_marts(spark, lake_dir)
    return marts.mart_reconciliation(store.read(SILVER), store.read(GOLD))


def _bronze_path(lake_dir: str) -> str:
    return f"{lake_dir.rstrip('/')}/bronze_trips.parquet"


def _stored_bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze with its columns as stored, for checks of the column layout."""
    use_utc(spark)
    return stored_table(spark, _bronze_path(lake_dir), BRONZE_SCHEMA)


def _rules(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lake_table(spark, lake_dir, "quality_rules")


def expect_columns_ordered(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check that bronze's column names equal the declared 14 names in order."""
    return quality.validate(_stored_bronze(spark, lake_dir), quality.BRONZE_SUITE[:1])


def expect_not_null(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check that trip_id and ts are never null in bronze."""
    return quality.validate(_bronze(spark, lake_dir), quality.BRONZE_SUITE[1:3])


def expect_duration_between(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check that at least 98% of non-null durations lie between 0 and 21600 seconds."""
    return quality.validate(_bronze(spark, lake_dir), quality.BRONZE_SUITE[3:])


def _quality_store(spark: SparkSession, lake_dir: str) -> LakeStore:
    return LakeStore(spark, job_folder(spark, lake_dir, "quality"))


def validate_bronze_suite(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One checkpoint run of the declared bronze suite, kept as a run record."""
    suite = quality.suite_from_rules(_rules(spark, lake_dir), BRONZE_SUITE_NAME)
    return quality_runs.record_run(_quality_store(spark, lake_dir), _stored_bronze(spark, lake_dir), suite, RUN_TS)


def quality_run_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Judge bronze as it stood at five dates, keep the reports, and read the history of all runs."""
    suite = quality.suite_from_rules(_rules(spark, lake_dir), BRONZE_SUITE_NAME)
    store = LakeStore(spark, job_folder(spark, lake_dir, "quality_history"))
    quality_runs.record_past_runs(store, _stored_bronze(spark, lake_dir), suite, RUN_DATES)
    return quality_runs.run_history(store)


def scheduled_refresh_cycles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingest, validate and publish week by week on one store; a later run goes on where this one stopped."""
    suite = quality.suite_from_rules(_rules(spark, lake_dir), BRONZE_SUITE_NAME)
    store = LakeStore(spark, job_folder(spark, lake_dir, "refresh_cycles"))
    return cycles.run_cycles(_messages(spark, lake_dir), store, suite, SILVER_DAYS)


def validate_declared_suites(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Evaluate every declared quality suite against bronze, with each suite's verdict."""
    rules = quality.suite_from_rules(_rules(spark, lake_dir))
    return quality.validate_rules(_stored_bronze(spark, lake_dir), rules)


def daily_partition_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the bronze suite per event date, to locate the days that fail."""
    suite = quality.suite_from_rules(_rules(spark, lake_dir), BRONZE_SUITE_NAME)
    return quality.validate_by(_stored_bronze(spark, lake_dir), suite, ["event_date"])


def row_rule_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantine set: written as a table, then read back."""
    violations = quality.rule_violations(_bronze(spark, lake_dir))
    root = new_run_folder(spark, "quarantine_rows")
    location = publish_table(violations, root)
    return read_table(spark, location, violations.schema)


def mart_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Validate bronze with its declared suite, then replace silver and gold only if it passes."""
    suite = quality.suite_from_rules(_rules(spark, lake_dir), BRONZE_SUITE_NAME)
    return refresh_marts(
        _stored_bronze(spark, lake_dir),
        suite,
        AS_OF,
        RUN_TS,
        _marts(spark, lake_dir),
        SILVER_DAYS,
    )


def _messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    use_utc(spark)
    return lake_table(spark, lake_dir, "trip_messages")


def _message_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    use_utc(spark)
    return _arriving(spark, lake_dir, "trip_messages")


def parse_trip_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Parse every raw message into the 13 typed trip fields and its UTC event date."""
    return messages.parse_trip_messages(_messages(spark, lake_dir))


def unparseable_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantine: listed messages are written with their bytes, then read back."""
    listed = messages.unparseable_messages(_messages(spark, lake_dir), keep_bytes=True)
    location = publish_table(listed, new_run_folder(spark, "quarantine_messages"))
    return read_table(spark, location, listed.schema).drop("key", "value")


def message_salvage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips found inside messages that could not be read, moved to bronze."""
    store = LakeStore(spark, job_folder(spark, lake_dir, "message_salvage"))
    repair.load_log(store, _messages(spark, lake_dir))
    return repair.salvage_trips(store)


def duplicate_deliveries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Messages delivered more than once: identical key and payload bytes."""
    return messages.duplicate_deliveries(_messages(spark, lake_dir))


def late_partition_appends(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Late events per arrival date and event date, landing in older bronze partitions."""
    return messages.late_partition_appends(_messages(spark, lake_dir))


def message_field_conformance(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per trip field: messages sending it and how many fail to read as the declared type."""
    return messages.message_field_conformance(_messages(spark, lake_dir))


def message_lag_quantiles_approx(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 delivery lag per market and arrival date."""
    return messages.message_lag_quantiles(_messages(spark, lake_dir))


def trip_latest_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge the whole log into an empty keyed trip table, then read it."""
    log = _messages(spark, lake_dir)
    root = job_folder(spark, lake_dir, "trip_latest_state")
    trip_state.merge_batch(log, root)
    return trip_state.read_trips(spark, root, messages.trip_latest_state(log).schema)


def message_replay_encode(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Encode bronze rows as keyed JSON messages in the producer's format."""
    return messages.encode_events(_bronze(spark, lake_dir))


def bronze_backfill_from_replay(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rebuild bronze by replaying its rows as messages through the streaming ingest."""
    return backfill_from_replay(_bronze(spark, lake_dir), new_run_folder(spark, "backfill"))


def bronze_stream_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingest the message log as a stream, once over all input, into a new bronze table."""
    work = job_folder(spark, lake_dir, "bronze_ingest")
    query = ingest.start_bronze_ingest(
        _message_stream(spark, lake_dir),
        f"{work}/bronze_trips",
        f"{work}/_checkpoints/ingest",
    )
    run_to_end(query)
    return read_table(spark, f"{work}/bronze_trips", BRONZE_SCHEMA)


def stream_ingest_metrics(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Streaming per-minute counts of messages, unparseable payloads, null trip ids and late events."""
    work = job_folder(spark, lake_dir, "ingest_metrics")
    metrics = ingest.ingest_metrics(_messages(spark, lake_dir), LATE_SECONDS)
    query = ingest.start_ingest_metrics(
        _message_stream(spark, lake_dir), f"{work}/table", f"{work}/_checkpoints/metrics", LATE_SECONDS
    )
    run_to_end(query)
    return read_by_day(spark, f"{work}/table", metrics.schema)


def _listing(spark: SparkSession, lake_dir: str) -> DataFrame:
    use_utc(spark)
    return lake_table(spark, lake_dir, "object_listing")


def _scans(spark: SparkSession, lake_dir: str) -> DataFrame:
    use_utc(spark)
    return lake_table(spark, lake_dir, "freshness_scans")


def prefix_object_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Objects and newest modification per watched storage prefix."""
    return freshness.prefix_object_stats(_listing(spark, lake_dir), PREFIXES)


def prefix_freshness(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Age of the newest object per watched prefix at the watch time."""
    stats = freshness.prefix_object_stats(_listing(spark, lake_dir), PREFIXES)
    return freshness.with_freshness(stats, WATCH_AS_OF)


def freshness_watch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One watcher run: stats, age and SLA breach per prefix, recorded with once-per-minute alerts."""
    work = job_folder(spark, lake_dir, "freshness_watch")
    return run_watch(
        _listing(spark, lake_dir), PREFIXES, WATCH_AS_OF, f"{work}/scan_history", f"{work}/alerts", SLA_SECONDS
    )


def sla_breaches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Scans whose data age exceeds the freshness SLA, with an alert message."""
    return freshness.sla_breaches(_scans(spark, lake_dir), SLA_SECONDS)


def alert_minute_dedupe(spark: SparkSession, lake_dir: str) -> DataFrame:
    """At most one SLA alert per prefix and UTC minute, the first breach of the minute."""
    return freshness.alert_minute_dedupe(freshness.sla_breaches(_scans(spark, lake_dir), SLA_SECONDS))


def breach_episodes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Runs of consecutive breaching scans per prefix, with start, end, length and worst age."""
    return freshness.breach_episodes(_scans(spark, lake_dir), SLA_SECONDS)


def watcher_scan_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Periods where the watcher did not scan a prefix for over a minute."""
    scans = freshness.distinct_scans(_scans(spark, lake_dir), "objects_total")
    return freshness.watcher_scan_gaps(scans, MAX_GAP_SECONDS)


def prefix_volume_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Object count at each hour's last scan per prefix, and its change."""
    return freshness.prefix_volume_trend(_scans(spark, lake_dir))


def latest_freshness_metrics(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current object count, newest modification and age per prefix, for the dashboard."""
    return freshness.latest_freshness_metrics(_scans(spark, lake_dir))


def bronze_partition_file_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Data files, bytes and small files per bronze storage partition, from the listing."""
    return freshness.bronze_partition_file_stats(_listing(spark, lake_dir), SMALL_FILE_BYTES)


def stream_freshness_alerts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Streaming SLA alerts, one per prefix and minute, surviving restarts without repeats."""
    use_utc(spark)
    work = job_folder(spark, lake_dir, "freshness_alerts")
    scans = _arriving(spark, lake_dir, "freshness_scans")
    run_to_end(
        stream_freshness.start_stream_alerts(
            scans, f"{work}/alerts", f"{work}/_checkpoints/alerts", SLA_SECONDS, ALERT_DELAY
        )
    )
    return read_table(spark, f"{work}/alerts", "prefix string, minute timestamp")


def stream_prefix_object_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Streaming per-prefix object gauges kept current as listing entries arrive."""
    use_utc(spark)
    work = job_folder(spark, lake_dir, "prefix_gauges")
    listing = _arriving(spark, lake_dir, "object_listing")
    for query in stream_freshness.start_prefix_gauges(listing, PREFIXES, f"{work}/gauges", f"{work}/_checkpoints"):
        run_to_end(query)
    return stream_freshness.read_prefix_gauges(spark, PREFIXES, f"{work}/gauges")


def completion_metrics(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per market: completed and canceled trips and the completion rate."""
    return analytics.completion_metrics(_bronze(spark, lake_dir))


def duration_by_distance(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips and mean duration per market and 1 km distance bin."""
    return analytics.duration_by_distance(_bronze(spark, lake_dir), 1)


def fare_histogram(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips per 5-unit fare bin."""
    return analytics.fare_histogram(_bronze(spark, lake_dir), 5)


def fare_deciles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Exact bottom and top fare deciles per market, with trip counts and mean fares."""
    return analytics.fare_deciles(_bronze(spark, lake_dir))


def fare_deciles_approx(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bottom and top fare deciles per market from a quantile sketch, counts exact."""
    return analytics.fare_deciles_approx(_bronze(spark, lake_dir))


def pickup_density(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pickups per 0.01-degree grid tile per market."""
    return analytics.pickup_density(_bronze(spark, lake_dir), 100)


def distinct_trips_hourly_approx(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate distinct trips per hour and market, discounting re-sent duplicates."""
    return analytics.distinct_trips_hourly_approx(_bronze(spark, lake_dir))


def trips_trend_7d(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trailing 168-hour trips and hourly mean per market, for the 7-day trendline."""
    return analytics.trips_trend(marts.market_hourly_kpis(_bronze(spark, lake_dir)))


def hourly_market_pivot(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips per hour by market over full-history KPIs; markets are those in the data."""
    hourly = marts.market_hourly_kpis(_bronze(spark, lake_dir))
    markets = sorted(
        r["market"] for r in hourly.where("market IS NOT NULL").select("market").distinct().collect()
    )
    return analytics.hourly_market_pivot(hourly, markets)


def _archives(spark: SparkSession, lake_dir: str) -> DataFrame:
    use_utc(spark)
    return lake_table(spark, lake_dir, "feed_archives")


def _landed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landed feed files of all archives, checkpointed so the archives are unzipped once."""
    shared_root(spark)
    members = feed_files.feed_members(feed_files.extract_all(_archives(spark, lake_dir)))
    return feed_files.landed_files(members).checkpoint(eager=True)


def feed_member_extract(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The four schedule files of every downloaded feed archive."""
    return feed_files.feed_members(feed_files.extract_all(_archives(spark, lake_dir)))


def gtfs_feed_landing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Land every archive's files under their keys; return the manifest."""
    shared_root(spark)
    work = new_run_folder(spark, "gtfs_landing")
    feed_files.land_archives(_archives(spark, lake_dir), f"{work}/landed")
    return feed_files.landing_manifest(spark, f"{work}/landed")


def feed_rejected_archives(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Downloads that cannot be read as zips or lack a region, as a landing run records them."""
    shared_root(spark)
    work = new_run_folder(spark, "gtfs_landing")
    feed_files.land_archives(_archives(spark, lake_dir), f"{work}/landed")
    return feed_files.landing_rejects(spark, f"{work}/landed")


def incremental_feed_landing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Land feed archives as a stream, each archive once, and return the manifest."""
    use_utc(spark)
    shared_root(spark)
    work = job_folder(spark, lake_dir, "feed_stream")
    archives = _arriving(spark, lake_dir, "feed_archives", LANDING_BATCH)
    run_to_end(stream_feeds.start_incremental_landing(archives, f"{work}/landed", f"{work}/_checkpoints/landing"))
    return feed_files.landing_manifest(spark, f"{work}/landed")


def feed_routes_read(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landed routes.txt files of all regions and dates as one typed table."""
    return feed_files.read_feed_table(_landed(spark, lake_dir), "routes")


def feed_trips_read(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landed trips.txt files of all regions and dates as one typed table."""
    return feed_files.read_feed_table(_landed(spark, lake_dir), "trips")


def feed_stops_read(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landed stops.txt files of all regions and dates as one typed table."""
    return feed_files.read_feed_table(_landed(spark, lake_dir), "stops")


def feed_stop_times_read(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landed stop_times.txt files of all regions and dates as one typed table."""
    return feed_files.read_feed_table(_landed(spark, lake_dir), "stop_times")


def _feed_tables(spark: SparkSession, lake_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Landed files and the four typed tables, each file parsed once (checkpointed)."""
    landed = _landed(spark, lake_dir)
    parsed = feed_files.parse_feed_files(landed).checkpoint(eager=True)
    return landed, {t: feed_files.feed_table(parsed, t) for t in feed_files.FEED_TABLES}


def feed_validate(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Missing files, bad keys and dangling references per landed feed."""
    landed, t = _feed_tables(spark, lake_dir)
    return feeds.feed_validate(landed, t["routes"], t["trips"], t["stops"], t["stop_times"])


def feed_route_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per feed and route: trips, stop events, stops served, first departure, last arrival."""
    _, t = _feed_tables(spark, lake_dir)
    return feeds.feed_route_summary(t["trips"], t["stop_times"])


def feed_stop_activity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per feed and stop: stop events, trips and routes serving it."""
    _, t = _feed_tables(spark, lake_dir)
    return feeds.feed_stop_activity(t["trips"], t["stop_times"])


def feed_trip_spans(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per scheduled transit trip: stop events, sequence range and time span."""
    return feeds.feed_trip_spans(feed_files.read_feed_table(_landed(spark, lake_dir), "stop_times"))


def transit_stop_ride_demand(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ride pickups and dropoffs within walking distance of every transit stop."""
    stops = feed_files.read_feed_table(_landed(spark, lake_dir), "stops").checkpoint(eager=True)
    return transit.stop_ride_demand(_bronze(spark, lake_dir), stops)


def ride_transit_alternatives(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The fastest direct transit trip between stops near the ends of each completed ride."""
    _, tables = _feed_tables(spark, lake_dir)
    return transit.transit_alternatives(_bronze(spark, lake_dir), tables["stops"], tables["stop_times"])


def feed_change_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stops, routes and trips that each downloaded feed adds, removes or changes."""
    shared_root(spark)
    members = feed_files.feed_members(feed_files.extract_all(_archives(spark, lake_dir))).checkpoint(eager=True)
    files = members.withColumn("ingest_date", F.to_date("fetched_at"))
    parsed = feed_files.parse_feed_files(files, list(transit.ENTITIES)).checkpoint(eager=True)
    tables = {name: feed_files.feed_table(parsed, name, ("archive_path",)) for name in transit.ENTITIES}
    return transit.feed_changes(members, tables)


def driver_shifts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Completed trips of every driver grouped into work shifts."""
    return shifts.driver_shifts(_bronze(spark, lake_dir))


def rider_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per market and week of riders' first trips, how many ride again in each later week."""
    return growth.rider_retention(_bronze(spark, lake_dir))


def market_volume_alerts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hours in which a market's trips fell far below their usual level."""
    return growth.volume_alerts(_bronze(spark, lake_dir), ALERTS_UNTIL)


def _forecast_store(spark: SparkSession, lake_dir: str) -> LakeStore:
    """Write next week's forecast and, where trips are known already, its errors; return their store."""
    bronze = _bronze(spark, lake_dir)
    store = LakeStore(spark, job_folder(spark, lake_dir, "demand_forecast"))
    change = store.change()
    change.replace("forecast", forecast.demand_forecast(bronze, FORECAST_FROM))
    change.replace("errors", forecast.forecast_errors(change.read("forecast"), bronze))
    change.commit()
    return store


def market_demand_forecast(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Expected trips per hour and market for the coming week, from the history before it."""
    return _forecast_store(spark, lake_dir).read("forecast")


def demand_forecast_errors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per market, how far the week's forecast was off, beside the naive forecast."""
    return _forecast_store(spark, lake_dir).read("errors")


def pickup_hotspot_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Eight pickup hotspots per market (k-means fixed point)."""
    return models.pickup_hotspot_clusters(_bronze(spark, lake_dir), k=8)


def fare_linear_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-market least-squares fit of fare on distance and duration."""
    return models.fare_linear_model(_bronze(spark, lake_dir))


def trip_duration_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Train a duration model and score the held-out trips."""
    return models.trip_duration_model(_bronze(spark, lake_dir))


def cancellation_risk_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Train a cancellation classifier and score the held-out trips."""
    return models.cancellation_risk_model(_bronze(spark, lake_dir))


def stream_hourly_kpis(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Streaming hourly per-market KPIs over arriving bronze rows, late rows included."""
    use_utc(spark)
    work = job_folder(spark, lake_dir, "stream_kpis")
    bronze = _arriving(spark, lake_dir, "bronze_trips")
    run_to_end(stream_kpis.start_hourly_kpis(bronze, f"{work}/table", f"{work}/_checkpoints/kpis"))
    return read_by_day(spark, f"{work}/table", marts.market_hourly_kpis(_bronze(spark, lake_dir)).schema)


def gold_incremental_merge(spark: SparkSession, lake_dir: str, batches: int = 3) -> DataFrame:
    """Full-history KPIs from bronze, then the message log merged in broker-time batches.

    The log is split at broker-time quantiles; the last batch is merged a
    second time to show that a re-run batch is skipped.
    """
    bronze = _bronze(spark, lake_dir)
    log = _messages(spark, lake_dir)
    root = job_folder(spark, lake_dir, "gold_incremental")
    gold_merge.initialize(bronze, root)
    fractions = [i / batches for i in range(1, batches)]
    cuts = log.agg(F.percentile_approx("broker_ts", fractions, 10_000).alias("q")).first()["q"] or []
    bounds = [None, *cuts, None]
    last = None
    for i in range(batches):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("broker_ts") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("broker_ts") < F.lit(hi))
        last = (log.where(cond), f"broker_ts[{lo},{hi})")
        gold_merge.merge_messages(last[0], last[1], root)
    gold_merge.merge_messages(last[0], last[1], root)
    return gold_merge.read_kpis(spark, root)
