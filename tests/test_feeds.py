"""Feed archives: member rules, landing, typed CSV reads, validation and summaries."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd

from ridelake.functions.schemas import FEED_ARCHIVE_SCHEMA
from ridelake.operators import feeds
from ridelake.plans import jobs
from ridelake.sources import feeds as feed_files
from ridelake.sources.tables import lake_table
from ridelake.streaming.feeds import start_incremental_landing
from tests.conftest import utc


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


# Made-up feed files for the test, with a byte-order mark, CRLF line ends,
# quoted commas and line breaks, doubled quotes, blanks and unreadable numbers.
STOPS_A = "\ufeffstop_id,stop_name,stop_lat,stop_lon,stop_code\r\n007,\"Main, North\",51.05, -114.07 ,X\r\n8,\"Line\nbreak \"\"quoted\"\"\",bad,1\r\n\r\n9,,51,\r\n"
STOPS_B = "stop_name,stop_id,stop_lon,stop_lat\nSecond,1,2.5,1.5\n"
TRIPS = "trip_id,route_id,service_id\nT1,R1,S\nT2,R1,S\nT3,R9,S\nT4,,S\nT2,R2,S\n"
STOP_TIMES = "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nT1,08:00:00,08:01:00,007,1\nT1,25:10:00,25:10:00,8,2\nT1,,,9,3\nT2,7:00:00,7:00:30,007,1\nT2,x,07:05:00,404,1\nT9,09:00:00,09:00:00,007, 4 \n"
ROUTES = "route_id,route_short_name,route_type\nR1,1,3\nR2,2,x\n"


def archives(spark):
    a = zip_bytes([
        ("stops.txt", STOPS_B),
        ("trips.txt", TRIPS),
        ("stop_times.txt", STOP_TIMES),
        ("x/", ""),
        ("x/routes.txt", ROUTES),
        ("y/stops.txt", STOPS_A),
        ("my_stops.txt", "stop_id\nM\n"),
        ("agency.txt", "agency_id\nA\n"),
        ("STOPS.TXT", "nope"),
        ("stops.txt.bak", "nope"),
        ("__MACOSX/._stops.txt", "nope"),
    ])
    later = zip_bytes([("routes.txt", "route_id,route_short_name,route_type\nR1,one, 7 \n")])
    rows = [
        ("dl/a.zip", "CA-AB", utc(2024, 1, 30, 10), len(a), a),
        ("dl/b.zip", "CA-AB", utc(2024, 1, 30, 11), len(later), later),
        # A truncated download, made up for the test.
        ("dl/broken.zip", "CA-ON", utc(2024, 1, 30, 11), 5, a[: len(a) // 2]),
        ("dl/noregion.zip", None, utc(2024, 1, 30, 11), len(a), a),
        ("dl/other.zip", "CA-ON", utc(2024, 1, 31, 1), len(later), later),
    ]
    return spark.createDataFrame(rows, FEED_ARCHIVE_SCHEMA)


def test_member_rules(spark):
    extracted = feed_files.extract_all(archives(spark))
    members = {(r["archive_path"], r["file_name"]): r["member_name"] for r in feed_files.feed_members(extracted).collect()}
    assert members == {
        ("dl/a.zip", "stops.txt"): "y/stops.txt",
        ("dl/a.zip", "trips.txt"): "trips.txt",
        ("dl/a.zip", "stop_times.txt"): "stop_times.txt",
        ("dl/a.zip", "routes.txt"): "x/routes.txt",
        ("dl/a.zip", "my_stops.txt"): "my_stops.txt",
        ("dl/b.zip", "routes.txt"): "routes.txt",
        ("dl/other.zip", "routes.txt"): "routes.txt",
    }
    rejected = {r["archive_path"]: r["problem"] for r in feed_files.rejected_archives(extracted).collect()}
    assert rejected == {"dl/broken.zip": "not_a_zip", "dl/noregion.zip": "no_region"}


def manifest_of(spark, path):
    return {r["key"]: (r["archive_path"], r["versions"], bytes(r["content"])) for r in feed_files.landing_manifest(spark, path).collect()}


def test_landing_keys_winners_and_reruns(spark, tmp_path):
    path = str(tmp_path / "landed")
    feed_files.land_archives(archives(spark), path)
    first = manifest_of(spark, path)
    assert first["gtfs/2024/01/30/CA-AB/routes.txt"][:2] == ("dl/b.zip", 2)
    assert first["gtfs/2024/01/30/CA-AB/stops.txt"][2].decode() == STOPS_A
    assert "gtfs/2024/01/31/CA-ON/routes.txt" in first and len(first) == 6
    # Landing the same archives again changes nothing.
    feed_files.land_archives(archives(spark), path)
    assert manifest_of(spark, path) == first
    # An older download arriving later adds a version but does not replace the file;
    # a newer one replaces it.  Other keys stay as they were.
    older = zip_bytes([("routes.txt", "route_id\nOLD\n")])
    newer = zip_bytes([("routes.txt", "route_id\nNEW\n")])
    late = spark.createDataFrame(
        [("dl/older.zip", "CA-AB", utc(2024, 1, 30, 9), len(older), older)], FEED_ARCHIVE_SCHEMA
    )
    feed_files.land_archives(late, path)
    after = manifest_of(spark, path)
    assert after["gtfs/2024/01/30/CA-AB/routes.txt"][:2] == ("dl/b.zip", 3)
    fresh = spark.createDataFrame([("dl/newer.zip", "CA-AB", utc(2024, 1, 30, 23), len(newer), newer)], FEED_ARCHIVE_SCHEMA)
    feed_files.land_archives(fresh, path)
    final = manifest_of(spark, path)
    assert final["gtfs/2024/01/30/CA-AB/routes.txt"] == ("dl/newer.zip", 4, b"route_id\nNEW\n")
    assert {k: v for k, v in final.items() if not k.endswith("CA-AB/routes.txt")} == {
        k: v for k, v in first.items() if not k.endswith("CA-AB/routes.txt")
    }
    rejects = {r["archive_path"]: r["problem"] for r in feed_files.landing_rejects(spark, path).collect()}
    assert rejects == {"dl/broken.zip": "not_a_zip", "dl/noregion.zip": "no_region"}


def landed(spark):
    return feed_files.landed_files(feed_files.feed_members(feed_files.extract_all(archives(spark))))


def test_typed_reads(spark):
    stops = feed_files.read_feed_table(landed(spark), "stops").collect()
    got = sorted((r["stop_id"], r["stop_name"], r["stop_lat"], r["stop_lon"]) for r in stops)
    assert got == sorted([
        ("007", "Main, North", 51.05, -114.07),
        ("8", 'Line\nbreak "quoted"', None, 1.0),
        ("9", None, 51.0, None),
    ])
    assert {r["region"] for r in stops} == {"CA-AB"} and {r["ingest_date"] for r in stops} == {dt.date(2024, 1, 30)}
    table = feed_files.read_feed_table(landed(spark), "routes").collect()
    routes = sorted((r["region"], r["route_id"], r["route_short_name"], r["route_type"]) for r in table)
    assert routes == [("CA-AB", "R1", "one", 7), ("CA-ON", "R1", "one", 7)]
    st = feed_files.read_feed_table(landed(spark), "stop_times").collect()
    assert sorted(r["stop_sequence"] for r in st) == [1, 1, 1, 2, 3, 4]
    assert {r["arrival_time"] for r in st} >= {"25:10:00", None}


def test_validate_counts_every_check(spark):
    l = landed(spark)
    t = {n: feed_files.read_feed_table(l, n) for n in ("routes", "trips", "stops", "stop_times")}
    report = feeds.feed_validate(l, t["routes"], t["trips"], t["stops"], t["stop_times"]).collect()
    got = {(r["region"], r["ingest_date"], r["check"]): r["violations"] for r in report}
    ab = {c: got[("CA-AB", dt.date(2024, 1, 30), c)] for c in feeds.FEED_CHECKS}
    assert ab == {
        "missing_files": 0,
        "routes_key": 0,
        "trips_key": 2,
        "stops_key": 0,
        "stop_times_key": 2,
        "trips_route": 2,
        "stop_times_trip": 1,
        "stop_times_stop": 1,
    }
    on = {c: got[("CA-ON", dt.date(2024, 1, 31), c)] for c in feeds.FEED_CHECKS}
    assert on["missing_files"] == 3 and sum(on.values()) == 3
    assert len(got) == 16


def test_spans_and_summaries(spark):
    l = landed(spark)
    trips = feed_files.read_feed_table(l, "trips")
    st = feed_files.read_feed_table(l, "stop_times")
    spans = {r["trip_id"]: r for r in feeds.feed_trip_spans(st).collect()}
    assert (spans["T1"]["start_sec"], spans["T1"]["end_sec"], spans["T1"]["span_sec"]) == (28860, 90600, 61740)
    assert (spans["T2"]["start_sec"], spans["T2"]["end_sec"], spans["T2"]["stop_events"]) == (25230, 25200, 2)
    routes = {r["route_id"]: r for r in feeds.feed_route_summary(trips, st).collect()}
    assert (routes["R1"]["trips"], routes["R1"]["stop_events"], routes["R1"]["stops"]) == (2, 5, 4)
    assert (routes["R2"]["stop_events"], routes["R9"]["stop_events"], routes["R9"]["first_departure_sec"]) == (2, 0, None)
    stops = {r["stop_id"]: r for r in feeds.feed_stop_activity(trips, st).collect()}
    assert (stops["007"]["stop_events"], stops["007"]["trips"], stops["007"]["routes"]) == (3, 3, 2)
    assert stops["404"]["routes"] == 2


def to_seconds(text):
    if not isinstance(text, str):
        return None
    parts = text.split(":")
    if len(parts) != 3 or not (1 <= len(parts[0]) <= 2) or len(parts[1]) != 2 or len(parts[2]) != 2 or not all(p.isdigit() for p in parts):
        return None
    return int(parts[0]) * 3600 + int(parts[1]) * 60 + int(parts[2])


def test_summaries_match_pandas_on_test_tables(spark, sf001):
    archives_df = lake_table(spark, sf001, "feed_archives")
    l = feed_files.landed_files(feed_files.feed_members(feed_files.extract_all(archives_df))).checkpoint(eager=True)
    trips = feed_files.read_feed_table(l, "trips")
    st = feed_files.read_feed_table(l, "stop_times")
    tp, sp = trips.toPandas(), st.toPandas()
    spans = feeds.feed_trip_spans(st).toPandas()
    s = sp[sp["trip_id"].notna()].copy()
    s["dep"] = s["departure_time"].map(to_seconds)
    s["arr"] = s["arrival_time"].map(to_seconds)
    g = s.groupby(["region", "ingest_date", "trip_id"], dropna=False)
    want = pd.DataFrame({"stop_events": g.size(), "start_sec": g["dep"].min(), "end_sec": g["arr"].max()}).reset_index()
    merged = spans.merge(want, on=["region", "ingest_date", "trip_id"], suffixes=("", "_w"))
    assert len(merged) == len(want) == len(spans)
    assert (merged["stop_events"] == merged["stop_events_w"]).all()
    assert ((merged["start_sec"] == merged["start_sec_w"]) | (merged["start_sec"].isna() & merged["start_sec_w"].isna())).all()
    routes = feeds.feed_route_summary(trips, st).toPandas()
    rt = tp[tp["route_id"].notna()][["region", "ingest_date", "route_id", "trip_id"]].drop_duplicates()
    ev = sp.merge(rt[rt["trip_id"].notna()], on=["region", "ingest_date", "trip_id"])
    counts = ev.groupby(["region", "ingest_date", "route_id"]).size()
    for _, r in routes.iterrows():
        assert r["stop_events"] == counts.get((r["region"], r["ingest_date"], r["route_id"]), 0)


def test_incremental_landing_reads_a_table_stored_as_a_folder(spark, tmp_path):
    table = str(tmp_path / "feed_archives.parquet")
    spark.createDataFrame([], FEED_ARCHIVE_SCHEMA).write.parquet(table)
    assert jobs.incremental_feed_landing(spark, str(tmp_path)).count() == 0
    archives(spark).repartition(3).write.mode("append").parquet(table)
    landed = jobs.incremental_feed_landing(spark, str(tmp_path))
    want = jobs.gtfs_feed_landing(spark, str(tmp_path))
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, want.collect()))
    assert landed.count() == 6
