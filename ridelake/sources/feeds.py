"""Transit-feed archives: extract members, land them, read them as tables.

Archives are rows ``(archive_path, region, fetched_at, size_bytes, content)``.
A zip cannot be split, so each archive is opened by one task
(``mapInPandas`` with ``zipfile``); the work scales with the number of
archives.  Extraction runs on the scan's own partitions, whose size Spark caps
at ``spark.sql.files.maxPartitionBytes``, so one Arrow batch holds at most
about one split of archive bytes.  Everything after extraction is DataFrame
work.

Member rules: a member is kept when its full name ends in ``stops.txt``,
``trips.txt``, ``stop_times.txt`` or ``routes.txt`` (case-sensitive, not
anchored at the start, so ``my_stops.txt`` qualifies) and its base name does
not start with a dot.  ``file_name`` is the base name; within an archive the
last such member in archive order wins.  Archives that are not readable zips,
or have no region, give no members and are reported.

Landing keys are ``gtfs/YYYY/MM/DD/<region>/<file_name>``, dated by the UTC
date of ``fetched_at``.  Per key the archive with the latest ``fetched_at``
wins.  The landed table is partitioned by ``key``; a run overwrites only the
partitions of the keys it lands (dynamic partition overwrite), so reruns
replace same-named files and delete nothing.  An append-only archive log
records which archives gave which keys (and which were rejected), so version
counts are distinct counts over it and processed archives are skipped.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.session import ship_package
from ridelake.sources.tables import path_exists

# The four schedule files kept from an archive.
FEED_FILE_PATTERN = re.compile(r"(stops|trips|stop_times|routes)\.txt$")
FEED_FILES = ["routes.txt", "trips.txt", "stops.txt", "stop_times.txt"]

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("problem", T.StringType()),
    ]
)
MEMBER_COLUMNS = ["archive_path", "region", "fetched_at", "file_name", "member_name", "content"]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("ingest_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("key", T.StringType()),
    ]
)
# Append-only log of processed archives: one row per (archive, landing key),
# or one row with a null key and the problem for a rejected archive.
ARCHIVE_LOG_SCHEMA = "archive_path string, fetched_at timestamp, key string, problem string"
ARCHIVE_LOG_DIR = "_archives"
MANIFEST_COLUMNS = ["key", "ingest_date", "region", "file_name", "archive_path", "content", "versions"]

# Columns of the typed feed tables: (name, Spark type) in output order.
FEED_TABLES = {
    "routes": [("route_id", "string"), ("route_short_name", "string"), ("route_type", "int")],
    "trips": [("route_id", "string"), ("service_id", "string"), ("trip_id", "string")],
    "stops": [("stop_id", "string"), ("stop_name", "string"), ("stop_lat", "double"), ("stop_lon", "double")],
    "stop_times": [
        ("trip_id", "string"),
        ("arrival_time", "string"),
        ("departure_time", "string"),
        ("stop_id", "string"),
        ("stop_sequence", "int"),
    ],
}


def _members_of(content: bytes) -> list[tuple[str, str, bytes]]:
    """(file_name, member_name, bytes) kept from one archive; raises if unreadable."""
    kept: dict[str, tuple[str, bytes]] = {}
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            name = info.filename
            if info.is_dir() or not FEED_FILE_PATTERN.search(name):
                continue
            base = name.rsplit("/", 1)[-1]
            if base.startswith("."):
                continue
            kept[base] = (name, zf.read(info))
    return [(base, name, data) for base, (name, data) in kept.items()]


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in MEMBER_SCHEMA.fields]
    for batch in batches:
        for row in batch.itertuples(index=False):
            out = []
            if row.region is None or (isinstance(row.region, float) and pd.isna(row.region)):
                out.append((row.archive_path, None, row.fetched_at, None, None, None, "no_region"))
            else:
                try:
                    members = _members_of(bytes(row.content))
                except Exception:
                    out.append((row.archive_path, row.region, row.fetched_at, None, None, None, "not_a_zip"))
                else:
                    for base, name, data in members:
                        out.append((row.archive_path, row.region, row.fetched_at, base, name, data, None))
            if out:
                yield pd.DataFrame(out, columns=cols)


def extract_all(archives: DataFrame) -> DataFrame:
    """Kept members of every archive, plus one ``problem`` row per rejected archive."""
    ship_package(archives.sparkSession)
    return archives.select("archive_path", "region", "fetched_at", "content").mapInPandas(_extract, MEMBER_SCHEMA)


def feed_members(extracted: DataFrame) -> DataFrame:
    """One row per (archive_path, file_name) kept."""
    return extracted.where(F.col("problem").isNull()).select(*MEMBER_COLUMNS)


def rejected_archives(extracted: DataFrame) -> DataFrame:
    """Archives that are not readable zips or lack a region, with the reason."""
    return extracted.where(F.col("problem").isNotNull()).select("archive_path", "fetched_at", "problem")


def landing_key(fetched_at: Column, region: Column, file_name: Column) -> Column:
    return F.concat_ws("/", F.lit("gtfs"), F.date_format(fetched_at, "yyyy/MM/dd"), region, file_name)


def _winners(rows: DataFrame) -> DataFrame:
    """Per key, the file of the archive with the latest fetched_at (ties: larger path)."""
    order = F.struct("fetched_at", "archive_path")
    record = F.struct(*LANDED_SCHEMA.fieldNames()[:-1])
    return (
        rows.groupBy("key")
        .agg(F.max_by(record, order).alias("__w"))
        .select(*[F.col("__w").getField(c).alias(c) for c in LANDED_SCHEMA.fieldNames()[:-1]], "key")
    )


def landing_rows(members: DataFrame) -> DataFrame:
    """Members keyed for landing, one candidate per (key, archive)."""
    return members.select(
        F.to_date("fetched_at").alias("ingest_date"),
        "region",
        "file_name",
        "archive_path",
        "fetched_at",
        "member_name",
        "content",
        landing_key(F.col("fetched_at"), F.col("region"), F.col("file_name")).alias("key"),
    )


def landed_files(members: DataFrame) -> DataFrame:
    """Winning file per landing key."""
    return _winners(landing_rows(members))


def archive_log_rows(extracted: DataFrame) -> DataFrame:
    """Log rows of extracted archives: their landing keys, or the reason they were rejected."""
    key = landing_key(F.col("fetched_at"), F.col("region"), F.col("file_name"))
    return extracted.select(
        "archive_path",
        "fetched_at",
        F.when(F.col("problem").isNull(), key).alias("key"),
        "problem",
    )


def merge_landed(existing: DataFrame | None, members: DataFrame) -> DataFrame:
    """Merge new members into landed files: the latest fetched_at wins per key.

    Only keys the new members touch are read and returned, so an older
    archive never replaces a newer file and re-merging changes nothing.
    """
    fresh = landing_rows(members)
    if existing is None:
        return _winners(fresh)
    touched = existing.join(fresh.select("key").distinct(), "key", "left_semi")
    return _winners(touched.select(*fresh.columns).unionByName(fresh))


def versions_by_key(archive_log: DataFrame) -> DataFrame:
    """Number of distinct archives that gave each key (repeated log rows count once)."""
    return (
        archive_log.where(F.col("key").isNotNull())
        .select("key", "archive_path")
        .distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("versions"))
    )


def manifest(landed: DataFrame, archive_log: DataFrame) -> DataFrame:
    """One row per landed key with its winning archive and how many archives gave it."""
    return landed.join(versions_by_key(archive_log), "key", "left").select(
        *MANIFEST_COLUMNS[:-1], F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions")
    )


def write_landed(landed: DataFrame, landing_path: str) -> None:
    """Store landed files under their keys, replacing only the keys written."""
    (
        landed.select(*LANDED_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("key")
        .parquet(landing_path)
    )


def read_landed(spark, landing_path: str) -> DataFrame:
    """Landed files (none before the first landing)."""
    if not path_exists(spark, landing_path):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).parquet(landing_path).select(*LANDED_SCHEMA.fieldNames())


def read_archive_log(spark, landing_path: str) -> DataFrame:
    """The archive log (empty before the first landing)."""
    log_path = f"{landing_path}/{ARCHIVE_LOG_DIR}"
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], ARCHIVE_LOG_SCHEMA)
    return spark.read.schema(ARCHIVE_LOG_SCHEMA).parquet(log_path)


def land_archives(archives: DataFrame, landing_path: str) -> None:
    """Land a set of downloaded archives into the landing folder.

    Archives already in the archive log are skipped.  The rest are extracted
    once (checkpointed), their files merged into the landed keys they touch
    (the latest fetched_at wins), and only then are they appended to the log,
    so a run that stops midway is simply repeated: the merge is idempotent and
    the log counts each archive once.
    """
    spark = archives.sparkSession
    log_path = f"{landing_path}/{ARCHIVE_LOG_DIR}"
    if path_exists(spark, log_path):
        seen = read_archive_log(spark, landing_path).select("archive_path").distinct()
        archives = archives.join(seen, "archive_path", "left_anti")
    extracted = extract_all(archives).checkpoint(eager=True)
    existing = read_landed(spark, landing_path) if path_exists(spark, landing_path) else None
    # The merge reads the key partitions it overwrites, so cut that lineage first.
    merged = merge_landed(existing, feed_members(extracted)).checkpoint(eager=True)
    write_landed(merged, landing_path)
    archive_log_rows(extracted).write.mode("append").parquet(log_path)


def landing_manifest(spark, landing_path: str) -> DataFrame:
    return manifest(read_landed(spark, landing_path), read_archive_log(spark, landing_path))


def landing_rejects(spark, landing_path: str) -> DataFrame:
    """Archives that could not be read or lacked a region, with the reason."""
    return read_archive_log(spark, landing_path).where(F.col("problem").isNotNull()).select(
        "archive_path", "fetched_at", "problem"
    ).distinct()


# Every column of the four tables, once, in a fixed order: parsed files carry
# all of them as text and each table keeps its own.
ALL_FEED_COLUMNS = list(dict.fromkeys(c for spec in FEED_TABLES.values() for c, _ in spec))
PARSED_SCHEMA = "region string, ingest_date date, archive_path string, feed_table string, " + ", ".join(
    f"`{c}` string" for c in ALL_FEED_COLUMNS
)

#: Data rows of a file that are held at once.
BLOCK_ROWS = 20_000


def csv_blocks(content: bytes, names: list[str], block_rows: int = BLOCK_ROWS) -> Iterator[list[list[str | None]]]:
    """Data rows of one CSV file, projected by header name onto ``names``, in blocks."""
    # One unclosed quote makes the rest of a file a single field.
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))
    reader = csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", errors="replace", newline=""))
    position: dict[str, int] = {}
    for i, name in enumerate(next(reader, [])):
        position.setdefault(name, i)
    places = [position.get(name) for name in names]
    block = []
    for record in reader:
        if not record or record == [""]:
            continue
        block.append([(record[i] or None) if i is not None and i < len(record) else None for i in places])
        if len(block) == block_rows:
            yield block
            block = []
    if block:
        yield block


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            table = row.file_name.removesuffix(".txt")
            names = [c for c, _ in FEED_TABLES[table]]
            for block in csv_blocks(bytes(row.content), names):
                parsed = pd.DataFrame(block, columns=names).reindex(columns=ALL_FEED_COLUMNS).astype(object)
                parsed = parsed.where(parsed.notna(), None)
                for i, column in enumerate(("region", "ingest_date", "archive_path")):
                    parsed.insert(i, column, getattr(row, column))
                parsed.insert(3, "feed_table", table)
                yield parsed


def parse_feed_files(landed: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Data rows of the landed schedule files, all as text, tagged by ``feed_table``.

    Each file is parsed once, by one task, in blocks of bounded size.  CSV is read by header (columns
    matched by exact name, any order; extra ones ignored, missing ones null): a
    byte-order mark is skipped, quoted fields may hold commas, line breaks and
    doubled quotes, text is kept exactly and an empty field is null.
    """
    ship_package(landed.sparkSession)
    names = [f"{t}.txt" for t in (tables or list(FEED_TABLES))]
    files = landed.where(F.col("file_name").isin(names)).select(
        "region", "ingest_date", "archive_path", "file_name", "content"
    )
    return files.mapInPandas(_parse_files, PARSED_SCHEMA)


def feed_table(parsed: DataFrame, table: str, keep: tuple[str, ...] = ("region", "ingest_date")) -> DataFrame:
    """One typed table from parsed feed rows, behind the columns in ``keep`` (archive_path is another).

    Integer and double columns are read after trimming blanks, null when
    unreadable; text columns are kept exactly.
    """
    typed = [
        (F.col(c) if t == "string" else F.trim(F.col(c)).try_cast(t)).alias(c)
        for c, t in FEED_TABLES[table]
    ]
    return parsed.where(F.col("feed_table") == table).select(*keep, *typed)


def read_feed_table(landed: DataFrame, table: str) -> DataFrame:
    """One typed table read from the landed files named ``<table>.txt``."""
    return feed_table(parse_feed_files(landed, [table]), table)
