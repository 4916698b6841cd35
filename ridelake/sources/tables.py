"""Reading and publishing tables.

Stored tables are Parquet.  Reads always pass the declared schema, so nothing
is inferred and a partitioned layout comes back in declared column order.

Publishing replaces a table atomically: the new rows are written to a fresh
version folder, and only after that write has fully succeeded is a new
pointer file added.  Readers resolve the newest pointer, so they see either
the old version or the new one, never a half-written folder, and a failed
write leaves the previous version readable.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.schemas import TABLE_SCHEMAS

POINTER_DIR = "_pointers"
VERSION_DIR = "_versions"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stored table by path with a declared schema, in declared order."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if isinstance(schema, T.StructType):
        df = df.select(*schema.fieldNames())
    return df


def lake_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<lake_dir>/<name>.parquet`` (file or folder)."""
    return read_table(spark, f"{lake_dir.rstrip('/')}/{name}.parquet", TABLE_SCHEMAS.get(name))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as an object of it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def source_stamp(spark: SparkSession, path: str) -> str:
    """Changes when files are added to a table, removed from it or replaced: size, file count and newest folder time."""
    fs, source = file_system(spark, path)
    content = fs.getContentSummary(source)
    times = [fs.getFileStatus(source).getModificationTime()]
    times += [status.getModificationTime() for status in fs.listStatus(source)]
    return f"{content.getLength()}-{content.getFileCount()}-{max(times)}"


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically: write a hidden temporary name, then rename."""
    jvm = spark.sparkContext._jvm
    fs, target = file_system(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish pointer {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Content of a small file."""
    fs, source = file_system(spark, path)
    stream = fs.open(source)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def current_location(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest published version of a table, or None."""
    fs, root = file_system(spark, f"{table_root.rstrip('/')}/{POINTER_DIR}")
    if not fs.exists(root):
        return None
    names = sorted(
        s.getPath().getName()
        for s in fs.listStatus(root)
        if not s.getPath().getName().startswith(".")
    )
    if not names:
        return None
    return read_text_file(spark, f"{table_root.rstrip('/')}/{POINTER_DIR}/{names[-1]}")


def stage_table(
    df: DataFrame,
    table_root: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` to a new, not yet visible, version folder; return its path."""
    location = f"{table_root.rstrip('/')}/{VERSION_DIR}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return location


def commit_table(spark: SparkSession, table_root: str, location: str, name: str | None = None) -> None:
    """Make a staged version current; optionally repoint catalog table ``name``."""
    pointer = f"{table_root.rstrip('/')}/{POINTER_DIR}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    write_text_file(spark, pointer, location)
    if name:
        exists = spark.catalog.tableExists(name)
        if exists:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def publish_table(
    df: DataFrame,
    table_root: str,
    name: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Replace a table with ``df`` atomically; return the new version's folder."""
    location = stage_table(df, table_root, partition_by)
    commit_table(df.sparkSession, table_root, location, name)
    return location


def stored_table(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """A Parquet table with declared types and its columns in stored order.

    Partition folders keep a column's values out of the files, and Spark then lists it
    last.  Such columns return to their declared place; the others stand as in the files.
    """
    stored = spark.read.parquet(path)
    file = stored.select(F.input_file_name()).first()
    folders = re.findall(r"/([^/=]+)=", file[0].rpartition(path.rstrip("/").rpartition("/")[2])[2]) if file else []
    types = {field.name: field for field in declared}
    schema = T.StructType([types.get(field.name, field) for field in stored.schema])
    order = [name for name in stored.columns if name not in folders]
    for name in sorted(folders, key=lambda name: declared.names.index(name) if name in types else len(types)):
        order.insert(declared.names.index(name) if name in types else len(order), name)
    return spark.read.schema(schema).parquet(path).select(*(f"`{name}`" for name in order))


def read_published(spark: SparkSession, table_root: str, schema: T.StructType | str) -> DataFrame:
    """Read the current version of a published table."""
    location = current_location(spark, table_root)
    if location is None:
        return spark.createDataFrame([], schema)
    return read_table(spark, location, schema)


def table_scan(
    spark: SparkSession, path_or_name: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a table by path (with its declared schema) or by catalog name."""
    if "/" in path_or_name or ":" in path_or_name:
        return read_table(spark, path_or_name, schema, fmt)
    df = spark.table(path_or_name)
    return df.select(*schema.fieldNames()) if schema is not None else df


def materialize_table(df: DataFrame, table_root: str, name: str | None = None) -> DataFrame:
    """Replace a table with a query result atomically and return the new version's rows."""
    location = publish_table(df, table_root, name)
    return read_table(df.sparkSession, location, df.schema)
