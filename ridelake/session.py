"""Session helpers: time zone and the shared working folder.

All trip and scan times are UTC instants, and every date, hour and minute the
library derives is a UTC calendar value, so jobs pin the session time zone to
UTC before they build a plan.

Jobs that write intermediate or output tables (stream sinks, staged marts,
landed feeds) put them under the cluster's shared checkpoint folder, read from
the session (``spark.checkpoint.dir`` or the context's checkpoint directory).
Only when neither is set, as in a local test session, a private folder is
created and registered as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Setting that names a lasting folder for the tables and progress of jobs.
STORE_SETTING = "spark.ridelake.store"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by jobs."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, lake_dir: str, job: str) -> str:
    """Where a job keeps its tables and progress for one lake.

    With the setting ``spark.ridelake.store``, a fixed folder there: the next run, in
    any session, finds what the last one left.  Without it, a fresh folder per run.
    """
    store = spark.conf.get(STORE_SETTING, None)
    if not store:
        return new_run_folder(spark, job)
    lake = hashlib.sha1(lake_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{store.rstrip('/')}/{lake}/{job}"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/ridelake/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Executor-side Python (``mapInPandas``) refers to functions of this package
    by module name.  Where the package is not installed on the executors, a
    zip of it is written under the shared folder and added with
    ``addPyFile``, which distributes it to every executor.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{new_run_folder(spark, 'pyfiles')}/ridelake.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
