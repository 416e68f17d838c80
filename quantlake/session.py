"""Session conventions shared by all jobs.

All time arithmetic is UTC. Jobs that write intermediate tables or streaming
checkpoints put them under the shared folder the cluster names in
``spark.checkpoint.dir``; a private folder is created only when that setting is
absent (local runs and tests).
"""

from __future__ import annotations

import io
import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every date and text key assumes, and make
    sure Python workers can import this package."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A JSON object may repeat a key; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Distribute this package's source to the executors once per application, so the
    pandas UDFs and state functions it defines can be imported there. Skipped when the
    package is installed (executors then have it too)."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in package_dir or "dist-packages" in package_dir:
        return
    buffer = io.BytesIO()
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    target = f"{shared_dir(spark)}/quantlake-code/{uuid.uuid4().hex[:12]}/quantlake.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)


def shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Where it is unset, a new local folder
    serves a session that runs on this machine alone; on a cluster that is an error, since
    executors wouldn't see each other's files."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        base = tempfile.mkdtemp(prefix="quantlake-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/quantlake/{name}-{uuid.uuid4().hex[:12]}"
