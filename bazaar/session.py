"""Session settings and the shared work folder used for lineage cuts and job state."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library's jobs are written for: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "bazaar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line use and tests)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is never replaced. Only
    a local session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="bazaar-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder for one run's state and outputs."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/bazaar-{purpose}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The folder under the shared checkpoint folder that every run of a job over ``data_dir`` uses."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()
    return f"{base}/bazaar-{purpose}-{source[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``bazaar`` importable in Python workers (grouped-map and Arrow UDFs).

    Zips the installed package once per application and registers it with
    ``addPyFile``, which copies it to every executor, so executors on other
    hosts load the same code the driver runs. The zip is written under the
    shared work folder when that folder is a local or mounted path; for a
    cluster file system URL it is written next to the driver process, which is
    the only reader of that file.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = work_dir(spark, "pyfiles")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    if "://" in folder:
        folder = tempfile.mkdtemp(prefix="bazaar-pyfiles-")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "bazaar.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    z.write(full, os.path.join("bazaar", os.path.relpath(full, pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
