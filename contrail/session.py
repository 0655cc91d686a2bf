"""Spark session settings and the shared working folder of the jobs.

Jobs that persist anything (serving tables, extracts, stream checkpoints,
lineage cuts) write below the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. It is read from the session; only a local session
without that setting gets a fresh scratch folder, so tests and laptops work
while a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that suit every job: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed partitions
# (one hub airport carries a large share of all flights).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches of thousands of groups stay in a hash map instead of being sorted.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "contrail", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    On a local session where neither is set, a new scratch folder is created
    and registered as the checkpoint folder. On a cluster one must be set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        # The context adds a folder with a random name, which a later session would not find.
        return existing.rstrip("/").rpartition("/")[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]


def work_path(spark: SparkSession, kind: str, source: str, *parts: str) -> str:
    """Stable folder for a job's output below the shared folder.

    ``source`` (the input folder) is part of the name, so results over
    different inputs never mix, and a rerun over the same input finds the
    same folder.
    """
    slug = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "contrail", kind, slug, *parts])
