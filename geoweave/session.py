"""Spark session settings and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and
# splits skewed partitions at run time; Arrow batches feed the codecs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.session.timeZone": "UTC",
}


def get_spark(master: str | None = None, app: str = "geoweave", **conf: str) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The checkpoint directory is read from ``spark.checkpoint.dir``; only when
    the session has none (a local test run) is a temporary folder chosen.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="geoweave-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


_SHIPPED_KEY = "spark.geoweave.pyfile"


def ensure_package_on_executors(spark: SparkSession) -> None:
    """Ship this package to Python workers once per session (for the Arrow batch steps).

    Workers import the codec functions by module name; ``addPyFile`` puts a zip
    of the package on every executor's path, as on any cluster.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    import shutil
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="geoweave-pkg-")
    archive = shutil.make_archive(os.path.join(out, "geoweave"), "zip",
                                  root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, archive)
