"""Session settings and the shared working folder used by jobs that keep state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Times are reported in UTC, and adaptive execution
# coalesces small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "agrostream",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster pass ``master`` and a larger
    ``shuffle_partitions`` (adaptive execution coalesces what is not needed)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
    })
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that keep state or land tables write below this folder, never to a
    machine-local path. When the session names no checkpoint folder (a local run),
    one is created and registered so that later calls agree.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="agrostream-"))
        base = spark.sparkContext.getCheckpointDir()
    return os.path.join(base, *parts) if parts else base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of a job."""
    return shared_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
