"""Restart points of connectors, read from their commit log.

Each commit row names a connector, a topic partition and either the next offset to
read (``committed_offset``) or a time cursor (``cursor_ts``). The latest commit by
``committed_at`` is where a restart resumes; repeated rows of one commit are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restart_offsets(commits: DataFrame, connector: str | None = None) -> DataFrame:
    """Per partition: ``committed_offset`` of the latest non-null offset commit
    (ties on ``committed_at`` go to the largest offset). Without ``connector``, all
    commits are those of one consumer."""
    c = commits.where(F.col("committed_offset").isNotNull())
    if connector is not None:
        c = c.where(F.col("connector") == connector)
    latest = F.max_by(F.col("committed_offset"), F.struct("committed_at", "committed_offset"))
    return c.groupBy("partition").agg(latest.alias("committed_offset"))


def restart_cursor(commits: DataFrame, connector: str) -> DataFrame:
    """One row (or none): ``cursor_ts`` of the latest time-cursor commit
    (ties on ``committed_at`` go to the greatest cursor)."""
    c = commits.where((F.col("connector") == connector) & F.col("cursor_ts").isNotNull())
    return c.agg(F.max_by(F.col("cursor_ts"), F.struct("committed_at", "cursor_ts")).alias("cursor_ts")) \
            .where(F.col("cursor_ts").isNotNull())
