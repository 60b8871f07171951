"""Documents for a document collection: one per message, with a generated object id."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_object_ids(df: DataFrame, salt: int | None = None) -> DataFrame:
    """Add ``_id``: 24 lower-case hex digits, unique across the output.

    The first 8 digits are the insert second; the other 16 are Spark's
    per-row unique id (partition index and position in the partition) XOR a
    per-job salt, so ids are unique without a shuffle or any coordination, and
    ids of two runs differ.
    """
    salt = random.getrandbits(63) if salt is None else salt
    seconds = F.lpad(F.hex(F.unix_seconds(F.current_timestamp())), 8, "0")
    row = F.monotonically_increasing_id().bitwiseXOR(F.lit(salt).cast("long"))
    return df.withColumn("_id", F.lower(F.concat(seconds, F.lpad(F.hex(row), 16, "0"))))
