"""Removal of lines that many documents share.

Lines are normalised (outer white space off, A-Z lower-cased) and hashed. A line
whose key occurs in enough distinct documents is boilerplate: it goes everywhere
except in the document with the largest id that holds it. The remaining lines are
put together again in their order.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrostream.llm.tables import ASCII_SPACE, hash128, materialise, row_key


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with shared lines taken out of ``text_col``, plus ``n_lines`` and ``n_dropped``.

    A line is shared if its key has at least ``min_chars`` code points and stands in
    at least ``min_docs`` documents. ``n_lines`` counts the lines before dropping.

    A null text stays null and counts as one empty line. Rows without an id count as
    no document, and their shared lines all go. Repeated rows keep or lose the same
    lines. Columns of ``docs`` named like the two counts are replaced; all others are
    kept. An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rows = docs.select(
        F.struct(F.col(id_col).alias("_id"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("_kept"),
        F.col(text_col).isNull().alias("_null"),
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n").alias("_lines"),
        *row_key(id_col, text_col),
    )

    key = F.translate(F.trim("line", F.lit(ASCII_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    lines = (
        docs.select(F.col(id_col).alias("doc"), *row_key(id_col, text_col),
                    F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
        .where(F.length("line") >= min_chars)
        .withColumn("key", key)
        .where(F.length("key") >= min_chars)
        .select("_row1", "_row2", "doc", "pos", *hash128(F.col("key"), "key1", "key2"))
    )
    shared = (
        lines.groupBy("key1", "key2")
        .agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    # As a table of its own, so that the join can split the rows of a very frequent line.
    shared = materialise(shared, "shared-lines")
    dropped = (
        lines.join(shared, ["key1", "key2"])
        .where(~F.col("doc").eqNullSafe(F.col("keeper")))
        .groupBy("_row1", "_row2")
        .agg(F.collect_set("pos").alias("_drop"))
    )

    n_lines = F.size("_lines")
    # Positions left, by a set difference that is linear in the number of lines.
    left = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("_drop"))
    kept = F.when(F.col("_drop").isNull(), F.array_join("_lines", "\n")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))
    text = F.when(~F.col("_null"), kept)
    out = rows.join(dropped, ["_row1", "_row2"], "left")
    columns = {c: F.col(f"_kept.c{i}").alias(c) for i, c in enumerate(others)}
    columns[text_col] = text.alias(text_col)
    return out.select(
        *[columns[c] for c in docs.columns if c in columns],
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )
