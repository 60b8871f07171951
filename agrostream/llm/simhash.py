"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint holds, per bit, the majority over the hashes of all word shingles of a
text. Fingerprints that differ in few bits are linked, and linked documents form a
component.

Links are found by the pigeonring principle. The 64 bits are cut into a ring of equal
segments. If two fingerprints differ in at most ``t`` bits, some segment starts a chain
in which every first ``l`` of ``m`` segments together differ in at most ``l*t/m`` bits.
The start of that chain must be equal in full, so it serves as the join key; the rest
of the chain prunes the candidates before the whole distance is taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrostream.llm.components import components
from agrostream.llm.tables import map_texts, materialise, text_bytes

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    first = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first, ends[size - 1:].tolist())), np.uint64, len(first))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start: start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(len(part), BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id_col, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(t, shingle_words) for t in text_bytes(batch.column("text"))]
        return pa.record_batch([batch.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_texts(narrow, "text", f"id {kind}, fingerprint long", run).withColumnRenamed("id", id_col)


def _chain_holds(a: Column, b: Column, segments: int, max_distance: int) -> Column:
    """Whether each first part of the ring from here on keeps its share of the distance."""
    width, differing = BITS // segments, a.bitwiseXOR(b)
    holds = F.lit(True)
    for n in range(1, segments + 1):
        budget = n * max_distance // segments
        if budget:
            holds = holds & (F.bit_count(F.shiftrightunsigned(differing, BITS - n * width)) <= budget)
    return holds


def links(prints: DataFrame, max_distance: int = 2, segments: int = 8, largest_bucket: int = 128) -> DataFrame:
    """Edges ``(a, b)`` that connect what fingerprints within ``max_distance`` bits connect.

    ``prints`` has one row per different ``fingerprint`` and the ``node`` it stands for.
    In buckets of up to ``largest_bucket`` fingerprints all members are compared. In larger
    ones, where most members are alike, comparing all pairs would grow with the square;
    there, members meet at the values halfway between them (``max_distance`` of 2 only),
    which gives the same components with a bounded number of rows for each member.
    """
    width = BITS // segments
    equal = -(-segments // max_distance) - 1 if max_distance else segments  # segments without a budget
    free = BITS - equal * width
    if equal < 1:
        raise ValueError("segments must exceed the distance")

    rotated = F.array(*[
        F.struct(F.lit(i).alias("turn"), (F.shiftleft("fingerprint", i * width).bitwiseOR(
            F.shiftrightunsigned("fingerprint", BITS - i * width)) if i else F.col("fingerprint")).alias("bits"))
        for i in range(segments)])
    members = prints.select("node", F.explode(rotated).alias("r")).select(
        "node", "r.turn", "r.bits", F.shiftrightunsigned("r.bits", free).alias("head"))
    sizes = members.groupBy("turn", "head").agg(F.count("*").alias("size")).where("size > 1")
    buckets = materialise(members.join(sizes, ["turn", "head"]), "buckets")

    fitting = buckets if max_distance != 2 else buckets.where(F.col("size") <= largest_bucket)
    left = fitting.select("turn", "head", F.col("node").alias("a"), F.col("bits").alias("a_bits"))
    right = fitting.select("turn", "head", F.col("node").alias("b"), F.col("bits").alias("b_bits"))
    pairs = left.join(right, ["turn", "head"]).where(
        (F.col("a") < F.col("b")) & _chain_holds(F.col("a_bits"), F.col("b_bits"), segments, max_distance)).select("a", "b")
    if max_distance != 2:
        return pairs.distinct()

    # Two values at most two bits apart share a value at most one bit from both.
    near = F.concat(F.array("bits"), F.transform(F.sequence(F.lit(0), F.lit(free - 1)), lambda i: F.col("bits").bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), i))))
    meeting = (
        buckets.where(F.col("size") > largest_bucket)
        .select("turn", "node", F.explode(near).alias("halfway"))
        .groupBy("turn", "halfway").agg(F.min("node").alias("a"), F.collect_set("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select("a", F.explode("nodes").alias("b")).where("a < b")
    )
    return pairs.union(meeting).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that the row reaches over links of at most
    ``max_distance`` differing bits, its own included. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows without an id get the component of
    their fingerprint, or none if no row with an id has it. Repeated rows share a result.
    """
    prints = materialise(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("node"))
    groups = components(links(distinct.where("node is not null"), max_distance)).withColumnRenamed("node", "member")
    found = distinct.join(groups, F.col("node") == F.col("member"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, F.col("fingerprint") == F.col("_print"), "left").select(id_col, "fingerprint", "component_id")
