"""Passages that repeat word for word across documents, and their removal.

Every window of a fixed number of words is a suffix of its document cut to that length.
Suffixes that begin with the same words share a path in the suffix tree, and a node at
the full length with leaves in several documents is a repeat. Nodes are told apart by
128-bit hashes of their words.

Most suffixes are unique, so they are ruled out early. Of the short word runs within a
window, the one with the smallest hash is its anchor. Equal windows have equal anchors,
and neighbouring windows mostly share theirs, so far fewer anchors than windows have to
be compared. Only windows whose anchor occurs in several documents go on to the tree.
Copies of a whole text are known by its hash and need no tree at all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrostream.llm.tables import hash128, map_texts, materialise, text_bytes

ANCHOR_WORDS = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, words), np.uint64, len(words))


def path_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    path = np.zeros(n, np.uint64)
    for i in range(length):
        path = path * _FACTOR + hashes[i: i + n]
    path = (path ^ path >> np.uint64(31)) * _MIXER
    return path ^ path >> np.uint64(29)


def node_hashes(words: list[bytes], starts: np.ndarray, length: int) -> np.ndarray:
    """Two 64-bit numbers for each window of ``length`` words that begins at one of ``starts``."""
    found = (xxhash.xxh3_128_digest(b" ".join(words[i: i + length])) for i in starts.tolist())
    return np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)


def anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """The anchor of each window of ``length`` words."""
    short = path_hashes(hashes, min(ANCHOR_WORDS, length))
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    least = short[:n].copy()
    for i in range(1, len(short) - n + 1):
        np.minimum(least, short[i: i + n], out=least)
    return least.view(np.int64)


def without(words: list[bytes], starts: np.ndarray, length: int) -> list[bytes]:
    """``words`` without those covered by the windows that begin at ``starts``."""
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return [w for w, covered in zip(words, np.cumsum(steps)[:-1].tolist()) if not covered]


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """``(id_col, n_words, n_removed, kept, kept_sha256)`` for every document.

    A word is removed if a window of ``length`` words covers it whose words also stand in a
    document with a smaller id. All windows are judged on the texts as they came. ``kept``
    has the other words, joined by one space.

    Words are runs without ASCII white space. Null and empty texts have none. Ids should be
    whole numbers without repeats: rows that share an id count as one place, so they do not
    remove each other's words, and rows without an id neither lose words nor remove any.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = narrow.where("id is not null")

    def find_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(anchors(word_hashes(t.split()), length)) for t in text_bytes(batch.column("text"))]
        return pa.record_batch([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "anchors"])

    per_doc = map_texts(known, "text", f"id {kind}, anchors array<long>", find_anchors)
    placed = per_doc.select("id", F.explode("anchors").alias("anchor"))
    # What is joined to many rows of one key is written first, so that Spark can split that key.
    several = materialise(placed.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                          .where("first < last").select("anchor"), "anchors")

    # The first of equal texts has all their windows, so the others lose every word and prove nothing.
    texts = known.where("text is not null").select("id", *hash128(F.col("text"), "text1", "text2"))
    firsts = texts.groupBy("text1", "text2").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = materialise(texts.join(firsts, ["text1", "text2"]).where("id > first").select("id", F.lit(True).alias("copy")), "copies")

    shared = placed.join(several, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("shared")).join(copies, "id", "left_anti")

    def find_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts, nodes = [], []
        for text, wanted in zip(text_bytes(batch.column("text")), batch.column("shared")):
            words = text.split()
            at = np.nonzero(np.isin(anchors(word_hashes(words), length), wanted.values.to_numpy()))[0]
            starts.append(at.astype(np.int32))
            nodes.append(node_hashes(words, at, length))
        halves = [pa.array([n[:, i] for n in nodes], pa.list_(pa.int64())) for i in (0, 1)]
        return pa.record_batch([batch.column("id"), pa.array(starts, pa.list_(pa.int32())), *halves], ["id", "start", "node1", "node2"])

    windows = map_texts(known.join(shared, "id"), "text", f"id {kind}, start array<int>, node1 array<long>, node2 array<long>", find_windows)
    leaves = materialise(windows, "windows").select("id", F.inline(F.arrays_zip("start", "node1", "node2")))
    nodes = materialise(leaves.groupBy("node1", "node2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                        .where("first < last").drop("last"), "nodes")
    repeats = leaves.join(nodes, ["node1", "node2"]).where("id > first").groupBy("id").agg(F.collect_set("start").alias("starts"))

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        total, removed, kept, digests = [], [], [], []
        for text, starts, copy in zip(text_bytes(batch.column("text")), batch.column("starts"), batch.column("copy").to_pylist()):
            words = text.split()
            if copy and len(words) >= length:
                left = []
            else:
                left = without(words, starts.values.to_numpy().astype(np.int64), length) if starts.is_valid else words
            joined = b" ".join(left)
            total.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(joined.decode())
            digests.append(hashlib.sha256(joined).hexdigest())
        columns = [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())]
        return pa.record_batch(columns, ["id", "n_words", "n_removed", "kept", "kept_sha256"])

    schema = f"id {kind}, n_words long, n_removed long, kept string, kept_sha256 string"
    return map_texts(narrow.join(repeats, "id", "left").join(copies, "id", "left"), "text", schema, remove).withColumnRenamed("id", id_col)
