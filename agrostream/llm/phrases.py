"""Word sequences that occur together far more often than their parts suggest.

Every word occurrence opens one window: the word and the next ones up to the longest
phrase length, padded where its piece of text ends. Only these windows are counted. The
count of a shorter phrase is the sum over all windows that begin with it, so a rollup over
the window's columns yields the counts of all lengths, and of all words, in one go.

Most windows are rare, and none of them may be left out, as they add to the counts of
their first words. What can be left out are words of a window that no frequent phrase
reaches: a phrase cannot occur more often than any pair of neighbouring words in it. Pairs
are counted beforehand by a hash of fixed length, which can only overstate a pair. A window
ends before the first pair that is rare even so, which makes most windows short and equal
to others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrostream.llm.tables import map_texts, materialise, slices, text_bytes
from agrostream.llm.words import Words, split_words

#: Signs that no phrase goes across, besides line ends.
PIECE_ENDS = b".,;:!?"
#: Bits of the hash that pairs are counted by. The table of frequent hashes takes 2**23 bytes.
PAIR_BITS = 26
#: Neighbouring hashes whose counts are handed on together.
PAIR_BLOCK = 1 << 16
#: Text that is worked on at once. Its words take many times as much memory.
SLICE_BYTES = 4 << 20
_TO_PIECES = bytes.maketrans(bytes(range(65, 91)) + PIECE_ENDS + b"\x0b\x0c\r", bytes(range(97, 123)) + b"\n" * (len(PIECE_ENDS) + 3))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def piece_words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, pa.Array]:
    """The lower-case words of a batch, the number of each one's language, and the languages."""
    words = split_words([t.translate(_TO_PIECES) for t in text_bytes(batch.column("text"))])
    langs = batch.column("lang").dictionary_encode()
    return words, langs.indices.to_numpy(zero_copy_only=False)[words.texts], langs.dictionary


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.cast(pa.large_binary()).to_pylist()), np.uint64, len(values))


def pair_hashes(words: Words, langs: np.ndarray, names: pa.Array) -> np.ndarray:
    """A hash of :data:`PAIR_BITS` bits of each word and the word after it."""
    if not len(words.codes):
        return np.empty(0, np.int64)
    word = _hashes(words.values)[words.codes]
    mixed = word * _FACTORS[0] + np.roll(word, -1) * _FACTORS[1] + _hashes(names)[langs] * _FACTORS[2]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _FACTORS[0]
    return (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A packed bit for each pair hash: whether pairs with this hash occur ``least`` times or more.

    Counts stop at ``least``, so that a byte holds each. A task counts all its texts in one array and hands on
    compressed blocks of it, which take far less room than a row for each hash.
    """
    kind = np.min_scalar_type(2 * least)
    block_bytes = PAIR_BLOCK * kind.itemsize

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << PAIR_BITS, kind)
        for batch in slices(batches, "text", SLICE_BYTES):
            words, langs, names = piece_words(batch)
            found, n = np.unique(pair_hashes(words, langs, names)[~words.ends], return_counts=True)
            counts[found] = np.minimum(counts[found] + n, least)
        blocks = counts.reshape(-1, PAIR_BLOCK)
        filled = np.flatnonzero(blocks.any(axis=1))
        packed = [pa.compress(pa.py_buffer(blocks[at]), "zstd", asbytes=True) for at in filled]
        yield pa.record_batch([pa.array(filled.astype(np.int32)), pa.array(packed, pa.binary())], ["block", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for at, packed in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(pa.decompress(packed, block_bytes, "zstd", asbytes=True), kind)
                sums[at] = np.minimum(sums[at] + counts, kind.type(least)) if at in sums else counts
        bits = [np.packbits(counts >= least).tobytes() for counts in sums.values()]
        yield pa.record_batch([pa.array(sums, pa.int32()), pa.array(bits, pa.binary())], ["block", "bits"])

    counted = texts.mapInArrow(count, "block int, counts binary").repartition("block")
    # The driver gets one bit for each hash at most, whatever the size of the texts.
    found = counted.mapInArrow(add_up, "block int, bits binary").toArrow()
    table = np.zeros((1 << PAIR_BITS) // 8, np.uint8).reshape(-1, PAIR_BLOCK // 8)
    for at, bits in zip(found["block"].to_pylist(), found["bits"].to_pylist()):
        table[at] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def count_windows(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """How often each window occurs in a part of the texts: ``lang``, ``w1``, ``w2`` and so on, ``n``."""
    table = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))
    columns = [f"w{k + 1}" for k in range(longest)]

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, langs, names = piece_words(batch)
        pairs = pair_hashes(words, langs, names)
        goes_on = ~words.ends & (table.value[pairs >> 3] >> (7 - (pairs & 7)).astype(np.uint8) & 1).astype(bool)
        padding = len(words.values)
        lead, reached, leads = words.codes, np.ones(len(pairs), bool), [words.codes]
        for k in range(1, longest):
            reached = reached & np.append(goes_on[k - 1:], np.zeros(min(k - 1, len(pairs)), bool))[:len(pairs)]
            lead = np.append(words.codes[k:], np.zeros(min(k, len(pairs)), np.int64))
            leads.append(np.where(reached, lead, padding))
        windows = pa.table([pa.array(c.astype(np.int32)) for c in (langs, *leads)], ["lang", *columns])
        found = windows.group_by(windows.column_names, use_threads=False).aggregate([([], "count_all")]).combine_chunks()
        texts_of = pa.concat_arrays([words.values, pa.array([b""], pa.large_binary())]).cast(pa.large_string()).cast(pa.string())
        return pa.record_batch([names.take(found["lang"].combine_chunks()), *[texts_of.take(found[c].combine_chunks()) for c in columns],
                                found["count_all"].combine_chunks()], ["lang", *columns, "n"])

    return map_texts(texts, "text", f"lang string, {', '.join(f'{c} string' for c in columns)}, n long", count, SLICE_BYTES)


def phrase_counts(texts: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """``(lang, words, n)``: phrases of one to ``longest`` words that occur ``least`` times or more.

    A row without words has the number of all word occurrences of its language. ``texts``
    has the columns ``lang`` and ``text``, neither of them null.
    """
    windows = count_windows(texts, longest, least)

    def sums(some: DataFrame, n_columns: int) -> DataFrame:
        columns = [f"w{k + 1}" for k in range(n_columns)]
        # The rollup leaves null in columns that it summed over; padding is an empty text.
        found = some.rollup("lang", *columns).agg(F.sum("n").alias("n")).where("lang is not null")
        return found.select("lang", F.array_compact(F.array(*columns)).alias("words"), "n").where(~F.array_contains("words", ""))

    # Most windows are a single word. Their padding is not rolled up, as it would make a row for each length.
    longer = sums(windows.where("w2 <> ''"), longest).where((F.size("words") < 2) | (F.col("n") >= least))
    both = sums(windows.where("w2 = ''"), 1).union(longer).groupBy("lang", "words").agg(F.sum("n").alias("n"))
    return both.where((F.col("n") >= least) | (F.size("words") == 0))


def score(together: Column, total: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * together * total / (left * right))``, exact for counts of up to 17 digits."""
    wide = lambda c: c.cast("decimal(17,0)")
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide(together) * wide(total), wide(left) * wide(right))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100,
                 covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to ``longest`` words and occurs ``a >= least`` times. Cut in two, its parts
    occur ``l`` and ``r`` times, and its score is ``floor(1000 * a * n / (l * r))``, where ``n`` is the
    number of words of the language. The cut with the lowest score counts, the first one if
    several have it. A phrase within a longer one that occurs at least ``covered`` per cent as often is left
    out. Ranks go by score, then by ``a``, then by the phrase's bytes.

    A to Z are lower-cased. Phrases don't go across line ends or the signs ``.,;:!?``. Null
    and empty texts have no words, a null language is ``und``, and repeated rows all count.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    counts = materialise(phrase_counts(texts, longest, least), "phrases")
    phrases = counts.where(F.size("words") > 0)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")

    cuts = candidates.join(totals, "lang").withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    part = lambda name, n: phrases.select("lang", F.col("words").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumn("score", score(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
    lowest = cuts.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "l", "r", "a", "total")).alias("cut"))

    size = F.size("words")
    places = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("words", i, k))))
    within = candidates.where(size > 2).select("lang", F.explode(F.array_distinct(places)).alias("words"), F.col("a").alias("longer"))
    within = within.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    kept = lowest.join(within, ["lang", "words"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("cut.a"), F.lit(True)))

    rows = kept.select("lang", F.array_join("words", " ").alias("phrase"), "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
