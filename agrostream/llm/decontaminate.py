"""Documents that hold a test item, exactly or with a few edits.

An item that occurs with at most ``k`` edits leaves one of ``k + 1`` pieces of it intact.
So each item is split into that many pieces, one automaton finds all exact piece hits in
a document, and Myers' bit-parallel distance checks the surroundings of each hit. Items
too short for a single edit must occur as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from agrostream.llm.tables import filter_texts, map_texts, text_bytes


def normalise(text: str) -> str:
    """Lower case, with single spaces as the only white space."""
    return " ".join(text.lower().split())


def edit_budget(length: int, error_rate: float) -> int:
    """Edits allowed in an item of ``length`` characters."""
    return int(length * error_rate)


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``item`` in ``errors + 1`` pieces of nearly equal length, each with its position."""
    n = errors + 1
    bounds = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:]) if b > a]


def letter_masks(item: str) -> dict[str, int]:
    """For each character, the bits of its positions in ``item``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Least edit distance of the item to any part of ``text``, and where the first such part ends."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, distance = full, 0, length
    best, end = length, 0
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if distance < best:
            best, end = distance, at
    return best, end


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither begins nor ends inside a word."""
    return not (text[max(start - 1, 0):start + 1].isalnum() and start > 0 or text[end - 1:end + 1].isalnum() and end < len(text))


class Finder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = []
        hits: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            errors = edit_budget(len(text), error_rate)
            for at, piece in pieces(text, errors):
                hits.setdefault(piece, []).append((len(self.items), at + len(piece)))
            self.items.append((item_id, text, errors, letter_masks(text)))
        self.automaton = ahocorasick.Automaton() if hits else None
        for piece, owners in hits.items():
            self.automaton.add_word(piece, owners)
        if hits:
            self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """``(item id, distance, end)`` of the best match of each item within its budget."""
        starts: dict[int, set[int]] = {}
        for end, owners in self.automaton.iter(text) if self.automaton else ():
            for item, offset in owners:
                starts.setdefault(item, set()).add(end + 1 - offset)
        found = []
        for item, places in starts.items():
            item_id, wanted, errors, masks = self.items[item]
            if not errors:
                ends = [start + len(wanted) for start in places if whole_words(text, start, start + len(wanted))]
                if ends:
                    found.append((item_id, 0, min(ends)))
                continue
            best, covered = None, -1
            for start in sorted(places):
                low, high = max(0, start - errors), start + len(wanted) + errors
                if high <= covered:
                    continue
                # Hits close together are searched as one stretch, which no match can straddle.
                covered = high + len(wanted)
                distance, end = best_match(masks, len(wanted), text[low:covered])
                if distance <= errors and (best is None or distance < best[0]):
                    best = (distance, low + end)
            if best:
                found.append((item_id, *best))
        return found


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", error_rate: float = 0.05,
               block_chars: int = 8_000_000) -> DataFrame:
    """``(id_col, item_id_col, distance, end)`` for every row of ``docs`` and item that it holds.

    ``distance`` counts the edits between the normalised item and its best match, at most
    ``error_rate`` of the item's length; ``end`` is where the match ends in the normalised text.

    The items are searched in blocks of about ``block_chars`` characters, one pass over
    ``docs`` for each, so that no task ever holds more. Items whose length allows no edit
    match as whole words only, since most of them are also parts of other words. Null and empty
    items match nothing.
    Repeated items and rows each give their own results; null and empty texts hold no item.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (items, item_id_col))]
    result = None
    for finder in _blocks(items, item_id_col, item_text_col, error_rate, block_chars):
        found = _search_block(narrow, finder, *kinds)
        result = found if result is None else result.union(found)
    return result.toDF(id_col, item_id_col, "distance", "end")


def drop_holders(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                 item_text_col: str = "text", error_rate: float = 0.05,
                 block_chars: int = 8_000_000) -> DataFrame:
    """The rows of ``docs`` that hold none of ``items``, unchanged; see :func:`find_items`."""
    for finder in _blocks(items, item_id_col, item_text_col, error_rate, block_chars):
        docs = filter_texts(docs, text_col, lambda texts, f=finder: [not f().search(normalise(t.decode("utf-8", "replace"))) for t in texts])
    return docs


class _Block:
    """The items of one block, sent to each worker once; its finder is built there on first use."""

    def __init__(self, spark: SparkSession, texts: list[tuple[int, str]], error_rate: float):
        self.texts, self.error_rate = spark.sparkContext.broadcast(texts), error_rate

    def __call__(self) -> Finder:
        if "finder" not in self.__dict__:
            self.finder = Finder(self.texts.value, self.error_rate)
        return self.finder


def _blocks(items: DataFrame, id_col: str, text_col: str, error_rate: float, block_chars: int) -> Iterator[_Block]:
    """``items`` in blocks of about ``block_chars`` characters; one empty block if there are none."""
    wanted = items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    blocks = (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        texts = [(r["item"], t) for r in rows if (t := normalise(r["text"]))]
        yield _Block(items.sparkSession, texts, error_rate)


def _search_block(narrow: DataFrame, finder: _Block, id_kind: str, item_kind: str) -> DataFrame:
    """Rows ``(id, item, distance, end)`` for one block of items."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            {"id": doc, "item": item, "distance": distance, "end": end}
            for doc, text in zip(batch.column("id").to_pylist(), text_bytes(batch.column("text")))
            for item, distance, end in finder().search(normalise(text.decode("utf-8", "replace")))]
        return pa.RecordBatch.from_pylist(rows, schema)

    result = f"id {id_kind}, item {item_kind}, distance int, end long"
    schema = to_arrow_schema(StructType.fromDDL(result))
    return map_texts(narrow, "text", result, run)
