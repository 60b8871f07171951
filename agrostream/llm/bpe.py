"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Short texts are encoded in one go, with a cache for the words that come again and
again. A long text is cut into halves, quarters and so on, which different tasks encode
in parallel, and its parts are joined again pair by pair (tree concatenation). A cut may
fall anywhere, also within a word, so the tokens around each join can be wrong. The join
re-encodes a window around it and lets the window grow until its outer tokens are the
ones that both sides already have. A sequence in which all neighbouring tokens are
compatible is the encoding of the whole, so the result equals one pass over the text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agrostream.llm.tables import map_texts, row_key

WORD_END = "</w>"
#: White space of the vocabulary's split pattern (the Unicode property White_Space).
SPACES = frozenset("\t\n\x0b\x0c\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B))))
#: Signs that end a word for certain, so that the word before them is encoded once for all.
CLOSING = b".,!?;:|#$%&*"
#: Entries in each of a worker's two caches, apart from those of the texts at hand.
CACHED_WORDS = 150_000
#: Text or ids that are worked on at once.
SLICE_BYTES = 4 << 20


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and its byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes and decodes with a vocabulary file whose words end in ``</w>``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.whole = self._load(spec)
        # For text that is normalised already.
        self.plain = self._load(spec | {"normalizer": None})
        self.tokens = token_names(path)
        special = {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = tuple(special.values())
        letters = _byte_letters()
        self.ends = [i in special or t.endswith(WORD_END) for i, t in enumerate(self.tokens)]
        self.surface = [
            special[i].encode() if i in special else bytes(letters[c] for c in t.removesuffix(WORD_END) if c in letters)
            for i, t in enumerate(self.tokens)]
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {}
        self.run_ends: dict[str, bool] = {"": False}

    @staticmethod
    def _load(spec: dict) -> Tokenizer:
        tokenizer = Tokenizer.from_str(json.dumps(spec))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian 32-bit numbers.

        White space ends a word for certain, so words are encoded apart from each other.
        """
        for cache in (self.words, self.stems):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        found = []
        for text in texts:
            words = text.split()
            new = {w for w in words if w not in self.words}
            if new:
                self._learn(new)
            found.append(b"".join(map(self.words.__getitem__, words)))
        return found

    def ends_run(self, sign: str) -> bool:
        """Whether closing signs after ``sign`` are apart from it: a letter or digit, also once it is normalised.

        Some letters become a letter and a mark, which forms one run with the signs after it.
        """
        if sign not in self.run_ends:
            self.run_ends[sign] = is_letter_or_digit(self.whole, sign)
        return self.run_ends[sign]

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words. Case and closing signs are split off, so that fewer stems are left."""
        parts = {}
        for word in words:
            if b"<|" in word:  # perhaps a special token, which counts as it is written
                parts[word] = word, b""
            else:
                lower = word.lower()
                stem = lower.rstrip(CLOSING)
                if not self.ends_run(stem.decode("utf-8", "replace")[-1:]):
                    stem = lower  # other signs before the closing ones form one run with them
                parts[word] = stem, lower[len(stem):]
        new = {x for pair in parts.values() for x in pair if x not in self.stems}
        for tokenizer, some in ((self.plain, [x for x in new if x.isascii() and b"<|" not in x]),
                                (self.whole, [x for x in new if not x.isascii() or b"<|" in x])):
            encoded = tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in some], add_special_tokens=False)
            self.stems.update((x, np.array(e.ids, "<u4").tobytes()) for x, e in zip(some, encoded))
        self.words.update((word, self.stems[stem] + self.stems[rest]) for word, (stem, rest) in parts.items())

    def _text(self, ids: list[int], open_end: bool) -> str | None:
        """Normalised text of a run of tokens, words apart; None if it cuts a character."""
        parts = [self.surface[i] + (b" " if self.ends[i] else b"") for i in ids]
        if open_end and parts:
            parts[-1] = self.surface[ids[-1]]
        try:
            return b"".join(parts).decode()
        except UnicodeDecodeError:
            return None

    def join(self, left: list[int], right: list[int], first_window: int = 4) -> list[int]:
        """The encoding of two neighbouring parts of a text that was cut without white space."""
        n = first_window
        while left and right:
            a, b = max(0, len(left) - n), min(len(right), n)
            head, tail = self._text(left[a:], open_end=True), self._text(right[:b], open_end=False)
            if head is not None and tail is not None:
                found = self.plain.encode(head + tail, add_special_tokens=False).ids
                starts = a == 0 or self.ends[left[a - 1]] or (
                    # Within a word, the outer token must stay as it is. An apostrophe could open
                    # a word of its own at the window's edge, so such a token does not count.
                    a < len(left) - 1 and found[:1] == left[a: a + 1] and not self.surface[left[a]].startswith(b"'"))
                if b == len(right) or self.ends[right[b - 1]]:
                    ends, rest = True, right[b:]
                else:
                    # The window's last token ends a word only because the window ends there.
                    ends = (b > 1 and len(found) > 1 and found[-2] == right[b - 2]
                            and len(self.surface[found[-1]]) == len(self.surface[right[b - 1]]))
                    found, rest = found[:-1], right[b - 1:]
                if starts and ends:
                    return left[:a] + found + rest
            if a == 0 and b == len(right):
                raise ValueError("the parts are not encodings of text")
            n *= 2
        return left or right


def is_letter_or_digit(tokenizer: Tokenizer, sign: str) -> bool:
    """Whether the tokenizer's normal form of ``sign`` is a letter or digit to its split pattern."""
    normal = tokenizer.normalizer.normalize_str(sign)
    return normal.isalnum() and len(tokenizer.pre_tokenizer.pre_tokenize_str(normal + ",")) == 2


@lru_cache(maxsize=2)
def token_names(path: str) -> list[str]:
    """The tokens of a vocabulary file by id."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [names.get(i, "") for i in range(max(names) + 1)]


def _spell(ids: bytes, vocabulary: str) -> str:
    """The tokens of a sequence of ids, as the tokenizer decodes it."""
    return " ".join(map(token_names(vocabulary).__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder for a vocabulary file, one for each worker process."""
    return WordEncoder(path)


def cut(text: str, at: int, special: tuple[str, ...] = ()) -> int:
    """The first position from ``at`` on where ``text`` can be cut.

    A cut never parts a letter from marks that normalisation may merge into it, nor the
    characters of a special token. It also keeps clear of apostrophes: the split pattern
    takes endings like 's and 're as words, which no part could tell from its own side.
    """
    moved = True
    while moved and at < len(text):
        moved = False
        while at < len(text) and "'" in text[max(0, at - 2): at + 1]:
            at, moved = at + 1, True
        while at < len(text) and (unicodedata.category(text[at])[0] == "M" or 0x1160 <= ord(text[at]) <= 0x11FF):
            at, moved = at + 1, True
        for token in special:
            found = text.find(token, max(0, at - len(token) + 1), at + len(token) - 1)
            if 0 <= found < at:
                at, moved = found + len(token), True
    return at


def parts(text: str, longest: int, special: tuple[str, ...] = ()) -> list[str]:
    """``text`` in halves, or halves of halves, of about ``longest`` characters at most."""
    if len(text) <= longest:
        return [text]
    middle = cut(text, len(text) // 2, special)
    if middle >= len(text):
        return [text]
    return parts(text[:middle], longest, special) + parts(text[middle:], longest, special)


def join_all(found: list[list[int]], open_cuts: list[bool], words: WordEncoder) -> list[int]:
    """Join neighbouring parts pair by pair; ``open_cuts[i]`` tells if no white space is before part ``i``."""
    while len(found) > 1:
        joined, cuts = [], []
        for i in range(0, len(found), 2):
            pair = found[i: i + 2]
            whole = pair[0] if len(pair) == 1 else (words.join(*pair) if open_cuts[i + 1] else pair[0] + pair[1])
            joined.append(whole)
            cuts.append(open_cuts[i])
        found, open_cuts = joined, cuts
    return found[0] if found else []


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 longest: int = 32_768, decoded: bool = False) -> DataFrame:
    """``(id_col, token_ids)`` for every row: the ids as little-endian unsigned 32-bit numbers.

    With ``decoded``, a column of that name has the text of the ids, as from :func:`decode_ids`,
    without sending the ids through another process.

    ``vocabulary`` is the path of the tokenizer file, which every worker must be able to
    open. Texts of more than ``longest`` characters are encoded in parts.

    Null and empty texts have no tokens. Repeated rows come back as often as they came.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    result = f"id {kind}, token_ids binary" + ", decoded string" * decoded

    def columns(ids: pa.Array, found: list[bytes]) -> dict[str, pa.Array]:
        texts = {"decoded": pa.array([_spell(x, vocabulary) for x in found], pa.string())} if decoded else {}
        return {"id": ids, "token_ids": pa.array(found, pa.binary())} | texts

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = encoder(vocabulary).encode(batch.column("text").cast(pa.binary()).to_pylist())
        return pa.RecordBatch.from_pydict(columns(batch.column("id"), found))

    short = map_texts(narrow.where(F.length("text") <= longest), "text", result, whole, SLICE_BYTES)

    def halves(batch: pa.RecordBatch) -> pa.RecordBatch:
        special, rows = encoder(vocabulary).special, []
        for row in batch.to_pylist():
            previous = " "
            for n, part in enumerate(parts(row["text"], longest, special)):
                rows.append(row | {"text": part, "part": n, "open": not (previous in SPACES or part[0] in SPACES)})
                previous = part[-1]
        return pa.RecordBatch.from_pylist(rows, pa.schema([
            batch.schema.field("id"), ("row1", pa.int64()), ("row2", pa.int64()), ("copy", pa.int64()),
            ("part", pa.int32()), ("open", pa.bool_()), ("text", pa.string())]))

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = encoder(vocabulary).encode(batch.column("text").cast(pa.binary()).to_pylist())
        return batch.set_column(batch.schema.get_field_index("text"), "token_ids", pa.array(found, pa.binary()))

    def joined(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        found = [np.frombuffer(x, "<u4").tolist() for x in table["token_ids"].to_pylist()]
        ids = np.array(join_all(found, table["open"].to_pylist(), encoder(vocabulary)), "<u4").tobytes()
        return pa.table(columns(table["id"].slice(0, 1), [ids]))

    key = f"id {kind}, row1 long, row2 long, copy long, part int, open boolean"
    long = narrow.where(F.length("text") > longest).select("id", "text", *row_key("id", "text")).select(
        "id", F.col("_row1").alias("row1"), F.col("_row2").alias("row2"), F.monotonically_increasing_id().alias("copy"), "text")
    pieces = map_texts(long, "text", f"{key}, text string", halves, SLICE_BYTES).repartition("row1", "part")
    tokens = map_texts(pieces, "text", f"{key}, token_ids binary", encoded, SLICE_BYTES)
    rest = tokens.groupBy("row1", "row2", "copy").applyInArrow(joined, result)
    return short.union(rest).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids in ``out_col`` (null ids: empty text).

    The vocabulary drops white space and case, so this is the text as its tokens spell it.
    """
    schema = encoded.select(*[c for c in encoded.columns if c != out_col]).schema.add(out_col, "string")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [_spell(x or b"", vocabulary) for x in batch.column(ids_col).to_pylist()]
        kept = [c for c in batch.schema.names if c != out_col]
        return pa.record_batch([*[batch.column(c) for c in kept], pa.array(texts, pa.string())], [*kept, out_col])

    return map_texts(encoded, ids_col, schema, run, SLICE_BYTES)
