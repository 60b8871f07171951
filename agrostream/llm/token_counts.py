"""Counting the tokens of whole texts without encoding most of them.

Many words are a token of the vocabulary as they stand. Which ones is settled once,
before any text is read: a vocabulary entry counts as a whole token if the tokenizer
turns its text, standing alone, into one token. Such a word adds one to the count without any
merging. Only the other ones, mostly rare words and names, go through the merge rules,
and each distinct one does so once for a batch of texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agrostream.llm.bpe import encoder, is_letter_or_digit
from agrostream.llm.tables import map_texts, text_bytes
from agrostream.llm.words import split_words

#: Words whose counts a worker remembers, and the longest of them in bytes.
KNOWN_WORDS = 400_000
LONGEST_KNOWN = 64
#: The vocabulary's split pattern for lower-case words of visible ASCII signs.
ASCII_PARTS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+")
VISIBLE = re.compile(rb"[!-~]+")
#: Signs at the end of a word, which are tokens of their own behind a letter.
CLOSING = ".,!?;:"


def whole_tokens(vocabulary: str) -> frozenset[bytes]:
    """The texts of vocabulary entries that are one token when they stand alone."""
    entries = encoder(vocabulary)
    words = sorted({w.decode() for w, ends in zip(entries.surface, entries.ends) if ends and _is_text(w)})
    found = load(vocabulary).encode_batch(words, add_special_tokens=False)
    return frozenset(w.encode() for w, tokens in zip(words, found) if len(tokens) == 1)


def _is_text(data: bytes) -> bool:
    """Whether bytes are whole characters, which single tokens need not be."""
    return data.decode("utf-8", "ignore").encode() == data


class TokenCounter:
    """Counts tokens with a vocabulary file whose words end in ``</w>``; ``whole`` as from :func:`whole_tokens`."""

    def __init__(self, path: str, whole: frozenset[bytes]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = load(path)
        self.whole = whole
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, int] = {}
        self.letters: dict[str, bool] = {}

    def _parts(self, word: bytes) -> list[bytes]:
        """Parts of a word that are encoded apart from each other."""
        if any(s in word for s in self.special):  # such a token counts as it is written
            return [word]
        if VISIBLE.fullmatch(word):
            return ASCII_PARTS.findall(word.lower())
        text = word.decode()
        stem = text.rstrip(CLOSING)
        if not stem or len(stem) == len(text):
            return [word]
        last = stem[-1]
        if last not in self.letters:
            self.letters[last] = is_letter_or_digit(self.tokenizer, last)
        return [stem.encode(), text[len(stem):].encode()] if self.letters[last] else [word]

    def count(self, words: list[bytes]) -> list[int]:
        """Number of tokens of each run of characters without white space."""
        known, whole = self.known, self.whole
        parts = {w: self._parts(w) for w in words if w not in whole and w not in known}
        rest = list({p for some in parts.values() for p in some if p not in whole and p not in known})
        merged = self.tokenizer.encode_batch_fast([p.decode() for p in rest], add_special_tokens=False)
        new = dict(zip(rest, map(len, merged)))
        for word, some in parts.items():
            new[word] = sum(1 if p in whole else new[p] if p in new else known[p] for p in some)
        found = [1 if w in whole else new[w] if w in new else known[w] for w in words]
        if len(known) > KNOWN_WORDS:
            known.clear()
        known.update((w, n) for w, n in new.items() if len(w) <= LONGEST_KNOWN)
        return found

    def texts(self, texts: list[bytes]) -> np.ndarray:
        """Number of tokens of each UTF-8 text. White space parts tokens for certain, so words are counted apart."""
        words = split_words(texts)
        used = np.unique(words.codes)
        counts = np.zeros(len(words.values), np.int64)
        counts[used] = self.count(words.values.take(pa.array(used)).to_pylist())
        return np.bincount(words.texts, counts[words.codes], len(texts)).astype(np.int64)


def load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@lru_cache(maxsize=2)
def _counter(path: str, whole: frozenset[bytes]) -> TokenCounter:
    return TokenCounter(path, whole)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """``(id_col, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``vocabulary`` is the path of the tokenizer file, which every worker must be able to
    open. ``over_limit`` tells if a text has more than ``limit`` tokens.

    Null and empty texts have no bytes and no tokens. Repeated rows come back as often as
    they came; other columns are not looked at.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(vocabulary))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch.column("text"))
        sizes = pa.array(map(len, texts), pa.int64())
        return pa.record_batch([batch.column("id"), sizes, pa.array(_counter(vocabulary, whole.value).texts(texts))],
                               ["id", "n_bytes", "n_tokens"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = map_texts(narrow, "text", f"id {kind}, n_bytes long, n_tokens long", run)
    return found.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
