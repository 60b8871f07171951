"""Splitting many texts into words at once.

The words of a batch become numbers that point into a list of its distinct words, so
that later steps look at each distinct word once and work on whole arrays of numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """All words of some texts, in order."""

    codes: np.ndarray  # place of each word in ``values``
    texts: np.ndarray  # which text each word is from
    ends: np.ndarray   # whether a line end or the end of the text follows the word
    values: pa.Array   # distinct words, as bytes; white space may be among them


def split_words(texts: list[bytes]) -> Words:
    """The runs of bytes other than ASCII white space in each text."""
    whole = b"\n%b\n" % b"\n".join(texts)
    data = np.frombuffer(whole, np.uint8)
    inside = (data != 32) & (data - np.uint8(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if not len(edges):
        return Words(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool), pa.array([], pa.large_binary()))
    # Words and the gaps between them take turns, so the text itself serves as the array's data.
    runs = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(whole)])
    found = runs.dictionary_encode()
    codes = found.indices.to_numpy().astype(np.int64)
    has_line_end = pc.match_substring(found.dictionary, b"\n").to_numpy(zero_copy_only=False)
    first_bytes = np.cumsum([1, *[len(t) + 1 for t in texts[:-1]]])
    return Words(codes[::2], np.searchsorted(first_bytes, edges[::2], "right") - 1,
                 np.append(has_line_end[codes[1::2]], True), found.dictionary)
