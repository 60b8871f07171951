"""Token counts, phrases and whitened vectors against plain versions, on rows made up for the tests."""

import os
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from agrostream.llm import bpe, phrases, token_counts, whitening


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library(spark, vocabulary):
    whole = Tokenizer.from_file(vocabulary)
    rng = random.Random(4)
    texts = ["".join(rng.choices(letters, k=k)) for k in (1, 5, 40, 400) for letters in (
        "abcdefgh'.!?12", ["the", "ing", "'", "s", "re", " ", "!!"], "aeéüß漢か́가 　İ-😀\x1c\x85", ["<|endoftext|>", "x", " ", "'s"]) for _ in range(40)]
    texts += ["x" * 100_000, "word " * 3000, "word " * 2048]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(-1, None, 0), (-2, "", 0), (0, texts[0], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = token_counts.count_tokens(table, vocabulary, limit=2048).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id] if r.doc_id >= 0 else ""
        n = len(whole.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 2048), text[:80]
    assert token_counts.count_tokens(table.limit(0), vocabulary).count() == 0


def test_signs_that_normalising_changes_before_closing_signs(vocabulary):
    whole = Tokenizer.from_file(vocabulary)
    counter = token_counts.TokenCounter(vocabulary, token_counts.whole_tokens(vocabulary))
    signs = [chr(i) for i in range(0x21, 0x30000) if not 0xD800 <= i < 0xE000]
    signs = [s for i, s in enumerate(signs) if i % 50 == 0 or unicodedata.normalize("NFC", s).lower() != s]
    for closing in token_counts.CLOSING:
        words = [f"a{s}{closing}" for s in signs]
        want = [e.ids for e in whole.encode_batch(words, add_special_tokens=False)]
        assert counter.texts([w.encode() for w in words]).tolist() == list(map(len, want))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe.encoder(vocabulary).encode([w.encode() for w in words])] == want


def plain_collocations(rows, longest, least, covered, top):
    found, totals = Counter(), Counter()
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    best = {}
    for (lang, *words), a in found.items():
        if len(words) < 2 or a < least:
            continue
        longer = [n for (other, *w), n in found.items() if n >= least and other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * n >= covered * a for n in longer):
            continue
        cuts = [(found[lang, *words[:k]], found[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, some in best.items() for i, (score, a, phrase, left, right) in enumerate(sorted(some)[:top])}


@pytest.mark.parametrize("covered, top", [(100, 2000), (60, 5)])
def test_phrases_equal_a_plain_count(spark, covered, top):
    rng = random.Random(8)
    words = ["Der", "the", "wörter", "A", "b", "c", "word", "x", "y\x1cz", "<>"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", "!?", " ; "]
    texts = ["".join(rng.choice(words[:rng.randrange(2, 11)]) + rng.choice(ends) for _ in range(rng.randrange(40))) for _ in range(150)]
    rows = [(rng.choice(["en", "de", None, "und", ""]), t) for t in texts] + [("en", None), ("fr", "one"), ("de", ""), ("en", "new york city " * 500)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, words string, n long").repartition(3)
    got = {tuple(r) for r in phrases.collocations(table, longest=4, least=3, covered=covered, top=top).collect()}
    assert got == plain_collocations(rows, 4, 3, covered, top)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_score_is_exact_beyond_64_bits(spark):
    counts = [(10**13 + 7, 3 * 10**16 + 1, 10**13 + 9, 10**14 + 3), (100, 10**17 - 1, 100, 101)]
    table = spark.createDataFrame(counts, "a long, n long, l long, r long")
    got = [r[0] for r in table.select(phrases.score(*[table[c] for c in "anlr"])).collect()]
    assert got == [1000 * a * n // (l * r) for a, n, l, r in counts]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6)) * 100).astype(int)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(9000 + i, x[0].tolist(), "y") for i in range(500)]
    rows += [(-1, None, "z"), (-2, [1, None, 3, 4, 5, 6], "z")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, index string").repartition(5)
    got = {}
    for r in whitening.whiten(table).collect():
        got[r.vec_id, r.component] = r
    assert {i for i, _ in got} == {i for i, _, _ in rows if i >= 0} and len(got) == 4 * 3500
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    e, v = np.linalg.eigh(np.cov(fit.T, bias=True))
    for k in range(1, 5):
        want = (x - sums / n) @ v[:, -k] / np.sqrt(e[-k])
        found = np.array([got[i, k].whitened for i in range(3000)])
        assert np.allclose(found, want, atol=1e-9) or np.allclose(found, -want, atol=1e-9)
        assert abs(got[0, k].explained - e[-k] / e.sum()) < 1e-12 and got[0, k].identity_error < 1e-9 and got[0, k].n == n
        assert got[9001, k].whitened == got[0, k].whitened
    assert all(got[i, 1].deviation == int(((n * x[i] - sums) ** 2).sum()) for i in range(3000))


@pytest.mark.parametrize("rows, components", [([], 0), ([[1, 2]], 0), ([[1, 2]] * 3, 0), ([[1, 2], [3, 4]], 1), ([[], None], 0), ([[5], [7], [7]], 1)])
def test_whitening_of_few_directions(spark, rows, components):
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, vector array<long>")
    assert whitening.whiten(table).count() == components * len(rows)
