"""Toxic passages by maximum-scoring segments over word log-odds.

Fitting compares how often word stems occur in toxic and in clean training texts:
log-odds with an informative Dirichlet prior, divided by their standard error. Scoring
gives every word the log-odds of its most telling stem and every other word a small
penalty; one linear scan finds all maximal segments. Extreme-value statistics turn the
segments of a text into the number of such finds to expect by chance, and that number
into a score between 0 and 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrostream.llm.tables import filter_texts, map_texts, materialise, text_bytes

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are counted besides whole words.
STEMS = range(3, 11)
#: Score of a word that says nothing.
BACKGROUND = -0.5
#: Words whose scores a worker keeps at most.
CACHED_WORDS = 300_000


def units(word: str) -> list[str]:
    """A lower-case word as a whole (marked by a final ``$``) and its beginnings."""
    return [word + "$", *[word[:n] for n in STEMS if n < len(word)]]


@dataclass(frozen=True)
class Model:
    """Log-odds of telling units, and the statistics of chance segments."""

    odds: dict[str, float]
    decay: float = 1.0
    scale: float = 0.1
    accepted: float = 0.01

    def word(self, chunk: bytes) -> float:
        """The strongest log-odds among the letter runs of ``chunk``; 0 if it says nothing."""
        found = [self.odds[u] for w in LETTERS.findall(chunk.decode("utf-8", "replace").lower()) for u in units(w) if u in self.odds]
        return max(found, default=0.0)


class _Scores(dict):
    """Scores of the words seen so far."""

    def __init__(self, model: Model):
        self.model = model

    def __missing__(self, chunk: bytes) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[chunk] = self.model.word(chunk)
        return value


def maximal_segments(positions: list[int], scores: list[float], gap: float = BACKGROUND) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first word, last word, score)`` of a text.

    ``positions`` and ``scores`` hold the words with a positive score; each word between
    them costs ``gap``. Linear in their number, as every candidate is merged at most once.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, link to the left
    total, last = 0.0, -1
    for at, score in zip(positions, scores):
        total += gap * (at - last - 1)
        first, before, after = at, total, total + score
        total, last, k = after, at, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                break
            # The new segment and all since found[k] make one better segment.
            first, before = found[k][0], found[k][2]
            del found[k:]
            k = len(found) - 1
        found.append((first, at, before, after, k))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def expected_by_chance(scores: list[float], n_words: int, model: Model) -> tuple[float, int]:
    """How many clean texts in one are expected to hold such segments, and how many of them are significant.

    ``scores`` are those of all segments, the strongest first. For every ``r``, the ``r``
    strongest are taken together: with scores normalised to ``decay * score - ln(scale * n_words)``,
    their sum ``t`` is reached by chance with probability near ``exp(-t) * t**(r-1) / (r! * (r-1)!)``.
    The least of these counts. Significant are the segments that give it, if it is accepted, and
    those that would be accepted alone.
    """
    best, together, alone, total = 0.0, 0, 0, 0.0
    size, accepted = math.log(max(model.scale * n_words, 1e-9)), math.log(model.accepted)
    for r, score in enumerate(scores, 1):
        value = model.decay * score - size
        alone += -value <= accepted
        total += value
        if total > 0:
            chance = -total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r)
            if chance < best:
                best, together = chance, r
    return math.exp(max(best, -700.0)), max(alone, together if best <= accepted else 0)


def assess(text: bytes, word_scores: dict, model: Model) -> tuple[float, list[tuple[int, int, float]]]:
    """Score of a text, and ``(first word, last word, score)`` of every significant passage in text order."""
    words = text.split()
    values = np.fromiter(map(word_scores.__getitem__, words), np.float64, len(words))
    at = np.nonzero(values)[0]
    if not len(at):
        return 0.0, []
    segments = sorted(maximal_segments(at.tolist(), values[at].tolist()), key=lambda s: (-s[2], s[0]))
    chance, significant = expected_by_chance([s for *_, s in segments], len(words), model)
    return 1.0 / (1.0 + chance / model.accepted), sorted(segments[:significant])


def _counts(sample: DataFrame) -> DataFrame:
    """``(unit, toxic, clean)``: the training texts of each label that hold a unit."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen = Counter(), Counter()
        for text, label in zip(text_bytes(batch.column("text")), batch.column("label").to_pylist()):
            words = set(LETTERS.findall(text.decode("utf-8", "replace").lower()))
            seen[label].update({u for w in words for u in units(w)})
        names = list(seen[0] | seen[1])
        return pa.record_batch([pa.array(names, pa.string()), pa.array([seen[1][u] for u in names], pa.int64()),
                                pa.array([seen[0][u] for u in names], pa.int64())], ["unit", "toxic", "clean"])

    return map_texts(sample, "text", "unit string, toxic long, clean long", run).groupBy("unit").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _family(text: bytes, words: int = 5) -> int:
    """A number that near copies of a text mostly share: the least hash of its word shingles."""
    found = text.lower().split()
    return min(xxhash.xxh64_intdigest(b" ".join(found[i:i + words])) for i in range(max(1, len(found) - words + 1))) >> 1


def _sample(texts: DataFrame, text_col: str, label_col: str, max_rows: int) -> DataFrame:
    """A bounded training sample with one text of each family of copies, and a part to calibrate on."""
    rows = (
        texts.where(F.col(label_col).isin(0, 1))
        .select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("text"), "label").limit(max_rows)
        .repartition(64)  # what a limit returns is a single partition
    )

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        families = pa.array([_family(t) for t in text_bytes(batch.column("text"))], pa.int64())
        return pa.record_batch([*batch.columns, families], ["text", "label", "family"])

    first = F.min_by(F.struct("text", "label"), F.struct(F.xxhash64("text"), "label")).alias("row")
    kept = map_texts(rows, "text", "text string, label int, family long", run).groupBy("family").agg(first)
    return materialise(kept.select("row.*", (F.pmod("family", F.lit(4)) == 0).alias("calibrates")), "training")


def fit(texts: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000,
        least_odds: float = 2.5, least_texts: int = 3, prior: float = 10.0) -> Model:
    """Learn from labelled texts; 1 marks toxic ones. Rows with another label or none are left out.

    Training takes at most ``max_rows`` rows, chosen by a hash of their text. The model holds
    every unit of them that ``least_texts`` toxic texts share and whose log-odds exceed
    ``least_odds`` by a standard error, so the sample bounds what reaches the driver. A
    quarter of the sample only calibrates the scores. Without toxic or without clean texts
    the model is empty and scores 0.
    """
    sample = _sample(texts, text_col, label_col, max_rows)
    training = sample.where("not calibrates")
    by_label = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    toxic_n, clean_n = by_label.get(1, 0), by_label.get(0, 0)
    if not toxic_n or not clean_n:
        return Model({})

    # Dirichlet prior: each unit's share of all training texts, as `prior` further texts in either class.
    share = F.lit(prior) * (F.col("toxic") + F.col("clean")) / (toxic_n + clean_n)
    a, b = F.col("toxic") + share, F.col("clean") + share
    odds = F.log(a / (toxic_n + prior - a)) - F.log(b / (clean_n + prior - b))
    telling = (
        _counts(training).where(F.col("toxic") >= least_texts)
        .withColumn("odds", odds).withColumn("certain", F.col("odds") - F.sqrt(1 / a + 1 / b))
        .where(F.col("certain") >= least_odds)
    )
    return _calibrate(sample.where("calibrates"), Model({r["unit"]: r["odds"] for r in telling.collect()}))


def _calibrate(sample: DataFrame, model: Model) -> Model:
    """Fit the statistics of chance segments to clean texts, and the accepted chance to both labels."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, bins, words = _Scores(model), Counter(), 0
        for text, label in zip(text_bytes(batch.column("text")), batch.column("label").to_pylist()):
            if label == 0:
                values = [scores[w] for w in text.split()]
                words += len(values)
                bins.update(round(v, 1) for v in values if v)
        bins[0.0] = words - sum(bins.values())
        return pa.record_batch([pa.array(list(bins), pa.float64()), pa.array(list(bins.values()), pa.int64())], ["score", "words"])

    bins = {r["score"]: r["n"] for r in map_texts(sample, "text", "score double, words long", run)
            .groupBy("score").agg(F.sum("words").alias("n")).collect()}
    # One strong word more than was seen, so that a clean sample without any gives a finite decay.
    positive = Counter({s: n for s, n in bins.items() if s > 0}) + Counter({max(model.odds.values(), default=1.0): 1})
    total = sum(bins.values()) + 1
    rest = total - sum(positive.values())

    def excess(decay: float) -> float:
        return (sum(n * math.exp(decay * s) for s, n in positive.items()) + rest * math.exp(decay * BACKGROUND)) / total - 1

    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    model = replace(model, decay=low)

    # The score is 0.5 at the accepted chance, so -log(1 / score - 1) orders texts by their evidence.
    scored = score_texts(sample.select("label", "text"), model, "label").select("label", "score").collect()
    logit = sorted((math.log(max(r["score"], 1e-300) / max(1 - r["score"], 1e-300)), r["label"]) for r in scored)
    wrong = best = sum(label == 0 for _, label in logit)
    cut = logit[0][0] - 1 if logit else 0.0
    for (value, label), (after, _) in zip(logit, logit[1:]):
        wrong += 1 if label else -1
        if wrong <= best and after > value:
            best, cut = wrong, max((value + after) / 2, after - 5)
    return replace(model, accepted=model.accepted * math.exp(-min(max(cut, -5.0), 50.0)))


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score, passages)`` for every row.

    ``score`` is 0 to 1 and at least 0.5 for toxic texts. ``passages`` holds every significant
    passage in text order: its first and last word, counted from 0 between white space, and its
    summed log-odds. Texts without a telling word, null and empty ones too, score 0 and have none.
    Repeated rows each get their own result; of equally strong passages the first counts first.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("log_odds", pa.float64())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _Scores(model)
        found = [assess(t, words, model) for t in text_bytes(batch.column("text"))]
        passages = [[dict(zip(("first_word", "last_word", "log_odds"), p)) for p in spans] for _, spans in found]
        return pa.record_batch([batch.column("id"), pa.array([score for score, _ in found], pa.float64()),
                                pa.array(passages, pa.list_(passage))], ["id", "score", "passages"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, score double, passages array<struct<first_word: long, last_word: long, log_odds: double>>"
    return map_texts(narrow, "text", schema, run).withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, unchanged; null and empty texts stay."""

    def keep(texts: list[bytes]) -> list[bool]:
        words = _Scores(model)
        return [assess(t, words, model)[0] < 0.5 for t in texts]

    return filter_texts(docs, text_col, keep)
