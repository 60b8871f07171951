"""Exact search for the largest inner products, by norm buckets.

Vectors are grouped by length. In each bucket a query needs a certain cosine to reach
what it has found so far: its threshold divided by the two lengths. Where no cosine is
large enough, the bucket is passed over. Where a high cosine is needed, a single
coordinate already rules most vectors out; where a low one will do, only their lengths
can. All vectors that are left are verified by their whole product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrostream.llm.tables import materialise

#: Products stay exact in floating point up to this size.
EXACT = 2.0 ** 53
#: From this cosine on, one coordinate is worth a look.
FOCUSED = 0.5


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products of whole-number vectors, exactly, as Python or 64-bit integers."""
    largest = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(vectors, axis=1).max(initial=0)
    if largest < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    if largest >= 2.0 ** 63:
        raise OverflowError("an inner product does not fit 64 bits")
    whole = [[int(x) for x in v] for v in vectors]
    return np.array([[sum(int(a) * b for a, b in zip(q, v)) for v in whole] for q in queries], np.int64)


def search_bucket(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  floors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query, vector, product)``: all that can be among the ``k`` best of a query in this bucket.

    ``floors`` holds for each query a product that its ``k``-th best reaches at least.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    longest, found = lengths.max(initial=0.0), []
    for at in range(len(query_ids)):
        query, floor = queries[at], floors[at]
        size = np.linalg.norm(query)
        chosen = slice(None)
        if np.isfinite(floor) and floor > 0:
            if size * longest * (1 + 1e-9) < floor:
                continue
            # By length: those too short to reach the floor at any angle stand at the end.
            last = np.searchsorted(-lengths * size * (1 + 1e-9), -floor, side="right")
            chosen = np.arange(last)
            if floor / (size * longest) >= FOCUSED:
                # By coordinate: with x the vector's share along the query's largest coordinate, the
                # cosine is at most x*q + sqrt((1-x*x) * (1-q*q)).
                c = int(np.argmax(np.abs(query)))
                q, x = query[c] / size, vectors[:last, c] / np.maximum(lengths[:last], 1e-300)
                bound = x * q + np.sqrt(np.maximum(0, 1 - x * x) * max(0.0, 1 - q * q))
                chosen = chosen[(bound + 1e-9) * size * lengths[:last] >= floor]
        scores = _products(query[None, :], vectors[chosen])[0]
        names = ids[chosen]
        other = (names != query_ids[at]) & (scores >= floor)
        scores, names = scores[other], names[other]
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            close = scores >= least
            scores, names = scores[close], names[close]
        best = np.lexsort((names, -scores))[:k]
        found += [(int(query_ids[at]), int(names[i]), int(scores[i])) for i in best]
    return found


def top_products(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "vector",
                 k: int = 5, bucket_rows: int = 20_000, block_rows: int = 2_000) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` largest inner products of every query.

    Both tables hold ids (whole numbers) and vectors of whole numbers; a vector is never its
    own result. Ties go to the smaller id. Null vectors and those with null or non-finite
    components take no part, and vectors only meet those of their own dimension. Fewer than
    ``k`` candidates give fewer rows. Repeated rows are searched and found once.

    Queries go in blocks of about ``block_rows``, vectors in buckets of about ``bucket_rows``
    by length; no task holds more than one of each. A first look at the bucket with the
    longest vectors gives every query a floor for the search in all others.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.transform(vector_col, lambda x: x.cast("double"))
        bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(~bad & (F.size("vector") > 0)).dropDuplicates(["id"])

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    measured = materialise(usable(vectors).select("id", "vector", F.size("vector").alias("dim"), length.alias("length")), "vectors")
    asked = materialise(usable(queries).select("id", "vector", F.size("vector").alias("dim")), "queries")
    n, m = measured.count(), asked.count()
    cuts = measured.approxQuantile("length", [i / b for i in range(1, b)], 0.01) if (b := n // bucket_rows + 1) > 1 else []
    cuts = sorted(set(cuts))
    # Equal lengths share a range, so each range is split further by id to keep buckets small.
    bucket = F.lit(len(cuts))
    for i, c in reversed(list(enumerate(cuts))):
        bucket = F.when(F.col("length") < c, i).otherwise(bucket)
    sized = measured.withColumn("range", bucket)
    counts = {r["range"]: r["count"] for r in sized.groupBy("range").count().collect()}
    split = F.element_at(F.create_map(*[F.lit(x) for r, c in (counts or {0: 0}).items() for x in (r, c // (2 * bucket_rows) + 1)]), F.col("range"))
    sized = sized.withColumn("part", F.pmod(F.xxhash64("id"), split).cast("int"))
    blocks = m // block_rows + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    places = [(r, p) for r, c in (counts or {0: 0}).items() for p in range(c // (2 * bucket_rows) + 1)]
    top = max(counts, default=0)
    schema = "query long, id long, score long"

    def search(left: DataFrame, right: DataFrame) -> DataFrame:
        def run(key: tuple, candidates: pa.Table, wanted: pa.Table) -> pa.Table:
            found = []
            if candidates.num_rows and wanted.num_rows:
                found = search_bucket(candidates["id"].to_numpy(), _matrix(candidates["vector"], candidates.num_rows), wanted["id"].to_numpy(),
                                      _matrix(wanted["vector"], wanted.num_rows), wanted["floor"].to_numpy().astype(np.float64), k)
            return pa.table(dict(zip(["query", "id", "score"], map(pa.array, zip(*found)))) if found else {
                c: pa.array([], pa.int64()) for c in ("query", "id", "score")})

        keys = ["dim", "range", "part", "block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)

    def spread(buckets: list[tuple[int, int]], asked: DataFrame) -> tuple[DataFrame, DataFrame]:
        """A copy of each vector for every block of queries, and of each query for every bucket."""
        where = F.array(*[F.struct(F.lit(r).alias("range"), F.lit(p).alias("part")) for r, p in buckets])
        right = asked.withColumn("at", F.explode(where)).select("id", "vector", "floor", "dim", "at.range", "at.part", "block")
        left = sized.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("id", "vector", "dim", "range", "part", "block")
        return left, right

    # The longest vectors first. Queries that find k of them know what any better result must reach.
    left, right = spread([(top, 0)], asked.withColumn("floor", F.lit(float("-inf"))))
    first = search(left.where((F.col("range") == top) & (F.col("part") == 0)), right)
    floors = first.groupBy(F.col("query").alias("asker")).agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= k)
    known = asked.join(floors, asked.id == floors.asker, "left").select(
        "id", "vector", "dim", "block", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))).alias("floor"))
    found = search(*spread(places, known))
    best = found.groupBy("query").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))), 1, k).alias("best"))
    return best.select("query", F.posexplode("best").alias("n", "b")).select(
        F.col("query").alias("query_id"), (F.col("n") + 1).alias("rank"), F.col("b.id").alias(id_col), (-F.col("b.s")).alias("score"))
