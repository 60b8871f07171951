"""The corpus operators over whole tables.

Every function takes a session and the folder that holds the tables, and returns one
row for each document, page or finding. Long results (texts, token ids, span lists) are
given as digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrostream.config import fresh_dir
from agrostream.llm import (
    bpe, decontaminate, line_dedup, main_text, phrases, repeated_passages, sanitise, simhash, token_counts, top_products, toxicity, warc,
    whitening)
from agrostream.llm.tables import materialise
from agrostream.sources.tables import read_table

#: Labelled documents that a model is trained on at most; their ids are few enough to be broadcast.
TRAINING_ROWS = 20_000


def vocabulary() -> str:
    """Path of the tokenizer file below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training, to measure accuracy on it."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A toxicity model from labelled documents that are not held out, :data:`TRAINING_ROWS` at most."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_ROWS)
    return toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), max_rows=TRAINING_ROWS)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How toxic each document is, with every significant toxic passage."""
    docs = read_table(spark, base, "documents")
    model = toxicity_model(docs, read_table(spark, base, "labels"))
    found = toxicity.score_texts(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                        "passages")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens of each document, and digests of its token ids and of their text."""
    return digest_tokens(bpe.encode_texts(read_table(spark, base, "documents"), vocabulary(), decoded=True))


def digest_tokens(encoded: DataFrame, *more: str) -> DataFrame:
    """Digests of encoded and decoded documents, with the columns named in ``more``."""
    return encoded.select("doc_id", *more, (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the number of edits."""
    return decontaminate.find_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses because others have them too, and what is left."""
    left = line_dedup.drop_shared_lines(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.extract_main_text(read_table(spark, base, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """How many words each document loses because an earlier one has the same passage."""
    left = repeated_passages.drop_repeats(read_table(spark, base, "documents"), length=13)
    return left.select("doc_id", "n_words", "n_removed", "kept_sha256")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """The web pages as read back from compressed archives that hold equal pages once."""
    folder = fresh_dir(spark, "archives")
    manifest = materialise(warc.write_archives(read_table(spark, base, "pages"), folder), "manifest")
    found = warc.read_archives(spark, manifest, folder)
    page = lambda c: F.regexp_extract(c, "([0-9-]+)$", 1).cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def whole_numbers(vector: str) -> Column:
    """The components of a vector in steps of 1/256; null for those that are not finite."""
    return F.transform(vector, lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 256)))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth embedding."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", whole_numbers("embedding").cast("array<double>").alias("vector"))
    return top_products.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def private_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of it, all marked places, and a digest of the text without them."""
    found = sanitise.sanitise_texts(read_table(spark, base, "documents"))
    place = lambda s: F.concat_ws(":", s.kind, s.start, s.end)
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    data = F.filter("spans", lambda s: s.kind != "term")
    return found.select("doc_id", *map(of, ("email", "ip", "card", "phone")),
                        F.sha2(F.array_join(F.transform(data, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", place), ",").alias("spans"),
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("clean_sha256"))


def token_counts_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Size and number of tokens of each document, and whether it is too long for a context of 2048 tokens."""
    return token_counts.count_tokens(read_table(spark, base, "documents"), vocabulary(), limit=2048)


def typical_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return phrases.collocations(read_table(spark, base, "documents"), longest=5, least=100, top=2000)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The four strongest whitened components of each embedding."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    return whitening.whiten(vectors, components=4)
