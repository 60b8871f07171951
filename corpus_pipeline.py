"""Cleaning a text corpus: from raw documents to token ids.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the other tables. Its result is written as Parquet and read again, so a lost
executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrostream.llm import bpe, decontaminate, line_dedup, queries, simhash, toxicity
from agrostream.llm.tables import materialise
from agrostream.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without toxic passages. Null and empty texts stay; repeated rows share their fate."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, read_table(spark, base, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines that many of them share. ``n_chars`` counts what is left.

    A null text stays null; a document that loses all its lines stays with an empty text.
    """
    kept = line_dedup.drop_shared_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Texts without words are copies of each other. Repeated rows are one document and
    stay or go together; rows without an id stay.
    """
    copies = simhash.near_duplicates(docs, shingle_words=3, max_distance=2).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_holders(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts stay."""
    return decontaminate.drop_holders(docs, read_table(spark, base, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, with their number and digests. Null and empty texts have none."""
    return queries.digest_tokens(bpe.encode_texts(docs, queries.vocabulary(), decoded=True), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_holders),
    ("tokens", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
