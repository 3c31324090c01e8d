"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
next to the documents, and returns a DataFrame that is written as Parquet and
read again as the next stage's documents.  All but the last return the columns
they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm import contamination, line_dedup, pieces, quality, simhash
from postline.llm.tables import benchmark, documents, stored, tokenizer_file
from postline.operators.joins import broadcast_if_small


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    name = "score"
    while name in docs.columns:
        name += "_"
    scored = quality.score_quality(docs, quality.quality_weights(spark, folder, docs), name)
    return scored.where(F.col(name) >= quality.ACCEPT).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line once in the corpus, where it stands first; documents stay."""
    return line_dedup.dedup_lines(docs)


def _by_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with an id that follows from the text alone, so that null and repeated ids do no harm."""
    return docs.select(F.md5(F.coalesce("text", F.lit(""))).alias("doc_id"), "text")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Which rows go is settled on ids and hashes; texts move only if too many rows
    go for their list to be broadcast.
    """
    groups = simhash.near_duplicates(_by_text(docs)).distinct().select(F.col("doc_id").alias("key"), "component_id")
    text_key = F.md5(F.coalesce(docs["text"], F.lit("")))
    named = docs.select("doc_id", text_key.alias("key")).groupBy("doc_id", "key").count().join(groups, "key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = named.groupBy("component_id").agg(F.min(order).alias("first"))
    # rows that repeat both id and text are told apart by nothing else: one of them stays
    listed = named.join(first, "component_id").select(
        F.col("doc_id").alias("gone_id"), F.col("key").alias("gone_key"), (order == F.col("first")).alias("stays"), "count"
    ).where("NOT stays OR count > 1")
    listed = stored(listed, "repeated-documents")
    gone, repeated = broadcast_if_small(listed), broadcast_if_small(listed.where("stays"))

    def same(rows: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(rows["gone_id"]) & (text_key == rows["gone_key"])

    single = docs.join(gone, same(gone), "left_anti")
    return single.unionAll(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark items cover a twentieth or more."""
    judged = contamination.contamination(_by_text(docs), benchmark(spark, folder))
    bad = stored(judged.where("contaminated").select("doc_id").distinct(), "contaminated")
    return docs.join(bad, F.md5(F.coalesce(docs["text"], F.lit(""))) == bad["doc_id"], "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every document."""
    return pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated_texts),
    ("sentencepiece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each to what the one before wrote."""
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = stored(docs, f"stage-{number}")
    return docs
