"""From raw documents to packed training sequences, stage by stage.

Every stage takes the session, the documents that its predecessor kept and
the folder of the other tables, and returns a DataFrame.  ``run`` writes each
result under ``spark.checkpoint.dir`` and reads it back, so a stage that
fails can be repeated from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeed.llm.lines import without_repeated_lines
from aerofeed.llm.mixing import mix_sources, repeat_documents
from aerofeed.llm.packing import pack
from aerofeed.llm.queries import SEQUENCE_TOKENS, cycled_weights, default_tokenizer, word_count
from aerofeed.llm.rules import ledger, passes
from aerofeed.llm.similar import similar_groups
from aerofeed.llm.store import saved
from aerofeed.llm.tokens import token_pieces


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and source, with the whole row in ``_document``, where its
    columns cannot clash with those of an operator."""
    return docs.select(F.struct("*").alias("_document"), "doc_id", "text", "source")


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the text of ``rows``, and n_chars, where there is one, for it."""

    def value(column: str) -> Column:
        old = F.col(f"_document.`{column}`")
        new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} \
            if "n_chars" in docs.columns else {"text": F.col("text")}
        return new.get(column, old).alias(column)

    return rows.select(*map(value, docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the current policy does not reject."""
    return ledger(_packed(docs).select("_document", "text"), "_document").where(passes("web-2")).select("_document.*")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated runs of lines; one that has nothing else is
    a copy of what is kept, and goes."""
    left = without_repeated_lines(_packed(docs))
    emptied = (F.col("lines_removed") > 0) & (F.col("text") == "")
    return _unpacked(left.where(~emptied), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id, null first, of each group of near copies.

    Ids may be missing or repeated: documents are told apart by id and text,
    and only rows that are equal in both count as one.
    """
    rows = _packed(docs).withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("version")))
    groups = similar_groups(rows.select("_row", "text"), "_row")
    first = groups.where(F.col("_row") == F.col("component_id")).select("_row")
    return rows.join(first.hint("merge"), "_row", "left_semi").dropDuplicates(["_row"]).select("_document.*")


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their weights."""
    rows = _packed(docs).select("_document", "source", word_count(F.col("text")).alias("size"),
                                F.struct("doc_id", F.xxhash64("text")).alias("_order"))
    taken = mix_sources(rows, cycled_weights(docs), share=1.5, most=2.0)
    return _unpacked(repeat_documents(taken.withColumn("text", F.col("_document.text"))), docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(token_pieces(docs, default_tokenizer(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
