"""The operators with production settings, applied to whole tables.

Every function takes the session and the folder that holds the tables as
NAME.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofeed.llm.counts import token_counts
from aerofeed.llm.embeddings import similar_vectors
from aerofeed.llm.language import languages, prototypes
from aerofeed.llm.lines import without_repeated_lines
from aerofeed.llm.mixing import mix_sources
from aerofeed.llm.packing import pack
from aerofeed.llm.phrases import collocations
from aerofeed.llm.quality import held_out, quality_scores
from aerofeed.llm.rules import ledger, passes
from aerofeed.llm.similar import similar_groups
from aerofeed.llm.spans import without_repeats
from aerofeed.llm.tokens import token_pieces
from aerofeed.llm.urls import ALLOW, BLOCK, filter_urls
from aerofeed.llm.whitening import whiten

SEQUENCE_TOKENS = 4096


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 4096: where each piece lies."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(token_pieces(documents, default_tokenizer(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules, and whether it is kept."""
    entries = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~passes("base")).alias("base_failed"), passes("web-2").alias("kept"), "failures")


def quality_scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by the additive model."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/labels.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from all documents outside the held-out fold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return languages(documents, prototypes(documents.where(~held_out())))


URL_RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW,
             "net/es/": BLOCK, "net/fr/": BLOCK}


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by the character models."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def cycled_weights(documents: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for each source: the cycle repeated over the sources in code
    point order, null last.  One task numbers the sources, not their rows."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*map(F.lit, cycle))
    return documents.select("source").distinct().select(
        "source", F.element_at(values, (place % len(cycle) + 1).cast("int")).alias("weight"))


def word_count(text: Column) -> Column:
    """Runs of characters other than space and controls 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a mix of 1.5 times all words takes of each document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             F.struct("doc_id", F.xxhash64("text")).alias("_order"))
    return mix_sources(sized, cycled_weights(documents), share=1.5, most=2.0) \
        .select("doc_id", "size", "source_size", "target", "taken")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeats(documents).select("doc_id", "n_words", "n_removed",
                                             F.sha2(F.col("text"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every embedding belongs to."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.93)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without later copies of runs of three lines or 50 words."""
    return without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


CONTEXT_TOKENS = 1024


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and whether it exceeds a context of 1024."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), CONTEXT_TOKENS)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first four principal components, scaled to unit variance."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
