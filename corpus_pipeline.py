"""Preparing a document table for training, stage by stage.

Documents whose language can't be told go; of near duplicates one stays;
documents that hold benchmark items go; what is left is encoded. Each stage
reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.bpe import encode_texts
from headway.llm.decontaminate import without_leaks
from headway.llm.jaccard_join import without_near_duplicates
from headway.llm.languages import identify_languages, learn_languages
from headway.llm.queries import corpus_table, vocabulary_file
from headway.llm.steps import settle


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the corpus is labelled with, judged by the
    text, the recorded language and the source."""
    found = identify_languages(docs, learn_languages(docs), docs["text"], docs["lang"], docs["source"])
    return found.where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return without_leaks(docs, corpus_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids."""
    encoded = encode_texts(docs, vocabulary_file("byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
