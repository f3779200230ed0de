"""Ready-made corpus jobs over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)`` and returns one result for every
row of its table. Vocabulary files are looked up in ``tokenizer_dir``, which
defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.alignment import align_tokens
from headway.llm.bpe import decode_ids, encode_texts
from headway.llm.byte_pairs import decode_bytes, encode_bytes
from headway.llm.decontaminate import find_leaks
from headway.llm.hilbert import shard_documents
from headway.llm.jaccard_join import jaccard_components
from headway.llm.languages import identify_languages, learn_languages, page_evidence
from headway.llm.licences import scan_licences
from headway.llm.main_text import extract_main_text
from headway.llm.near_vectors import near_vectors
from headway.llm.token_files import read_token_files, write_token_files
from headway.llm.tokens import count_tokens
from headway.session import fresh_folder


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = corpus_table(spark, tables_dir, "documents")
    return jaccard_components(docs, words=3, percent=90).select("doc_id", "n_shingles", "component_id")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair token ids and of the text that
    they decode to."""
    path = vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    texts = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(texts, path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with up to one edit in
    twenty characters."""
    return find_leaks(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 2,048 tokens."""
    path = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    return count_tokens(corpus_table(spark, tables_dir, "documents"), path)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, each closed by id 1, and read them
    back: place, length and checksum of every document's ids."""
    folder = fresh_folder(spark, "token-files")
    path = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    write_token_files(corpus_table(spark, tables_dir, "documents"), folder, path, end_id=1)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence that a document states, with its best likeness."""
    return scan_licences(corpus_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(corpus_table(spark, tables_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of same-label embeddings with a cosine of 0.98 or more."""
    return near_vectors(corpus_table(spark, tables_dir, "embeddings"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host.
    The model of letters comes from the labelled documents."""
    pages = corpus_table(spark, tables_dir, "pages")
    model = learn_languages(corpus_table(spark, tables_dir, "documents"))
    found = identify_languages(pages, model, *page_evidence(pages["html"], pages["url"]))
    return found.drop("html")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes along a Hilbert curve over language,
    source and size. Their law is ``bytes``: a further shard would move rows
    between all, so there is no shard to name for that case."""
    dealt = shard_documents(corpus_table(spark, tables_dir, "documents"), shards=8)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def byte_encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids by a rank file for many languages,
    and of the bytes that they decode to."""
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    decoded = decode_bytes(encode_bytes(corpus_table(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece model match in
    every document, with a digest of the matching groups."""
    paths = [vocabulary_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(corpus_table(spark, tables_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(*aligned.columns[:-1], digest.alias("groups_sha256"))
