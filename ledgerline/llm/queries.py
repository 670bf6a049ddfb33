"""The corpus operators over a folder's tables, with production parameters.

Each function takes (spark, root) and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (byte_pairs, collocations, conversation_trie, fingerprints, language, mixing, packing, passages, quality, shingle_join,
                            tokens, vector_graph, warc)
from ledgerline.session import run_dir
from ledgerline.sources.tables import read_table

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file of the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from its id; held-out folds are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(-1))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return shingle_join.similar_documents(read_table(spark, root, "documents"), width=3, percent=90)


def token_counts(spark: SparkSession, root: str, cache: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds `limit` tokens.

    Counts are kept in `cache`; without one this run has a cache of its own.
    """
    counts = tokens.count_tokens(read_table(spark, root, "documents"), tokenizer_file(), cache or run_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of all sources, weighing 3, 1, 2 in turn, half as large again as the corpus."""
    return mixing.mix_sources(read_table(spark, root, "documents"), SOURCE_WEIGHTS, share=1.5, max_epochs=2.0)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    return packing.pack_sequences(read_table(spark, root, "documents"), tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that stand in an earlier document too, edits allowed."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out for testing."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 3) != 1)
    scores = quality.score(docs, quality.fit(docs, labels, "quality"))
    return scores.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out for testing."""
    docs = read_table(spark, root, "documents")
    found = language.detect(docs, language.fit(docs.where(fold("doc_id", 5) != 0)))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, compared with each other."""
    return fingerprints.compare_edits(read_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives with a gzip member per record, and read back."""
    return warc.archive_pages(read_table(spark, root, "pages"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    return vector_graph.near_vectors(read_table(spark, root, "embeddings"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of all conversations, each begun with turns of the first of its five.

    How many turns a conversation takes over follows from its id, 0 to 8.
    """
    conversations = read_table(spark, root, "conversations")
    plan = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct().select(
        "conv_id", (F.col("conv_id") - F.col("conv_id") % 5).alias("base_id"), (F.crc32(F.col("conv_id").cast("string")) % 9).alias("head"))
    return conversation_trie.prefix_trie(conversations, plan)


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language that belong together most."""
    return collocations.collocations(read_table(spark, root, "documents"), max_words=3, min_count=10, top=2000, covered_percent=50)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(read_table(spark, root, "documents"), ranks)
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
