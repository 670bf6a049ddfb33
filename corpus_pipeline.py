"""From raw documents to packed training sequences.

Stages, in order: reject low quality, keep one document of each group of near duplicates,
cut passages that repeat across documents, mix the sources to target weights, and pack
the result into sequences. Every stage takes (spark, docs, sf_dir) and returns a
DataFrame; it is written to the cluster's shared folder and read again as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing, packing, passages, quality, queries, shingle_join
from ledgerline.llm.common import saved
from ledgerline.sources.tables import read_table

# Where bad is as likely as good. Few good documents score below it.
REJECT_BELOW = 0.5


def _with_length(docs: DataFrame) -> DataFrame:
    """`docs` with the text lengths of texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is low; the others stay as they are."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"), "quality")
    return quality.keep_good(docs, model, REJECT_BELOW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return shingle_join.drop_similar(docs, width=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has too."""
    return _with_length(passages.remove_passages(docs, passages.repeated_passages(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    mix = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, share=1.5, max_epochs=2.0)
    return _with_length(mixing.repeat_documents(docs, mix))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens."""
    return packing.pack_sequences(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT)


STAGES = [
    ("reject low quality", reject_low_quality),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
