"""From raw documents to token ids: each stage works on what the one before it wrote.

    spark-submit --py-files forumtone.zip corpus_pipeline.py <folder of tables> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumtone.llm import line_dedup, quality_classifier, simhash_dedup, source_mixing
from forumtone.llm.common import small_batches
from forumtone.llm.queries import read, token_digests
from forumtone.session import build_session, fresh_work_folder


def _recount(docs: DataFrame) -> DataFrame:
    """Documents after their texts changed: ``n_chars`` follows."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the labels, finds bad."""
    small_batches(spark)
    return quality_classifier.keep_good(docs, read(spark, folder, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages of 50 words or more that an earlier document has."""
    return _recount(line_dedup.drop_repeated_lines(docs, min_words=50).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    small_batches(spark)
    return simhash_dedup.drop_near_copies(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share of the words by its weight."""
    return _recount(source_mixing.mixed_texts(docs, source_mixing.mix(docs, weights=(1, 2, 3))[1]))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the digest of what they decode to."""
    small_batches(spark)
    return token_digests(docs)


STAGES = [
    ("quality", drop_bad_quality),
    ("line_dedup", drop_repeated_passages),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the last one's rows."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = fresh_work_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
