"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumtone.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    line_dedup,
    quality_classifier,
    simhash_dedup,
    source_mixing,
    substring_dedup,
    url_filter,
    vector_codes,
)
from forumtone.llm.common import small_batches


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, and the one of each that stays."""
    return exact_dedup.exact_copies(read(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same four-word shingles."""
    return simhash_dedup.near_copies(read(spark, folder, "documents"), shingle_words=4, max_bits=4)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    small_batches(spark)
    return token_digests(read(spark, folder, "documents")).drop("ids")


def token_digests(docs: DataFrame) -> DataFrame:
    """Every document's token ids with their number and digest, and the digest of the decoded text."""
    ranks = byte_bpe.read_ranks()
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids",
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out third."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_classifier.fit(docs, read(spark, folder, "labels").where(~held_out))
    return quality_classifier.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


# Hosts and paths whose verdict is known.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


# URLs labelled by hand, by the usual subjects of block lists: gambling, medicines, adult content,
# advertising and tracking, loans, counterfeits. All are made up.
BLOCKED_URLS = (
    "royal-casino.com/slots/", "casino-nights.net/bonus/", "poker-jackpot.org/join/", "bets-today.com/odds/",
    "sports-bets.org/live/", "lucky-win.net/slots/", "pills-online.net/order/", "cheap-meds.org/order/",
    "discount-pills.com/shop/", "adult-videos.com/watch/", "adult-chat.net/live/", "xxx-cams.org/live/",
    "ads-server.net/click/", "popup-ads.com/banner/", "click-track.org/pixel/", "tracker-ads.net/pixel/",
    "fast-loans.com/apply/", "payday-loans.org/apply/", "replica-watches.net/shop/", "fake-bags.com/shop/",
    "spam-mailer.org/lists/", "link-farm.net/links/", "free-followers.com/buy/", "free-prizes.net/win/")
ALLOWED_URLS = (
    "city-library.org/books/", "www.garden-club.org/roses/", "blog.oldtown.net/history/", "m.dailypost.com/news/",
    "www.university.org/courses/", "recipes.kitchen.net/soup/", "museum.org/visit/", "weather-station.net/today/",
    "www.bookshop.com/shop/", "blog.mountains.org/hiking/", "school.net/lessons/", "www.hospital.org/contact/",
    "m.railways.com/times/", "farmers-market.com/order/", "science.org/journal/", "www.theatre.net/live/",
    "news.harbour.com/en/", "www.parliament.org/fr/", "blog.painter.net/de/", "orchestra.com/es/",
    "www.carpenter.com/tools/", "birds.org/watch/", "chess-club.net/join/", "open-source.org/links/")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: by a rule, else by likeness to URLs labelled by hand."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    urls = [(*url.split("/", 1), verdict) for verdict, urls in (("block", BLOCKED_URLS), ("allow", ALLOWED_URLS)) for url in urls]
    labelled = spark.createDataFrame([(host, f"/{path}", verdict) for host, path, verdict in urls], "host string, path string, verdict string")
    return url_filter.judge(pages, URL_RULES, labelled).select("page_id", "host", "path", "rule", "verdict", "allow_score")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier place has."""
    return line_dedup.drop_repeated_lines(read(spark, folder, "documents"), min_words=50)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mixing.words_taken(*source_mixing.mix(read(spark, folder, "documents"), weights=(1, 2, 3)))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly the same."""
    return embedding_dedup.near_vectors(read(spark, folder, "embeddings"), threshold=0.93)


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, with the error of each and of its label."""
    codes, codebooks = vector_codes.compress(read(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, codes["label"].eqNullSafe(errors["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents without the runs of 35 words that also stand elsewhere."""
    small_batches(spark)
    return substring_dedup.remove_repeats(read(spark, folder, "documents"), window=35)
