"""Upserts of later crawls into stored tables, and incremental report refresh.

Stored tables are logs: every batch of crawls is appended in a folder of its
own, and readers take the latest crawl of each id. A merge thus writes only
its own rows, and reads only the buckets that hold its ids. Writing a batch again replaces it, so a replayed or repeated
batch changes nothing. Compaction copies a long log into a new, short one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumtone.functions import keys, text
from forumtone.operators import corpus, heads
from forumtone.operators.versions import latest_versions
from forumtone.session import checkpoint_root

BATCH, BUCKET = "batch", "bucket"

# Buckets of a log. More of them make a small batch read less, but a log has up to one file for each batch and bucket.
BUCKETS = 32


def bucket_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")


class BatchLog:
    """Rows appended batch by batch under one folder, and dealt to buckets by their key."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "id"):
        self.spark, self.root, self.schema, self.key = spark, root, schema, key
        self.stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch in place of what it held before."""
        (rows.select(*self.schema.names, bucket_of(self.key).alias(BUCKET)).repartition(BUCKET)
         .write.mode("overwrite").partitionBy(BUCKET).parquet(os.path.join(self.root, f"{BATCH}={batch_id}")))

    def _read(self, condition: str | Column) -> DataFrame:
        if not heads.path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(self.root).filter(condition)

    def rows(self, condition: str | Column = "true") -> DataFrame:
        """All rows that meet a condition on ``batch`` and ``bucket``; only their folders are read."""
        return self._read(condition).drop(BATCH, BUCKET)

    def matching(self, keys: DataFrame, condition: str = "true") -> DataFrame:
        """The rows whose key is in the one column of ``keys``; only the buckets of these keys are read."""
        keys = keys.toDF(self.key)
        buckets = [r[0] for r in keys.select(bucket_of(self.key)).distinct().collect()]
        return self.rows(F.expr(condition) & F.col(BUCKET).isin(buckets)).join(keys, self.key, "left_semi")

    def latest(self, condition: str | Column = "true") -> DataFrame:
        """The latest crawl of each id."""
        return latest_versions(self.rows(condition))

    def erase(self, keys: DataFrame) -> None:
        """Remove all rows of the keys in the one column of ``keys``, whatever batch brought them.

        Only folders that hold such rows are rewritten. Each is replaced when
        its new rows are complete, so an erasure that failed can be run again.
        """
        part, keys = [BATCH, BUCKET], keys.toDF(self.key)
        checkpoint_root(self.spark)
        touched = self._read("true").join(keys, self.key, "left_semi").select(*part).distinct().checkpoint()
        kept = self._read("true").join(F.broadcast(touched), part, "left_semi").join(keys, self.key, "left_anti").checkpoint()
        (kept.repartition(*part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*part).parquet(self.root))
        # Folders without any row left are not among those just written.
        nothing = self.spark.createDataFrame([], self.schema)
        for batch, bucket in touched.join(kept.select(*part).distinct(), part, "left_anti").collect():
            nothing.write.mode("overwrite").parquet(os.path.join(self.root, f"{BATCH}={batch}", f"{BUCKET}={bucket}"))

    def compact(self, target: str, before: int) -> "BatchLog":
        """Copy the log to a new folder, the batches below ``before`` reduced to their latest crawls.

        Keep the last batch out of it while a stream may still replay it.
        """
        short = BatchLog(self.spark, target, self.schema, self.key)
        short.write(self.latest(f"{BATCH} < {before}"), -1)
        self._read(f"{BATCH} >= {before}").repartition(BATCH, BUCKET).write.mode("append").partitionBy(
            BATCH, BUCKET).parquet(target)
        return short


SCORED_COLUMNS = ["id", "link_id", "created_utc", "author_flair_text", "c_score", "gilded", "pos", "neg"]

# A scored crawl. Crawls that fail the scoring filter are kept as unscored rows,
# so that an older crawl arriving later cannot bring the comment back.
SCORED_CRAWLS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("scored", T.BooleanType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("c_score", T.LongType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("neg", T.IntegerType()),
])

# What a batch adds to the sums of a story's day, or takes away.
STORY_CHANGES = T.StructType([
    T.StructField("link_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("n", T.LongType()),
    T.StructField("sum_pos", T.LongType()),
    T.StructField("sum_neg", T.LongType()),
])


STORY_CRAWLS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("title", T.StringType()),
])

SUMS = ("n", "sum_pos", "sum_neg")


def score_crawls(crawls: DataFrame, model: heads.SentimentModel) -> DataFrame:
    """Rows of ``SCORED_CRAWLS``: the scores of usable crawls, NULLs for others."""
    scored = heads.decisions(heads.score_probabilities(text.with_terms(crawls), model)).withColumns({
        "scored": F.coalesce(keys.is_scorable("body"), F.lit(False)),
        "link_id": keys.story_key("link_id"), "c_score": F.col("score")})
    return scored.select("id", "retrieved_on", "scored", *(
        F.when(F.col("scored"), F.col(name)).alias(name) for name in SCORED_COLUMNS[1:]))


def scored_view(crawls: DataFrame) -> DataFrame:
    """The scored table: scored rows without bookkeeping columns."""
    return crawls.filter("scored").select(*SCORED_COLUMNS)


class ScoredComments:
    """The scored table and its reports, kept current from arriving crawls of comments and stories.

    Sums are kept by story and day, also for stories that have not arrived.
    Such comments are in no report. When their story comes, however late, the
    reports take its sums in; the comments aren't read again. So any order of
    arrival gives the same reports. ``reports`` names those to keep: ``daily``,
    ``titles`` or both. Merge one batch at a time.
    """

    def __init__(self, spark: SparkSession, model: heads.SentimentModel, root: str, reports: tuple[str, ...] = ("daily",)):
        self.spark, self.model, self.reports = spark, model, reports
        self.crawls = BatchLog(spark, os.path.join(root, "crawls"), SCORED_CRAWLS)
        self.stories = BatchLog(spark, os.path.join(root, "stories"), STORY_CRAWLS)
        self.changes = BatchLog(spark, os.path.join(root, "changes"), STORY_CHANGES, key="link_id")
        self.daily_path, self.titles_path = os.path.join(root, "daily"), os.path.join(root, "titles")

    def _newer(self, log: BatchLog, crawls: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The latest crawls of a batch that are newer than the stored ones, and the stored ones of its ids."""
        checkpoint_root(self.spark)
        stored = latest_versions(log.matching(crawls.select("id").distinct(), f"{BATCH} < {batch_id}")).checkpoint()
        known = stored.select("id", F.col("retrieved_on").alias("known_on"))
        return crawls.join(known, "id", "left").filter("known_on IS NULL OR retrieved_on > known_on").drop("known_on"), stored

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Score the crawls of a batch that are newer than the stored ones, and refresh what they touch."""
        # Used three times below: an arriving file is parsed and reduced to its latest crawls once.
        latest = heads.persist(corpus.latest_comments(batch))
        newer, stored = self._newer(self.crawls, latest, batch_id)
        self.crawls.write(score_crawls(newer, self.model), batch_id)
        latest.unpersist()

        fresh = self.crawls.rows(f"{BATCH} = {batch_id}")
        replaced = stored.join(fresh.select("id"), "id", "left_semi")
        self.changes.write(story_sums(scored_view(fresh)).unionByName(
            story_sums(scored_view(replaced)).select("link_id", "day", *((-F.col(c)).alias(c) for c in SUMS))), batch_id)
        changed = self.changes.rows(f"{BATCH} = {batch_id}")
        if "daily" in self.reports:
            self._refresh_days(changed.select("day"))
        if "titles" in self.reports:
            stories = self.stories.matching(changed.select("link_id").distinct())
            self._refresh_titles(latest_versions(stories).select("title"))

    def merge_stories(self, batch: DataFrame, batch_id: int) -> None:
        """Store the story crawls of a batch that are newer than the stored ones, and refresh what they touch."""
        latest = latest_versions(batch.select(*STORY_CRAWLS.names))
        newer, stored = self._newer(self.stories, latest, batch_id)
        self.stories.write(newer, batch_id)
        fresh = self.stories.rows(f"{BATCH} = {batch_id}")
        if "daily" in self.reports:
            arrived = fresh.join(stored, "id", "left_anti").select("id")
            self._refresh_days(self.changes.matching(arrived).select("day"))
        if "titles" in self.reports:
            self._refresh_titles(fresh.select("title").union(stored.select("title")))

    def erase(self, ids: DataFrame, batch_id: int) -> None:
        """Remove comments from the scored table and from the reports; the heads stay as trained.

        Erasing them again, with the same or a new ``batch_id``, changes nothing.
        """
        ids = ids.toDF("id")
        gone = story_sums(scored_view(latest_versions(self.crawls.matching(ids))))
        taken = gone.select("link_id", "day", *((-F.col(c)).alias(c) for c in SUMS)).checkpoint()
        if not taken.isEmpty():
            self.changes.write(taken, batch_id)
        self.crawls.erase(ids)
        changed = self.changes.rows(f"{BATCH} = {batch_id}")
        if "daily" in self.reports:
            self._refresh_days(changed.select("day"))
        if "titles" in self.reports:
            self._refresh_titles(latest_versions(self.stories.matching(changed.select("link_id").distinct())).select("title"))

    def _refresh_days(self, days: DataFrame) -> None:
        """Report the given days anew, from the sums of the stories that have arrived."""
        sums = self.changes.rows().join(days.distinct(), "day", "left_semi").groupBy("link_id", "day").agg(
            *(F.sum(c).alias(c) for c in SUMS))
        known = self.stories.rows().select(F.col("id").alias("link_id")).distinct()
        totals = sums.join(known, "link_id").groupBy("day").agg(*(F.sum(c).alias(c) for c in SUMS))
        write_daily_report(_with_shares(totals), self.daily_path)

    def _refresh_titles(self, titles: DataFrame) -> None:
        """Report all titles anew that share a bucket with one of the given titles.

        A title that no story has any more stays with ``n = 0``, which readers leave out.
        """
        touched = titles.distinct().checkpoint()
        buckets = [r[0] for r in touched.select(bucket_of("title")).distinct().collect()]
        stories = self.stories.latest().filter(bucket_of("title").isin(buckets)).select(F.col("id").alias("link_id"), "title")
        sums = self.changes.rows().groupBy("link_id").agg(*(F.sum(c).alias(c) for c in SUMS))
        none = touched.select("title", *(F.lit(0).cast("bigint").alias(c) for c in SUMS))
        totals = stories.join(sums, "link_id").select("title", *SUMS).union(none).groupBy("title").agg(
            *(F.sum(c).alias(c) for c in SUMS))
        (_with_shares(totals).withColumn(BUCKET, bucket_of("title")).repartition(BUCKET).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.titles_path))

    def scored_table(self) -> DataFrame:
        return scored_view(self.crawls.latest())

    def daily_report(self) -> DataFrame:
        return read_daily_report(self.spark, self.daily_path)

    def daily_counts(self) -> DataFrame:
        """The stored days with their number of comments, 0 for days that lost all."""
        return self.spark.read.schema(DAILY_SCHEMA).parquet(self.daily_path).select(
            "day", F.col("n").alias("comments"), "pos_percentage", "neg_percentage")

    def title_report(self) -> DataFrame:
        """The stored title report: one row per title whose stories have comments."""
        schema = "title STRING, n BIGINT, pos_percentage DOUBLE, neg_percentage DOUBLE"
        return self.spark.read.schema(schema).parquet(self.titles_path).filter("n > 0").select(
            "title", "pos_percentage", "neg_percentage")


def _with_shares(totals: DataFrame) -> DataFrame:
    return totals.withColumns({
        "pos_percentage": F.try_divide("sum_pos", "n"), "neg_percentage": F.try_divide("sum_neg", "n")})


DAILY_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("sum_pos", T.LongType()),
    T.StructField("sum_neg", T.LongType()),
    T.StructField("pos_percentage", T.DoubleType()),
    T.StructField("neg_percentage", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


def story_sums(scored: DataFrame) -> DataFrame:
    """Count and sums of the scored comments of each story and UTC day."""
    return (scored.select("link_id", keys.utc_day("created_utc").alias("day"), "pos", "neg")
            .groupBy("link_id", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("pos").cast("long").alias("sum_pos"),
                 F.sum("neg").cast("long").alias("sum_neg")))


def daily_sums(scored: DataFrame, stories: DataFrame) -> DataFrame:
    """Per UTC day of joined comments: count, sums and shares.

    Comments are pre-aggregated by (story, day) before meeting the stories.
    """
    partial = story_sums(scored)
    # Inner join on the unique story id: the same rows as a semi-join, but the
    # optimizer keeps it above the pre-aggregation, so a hot story is one row
    # per day when it meets the stories.
    joined = partial.join(stories.select("story_id"), partial.link_id == stories.story_id, "inner")
    return joined.groupBy("day").agg(
        F.sum("n").cast("long").alias("n"), F.sum("sum_pos").cast("long").alias("sum_pos"),
        F.sum("sum_neg").cast("long").alias("sum_neg"),
        (F.sum("sum_pos") / F.sum("n")).alias("pos_percentage"),
        (F.sum("sum_neg") / F.sum("n")).alias("neg_percentage"))


def write_daily_report(daily: DataFrame, path: str) -> None:
    """Write days into the report stored by day; days that aren't among them stay as they are.

    A day left without comments has ``n = 0``, which ``read_daily_report``
    leaves out, so removing a day needs no delete.
    """
    (daily.select(*DAILY_SCHEMA.fieldNames()).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def read_daily_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily report: one row per day with comments, ascending."""
    report = spark.read.schema(DAILY_SCHEMA).parquet(path)
    return (report.filter(F.col("n") > 0)
            .select("day", "pos_percentage", "neg_percentage").orderBy("day"))
