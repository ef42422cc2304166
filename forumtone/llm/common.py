"""Helpers the corpus operators share: stored results, lookups of hot keys, components of a link graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from forumtone.session import checkpoint_root, fresh_work_folder

# Words are runs of anything but the ASCII blanks: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column | str) -> Column:
    """Number of blank-separated words; null for null."""
    return F.regexp_count(text, F.lit(WORD))


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers by the thousand at most: some are long, and workers keep what they once took."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint folder.

    Later steps read the files, so a lost executor never costs a recomputation
    of everything before.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def lookup(rows: DataFrame, table: DataFrame, *key: str, how: str = "inner") -> DataFrame:
    """Join rows to a table that holds each value of ``key`` once.

    One value may belong to a large part of the rows. The extra digest column
    makes Spark exchange both sides for this join alone, which lets adaptive
    execution split such a value over several tasks.
    """
    spread = F.xxhash64(*key)
    joined = rows.withColumn("_spread", spread).join(
        table.withColumn("_spread", spread), ["_spread", *key], how)
    return joined.drop("_spread")


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as link rows (a, b).

    Returns (node, component) for every node that has a link and isn't itself
    the smallest of its component; ``component`` is that smallest node.
    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the graph's size.
    """
    hi, lo = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    stars, before = stored(links.select(hi, lo).where("hi <> lo").distinct()), None
    while True:
        both = stars.selectExpr("hi AS u", "lo AS v").union(stars.selectExpr("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = lookup(both.where("v > u"), least, "u").selectExpr("v AS hi", "m AS lo").distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = lookup(larger, least, "hi").select(
            F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo")).where("hi <> lo").distinct()
        stars = stored(smaller)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.selectExpr("hi AS node", "lo AS component")
        before = state


def whole_vectors(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """The rows with a usable vector, its components x replaced by floor(scale * x) as ``bigint``.

    Left out are vectors that are null or empty, or hold a null, a non-finite
    component, or one so large that sums of products would not fit: for n
    components, floor(scale * x) may not exceed 2^30 / n.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    most = F.lit(float(1 << 30)) / F.size(vector)
    usable = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x * scale) < most))
    return table.where(F.size(vector) > 0).where(usable).withColumn(vector, scaled)


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """The rows of ``df`` as a Parquet table in the shared working folder: smaller than a checkpoint.

    Readers that want some values of the columns ``parts`` read only those rows.

    The shuffle files behind the table are deleted once it is written, rather
    than when the JVM next collects garbage.
    """
    spark, path = df.sparkSession, fresh_work_folder(df.sparkSession, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.partitionBy(*parts).parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
