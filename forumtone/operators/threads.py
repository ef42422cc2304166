"""Comments in their context: reply chains, bursts of one author, and the story as it was at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumtone.session import checkpoint_root

STORY, COMMENT = "t3_", "t1_"  # what a parent_id begins with

DELETED_AUTHOR = "[deleted]"


def reply_chains(comments: DataFrame) -> DataFrame:
    """Where each comment stands in its reply chain: id, chain, depth, opening.

    ``comments`` has one row per id, with parent_id. A chain is ``complete`` if
    the way up ends at a comment on the story itself, ``opening``, which has
    depth 0. It is ``cyclic`` if the way up never ends and ``broken`` if a
    parent is missing or of another kind; both have no depth or opening.

    Every comment points at an ancestor, first its parent, and in each round
    takes over that one's pointer. So ways double in length from round to
    round, and the number of rounds grows with the logarithm of the longest.
    """
    checkpoint_root(comments.sparkSession)
    parent = F.col("parent_id")
    opens, replies = F.coalesce(parent.startswith(STORY), F.lit(False)), F.coalesce(parent.startswith(COMMENT), F.lit(False))
    nodes = comments.select(
        "id", F.when(replies, F.substring(parent, len(COMMENT) + 1, 2**31 - 1)).alias("up"),
        F.when(opens, "complete").when(~replies, "broken").alias("chain"),
        F.when(opens, 0).otherwise(1).cast("bigint").alias("depth"), F.when(opens, F.col("id")).alias("opening")).checkpoint()
    left = nodes.filter("chain IS NULL").count()
    while left:
        ahead = nodes.toDF("up", "next", "next_chain", "next_depth", "next_opening").withColumn("found", F.lit(True))
        moved = nodes.filter("chain IS NULL").join(ahead, "up", "left").select(
            "id", F.col("next").alias("up"), F.when(F.col("found"), F.col("next_chain")).otherwise("broken").alias("chain"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"), F.col("next_opening").alias("opening"))
        nodes = nodes.filter("chain IS NOT NULL").union(moved).checkpoint()
        before, left = left, nodes.filter("chain IS NULL").count()
        # Each round ends some ways, as long as any has an end.
        if left == before:
            break
    return nodes.select("id", F.coalesce("chain", F.lit("cyclic")).alias("chain"),
                        F.when(F.col("chain") == "complete", F.col("depth")).cast("int").alias("depth"), "opening")


def stance_by_depth(scored: DataFrame, chains: DataFrame) -> DataFrame:
    """Shares per chain kind and depth, and how many comments decide like the one that opened their chain.

    ``scored`` has id, pos and neg. Comments are summed by opening comment
    before they meet its decisions, so a large discussion is a few rows there.
    """
    sums = scored.join(chains, "id").groupBy("chain", "depth", "opening").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pos").alias("sum_pos"), F.sum("neg").alias("sum_neg"))
    openings = scored.select(F.col("id").alias("opening"), "pos", "neg")
    same = lambda name: F.when(F.col(name) == 1, F.col(f"sum_{name}")).when(F.col(name) == 0, F.col("n") - F.col(f"sum_{name}"))
    known = F.sum(F.when(F.col("pos").isNotNull(), F.col("n")))
    return sums.join(openings, "opening", "left").groupBy("chain", "depth").agg(
        F.sum("n").alias("comments"), (F.sum("sum_pos") / F.sum("n")).alias("pos_percentage"),
        (F.sum("sum_neg") / F.sum("n")).alias("neg_percentage"), (F.sum(same("pos")) / known).alias("pos_as_opening"),
        (F.sum(same("neg")) / known).alias("neg_as_opening"))


def author_bursts(scored: DataFrame, gap: int = 1800) -> DataFrame:
    """Longest runs of an author's comments in which each comes at most ``gap`` seconds after the one before.

    ``scored`` has author, created_utc, link_id, pos and neg. Comments within
    one stretch of ``gap`` seconds belong to one run, so each author's
    comments are summed by stretch first. Only these sums are put in order: a
    busy author has no more of them than the time span has stretches.
    """
    sums = scored.filter(F.col("author") != DELETED_AUTHOR).groupBy(
        "author", F.floor(F.col("created_utc") / gap).alias("stretch"), "link_id").agg(
        F.min("created_utc").alias("first"), F.max("created_utc").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("pos").alias("sum_pos"), F.sum("neg").alias("sum_neg"))
    in_order = Window.partitionBy("author").orderBy("stretch")
    starts = sums.groupBy("author", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).withColumn(
        "before", F.lag("last").over(in_order))
    begins = F.when(F.col("before").isNull() | (F.col("first") - F.col("before") > gap), F.col("first"))
    bursts = starts.select("author", "stretch", F.last(begins, ignorenulls=True).over(in_order).alias("burst_start"))
    by_story = sums.join(bursts, ["author", "stretch"]).groupBy("author", "burst_start", "link_id").agg(
        F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("n", "sum_pos", "sum_neg")))
    return by_story.groupBy("author", "burst_start").agg(
        F.max("last").alias("burst_end"), F.sum("n").alias("comments"), F.count("link_id").alias("stories"),
        (F.sum("sum_pos") / F.sum("n")).alias("pos_percentage"), (F.sum("sum_neg") / F.sum("n")).alias("neg_percentage"))


def story_score_at_crawl(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each comment with its story's score as of the comment's crawl, and as of the last one.

    ``comments`` has id, story_id and retrieved_on. A story crawl holds from its
    time until the next crawl, and nothing is known before the first. Each
    comment meets the one stretch of time that it was crawled in.
    """
    crawls = submissions.select("id", "retrieved_on", "score").groupBy("id", "retrieved_on").agg(F.max("score").alias("score"))
    by_time = Window.partitionBy("id").orderBy("retrieved_on")
    known = crawls.select(
        "id", F.col("retrieved_on").alias("since"), F.lead("retrieved_on").over(by_time).alias("until"), "score",
        F.last("score").over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("final_score"),
        F.row_number().over(by_time).alias("n"))
    unknown = known.filter("n = 1").selectExpr("id", "CAST(NULL AS BIGINT)", "since", "CAST(NULL AS BIGINT)", "final_score", "0")
    stretches = known.union(unknown).withColumnRenamed("id", "story")
    inside = F.expr("story_id = story AND (since IS NULL OR retrieved_on >= since) AND (until IS NULL OR retrieved_on < until)")
    return comments.join(stretches, inside, "left").select(
        "id", "story_id", "retrieved_on", F.col("score").alias("story_score"), F.col("since").alias("story_retrieved_on"), "final_score")
