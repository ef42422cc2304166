"""Share reports: positive and negative shares of comments by one key.

Scored comments join the latest crawl of their story; comments without a story
drop out of every report. To keep the join small and immune to one hot story
(a live thread can hold a large part of all comments), comments are first
pre-aggregated by (story, key) with map-side combining. Only those partial
sums meet the stories, and a second aggregation rolls them up by key. Shares
are exact: sum of decisions over comment count, as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.config import (
    MAP_EXCLUDED_REGIONS,
    NEGATIVE_INDEX_BOUNDS,
    NET_INDEX_BOUNDS,
    POSITIVE_INDEX_BOUNDS,
    STATE_NAMES,
)
from forumtone.functions import keys
from forumtone.operators.versions import latest_versions

# Report name -> (output key name, where the key comes from).
REPORT_KEYS = {
    "title": ("title", "story"),
    "day": ("day", "comment"),
    "state": ("state", "comment"),
    "comment_score": ("comment_score", "comment"),
    "submission_score": ("submission_score", "story"),
    "gilded": ("gilded", "comment"),
}
REPORT_ORDER = tuple(REPORT_KEYS)

# Standard deviations on either side of the mean that hold 95% of a normal distribution.
Z_95 = 1.959964


def latest_stories(submissions: DataFrame) -> DataFrame:
    """Latest crawl of each story: id, title and story score."""
    return latest_versions(submissions.select("id", "retrieved_on", "title", "score")) \
        .select(F.col("id").alias("story_id"), "title", F.col("score").alias("s_score"))


def comment_key(name: str) -> Column:
    """Key expression over scored-comment columns for a comment-side report."""
    if name == "day":
        return keys.utc_day("created_utc")
    if name == "state":
        return F.when(keys.is_state("author_flair_text", STATE_NAMES), F.col("author_flair_text"))
    if name == "comment_score":
        return F.col("c_score")
    if name == "gilded":
        return F.col("gilded")
    raise ValueError(f"not a comment-side report: {name}")


def sums(df: DataFrame, group_cols: list) -> DataFrame:
    """Positive, negative and all comments of each group."""
    return df.groupBy(*group_cols).agg(
        F.sum("pos").cast("long").alias("sum_pos"),
        F.sum("neg").cast("long").alias("sum_neg"),
        F.count(F.lit(1)).alias("n"),
    )


def shares(df: DataFrame, key_name: str) -> DataFrame:
    """Roll ``sums`` up to positive and negative shares by one key."""
    return df.groupBy(key_name).agg(
        (F.sum("sum_pos") / F.sum("n")).alias("pos_percentage"),
        (F.sum("sum_neg") / F.sum("n")).alias("neg_percentage"),
    )


def story_sums(scored: DataFrame, stories: DataFrame, *group: str) -> DataFrame:
    """Sums by story, and by further comment columns, of the comments that have a story."""
    partial = sums(scored, ["link_id", *group])
    return partial.join(stories, partial.link_id == stories.story_id, "inner").drop("link_id")


def share_report(scored: DataFrame, stories: DataFrame, report: str) -> DataFrame:
    """One share report over scored comments joined to latest stories.

    ``scored`` has link_id (the story key), created_utc, author_flair_text,
    c_score, gilded, pos and neg; ``stories`` comes from ``latest_stories``.
    """
    key_name, side = REPORT_KEYS[report]
    if side == "comment":
        rows = scored.select("link_id", comment_key(report).alias(key_name), "pos", "neg")
        if report == "state":
            rows = rows.filter(F.col(key_name).isNotNull())
        partial = sums(rows, ["link_id", key_name])
        # Inner join on the unique story id rather than a semi-join: the
        # optimizer would push a semi-join below the pre-aggregation and
        # shuffle raw comments by story, a hot thread landing in one task.
        joined = partial.join(stories.select("story_id"),
                              partial.link_id == stories.story_id, "inner")
    else:
        partial = sums(scored.select("link_id", "pos", "neg"), ["link_id"])
        story_col = "title" if report == "title" else "s_score"
        joined = partial.join(stories.select("story_id", F.col(story_col).alias(key_name)),
                              partial.link_id == F.col("story_id"), "inner")
    return shares(joined, key_name)


def suite_sums(scored: DataFrame, stories: DataFrame, *also: str) -> DataFrame:
    """Sums of all six reports as one long table: report, key_value (text), sum_pos, sum_neg, n.

    One pre-aggregation at the grain of every comment-side key, one join with
    the stories, then grouping sets compute the six roll-ups in one pass.
    Further columns named in ``also`` split the rows of every report.
    """
    state = comment_key("state")
    partial = sums(
        scored.select("link_id", keys.utc_day("created_utc").alias("day"), state.alias("state"),
                      F.col("c_score").alias("comment_score"), "gilded", "pos", "neg", *also),
        ["link_id", "day", "state", "comment_score", "gilded", *also])
    joined = partial.join(stories, partial.link_id == stories.story_id, "inner").select(
        "title", "day", "state", "comment_score", F.col("s_score").alias("submission_score"),
        "gilded", "sum_pos", "sum_neg", "n", *also)
    names = ["title", "day", "state", "comment_score", "submission_score", "gilded"]
    rolled = joined.groupingSets([[n, *also] for n in names], *names, *also).agg(
        F.grouping_id(*names, *also).alias("gid"), *(F.sum(c).alias(c) for c in ("sum_pos", "sum_neg", "n")))
    # grouping_id sets a bit (most significant first) for each column NOT in the set.
    report_name = None
    key_value = None
    for i, name in enumerate(names):
        gid = ((1 << len(names)) - 1 - (1 << (len(names) - 1 - i))) << len(also)
        key_text = F.date_format("day", "yyyy-MM-dd") if name == "day" else F.col(name).cast("string")
        cond = F.col("gid") == gid
        report_name = (F.when(cond, F.lit(name)) if report_name is None
                       else report_name.when(cond, F.lit(name)))
        key_value = F.when(cond, key_text) if key_value is None else key_value.when(cond, key_text)
    out = rolled.select(report_name.alias("report"), key_value.alias("key_value"), "sum_pos", "sum_neg", "n", *also)
    return out.filter(~((F.col("report") == "state") & F.col("key_value").isNull()))


def report_suite(scored: DataFrame, stories: DataFrame) -> DataFrame:
    """All six reports as one long table: report, key_value (text), shares."""
    return suite_sums(scored, stories).select(
        "report", "key_value", (F.col("sum_pos") / F.col("n")).alias("pos_percentage"),
        (F.col("sum_neg") / F.col("n")).alias("neg_percentage"))


def share_error_bounds(scored: DataFrame, stories: DataFrame) -> DataFrame:
    """The six reports with 95% bounds of each share, should its authors be drawn anew.

    ``scored`` also has ``author``. Comments of one author are no independent
    votes, so whole authors vary: one with m comments, k of them flagged, adds
    (k - share * m)^2 to the variance of the flagged sum. Each author of a
    group is summed first, so neither a large group nor a busy author meets
    one task. Bounds are cut to 0 and 1.
    """
    authors = suite_sums(scored, stories, "author").groupBy("report", "key_value").agg(
        F.sum("n").alias("comments"), F.sum(F.col("n") * F.col("n")).alias("nn"),
        *(F.sum(c).alias(c) for c in ("sum_pos", "sum_neg")),
        *(F.sum(F.col(c) * F.col(c)).alias(f"{c}_squared") for c in ("sum_pos", "sum_neg")),
        *(F.sum(F.col(c) * F.col("n")).alias(f"{c}_n") for c in ("sum_pos", "sum_neg")))

    def bounds(name: str) -> list[Column]:
        total, n = F.col(f"sum_{name}"), F.col("comments")
        share = total / n
        variance = F.col(f"sum_{name}_squared") - 2 * share * F.col(f"sum_{name}_n") + share * share * F.col("nn")
        reach = Z_95 * F.sqrt(F.greatest(variance, F.lit(0.0))) / n
        return [share.alias(f"{name}_percentage"), F.greatest(share - reach, F.lit(0.0)).alias(f"{name}_low"),
                F.least(share + reach, F.lit(1.0)).alias(f"{name}_high")]

    return authors.select("report", "key_value", "comments", *bounds("pos"), *bounds("neg"))


def suite_part(suite: DataFrame, report: str) -> DataFrame:
    """One report of the long table, with its typed key column."""
    key_name, _ = REPORT_KEYS[report]
    part = suite.filter(F.col("report") == report)
    if report == "day":
        key = F.to_date("key_value")
    elif report in ("comment_score", "submission_score", "gilded"):
        key = F.col("key_value").cast("long")
    else:
        key = F.col("key_value")
    return part.select(key.alias(key_name), "pos_percentage", "neg_percentage")


def net_negativity(state_report: DataFrame) -> DataFrame:
    """Negative share minus positive share per state."""
    return state_report.select(
        "state", (F.col("neg_percentage") - F.col("pos_percentage")).alias("neg_minus_pos"))


def state_map_shades(shapes: DataFrame, state_report: DataFrame,
                     excluded=MAP_EXCLUDED_REGIONS) -> DataFrame:
    """Per map shape, its state's shares and the three colour indices.

    The state report holds at most one row per accepted state name (51), so
    it is broadcast to the shapes.
    """
    kept = shapes.filter(~F.col("state_name").isin(*excluded))
    report = F.broadcast(state_report.withColumnRenamed("state", "state_name"))
    joined = kept.join(report, "state_name", "left")
    net = F.col("neg_percentage") - F.col("pos_percentage")
    return joined.select(
        "shape_id", "state_name", "pos_percentage", "neg_percentage",
        net.alias("neg_minus_pos"),
        keys.linear_index("pos_percentage", *POSITIVE_INDEX_BOUNDS).alias("pos_index"),
        keys.sqrt_index("neg_percentage", *NEGATIVE_INDEX_BOUNDS).alias("neg_index"),
        keys.linear_index(net, *NET_INDEX_BOUNDS).alias("net_index"),
    )
