"""Latest-crawl reduction: one current row per key.

Crawlers deliver the same record several times: exact repeats, and re-crawls
with a greater ``retrieved_on`` that carry updated fields. Every analysis works
on the latest crawl of each id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.session import checkpoint_root


def latest_versions(df: DataFrame, key: str = "id", order: str = "retrieved_on") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` value.

    One hash-partitioned aggregation with map-side combining: exact repeats
    collapse before the shuffle, and a hot key is pre-reduced on every map task.
    Rows equal in key and order are copies, so ``max`` over a struct led by the
    order column picks the latest crawl deterministically. Only the columns of
    ``df`` travel, so select what you need first.
    """
    others = [c for c in df.columns if c not in (key, order)]
    latest = df.groupBy(key).agg(F.max(F.struct(order, *others)).alias("__v"))
    return latest.select(*[F.col(key) if c == key else F.col(f"__v.{c}").alias(c)
                           for c in df.columns])


# Keys that are handed to every task at most: about 100 MB of them.
BROADCAST_KEYS = 2_000_000


def latest_derived(df: DataFrame, derive: Callable[[DataFrame], DataFrame], key: str = "id",
                   order: str = "retrieved_on", most_keys: int = BROADCAST_KEYS) -> DataFrame:
    """``derive`` of the latest version of each key, for a ``derive`` that works row by row.

    Most keys occur once. Their rows are derived where they are read, so that
    long columns such as texts cross no network if ``derive`` drops them; only
    what it makes of repeated keys' rows is shuffled. Beyond ``most_keys``
    repeated keys all rows are shuffled. ``derive`` must keep ``key`` and
    ``order``.
    """
    checkpoint_root(df.sparkSession)
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key).checkpoint()
    if repeated.count() > most_keys:
        return derive(latest_versions(df))
    once = df.join(F.broadcast(repeated), key, "left_anti")
    again = df.join(F.broadcast(repeated), key, "left_semi")
    return derive(once).unionByName(latest_versions(derive(again)))
