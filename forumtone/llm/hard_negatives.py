"""Hard negatives: vectors of another label that score nearly as high as those of the anchor's own.

Every anchor meets every vector, in blocks. Summaries of vector segments tell
which pairs can matter, so few of them are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from forumtone.llm.common import stored, whole_vectors

# Components a segment has in each turn of the search: few long segments first.
SEGMENTS = (16, 4, 2)

# Anchors and vectors that one task compares.
ANCHORS, ROWS = 1024, 4096

# Pairs scored at once: bounds the memory.
_PAIRS = 1 << 17


def summarise(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment of each vector, both times the root of the segment's length.

    The product of two vectors then lies within the product of their means,
    plus or minus that of their deviations.
    """
    starts = np.arange(0, vectors.shape[1], length)
    n = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / n
    apart = vectors - np.repeat(means, n, axis=1)
    return means * np.sqrt(n), np.sqrt(np.add.reduceat(apart * apart, starts, axis=1))


def _with_summaries(vectors: DataFrame) -> DataFrame:
    """Add ``summary``: the means, then the deviations, of each turn's segments."""

    def run(batches):
        for b in batches:
            for _, rows in b.groupby(b["vector"].map(len)):
                x = np.stack(rows["vector"]).astype(np.float64)
                parts = np.hstack([part for length in SEGMENTS for part in summarise(x, length)])
                yield rows.assign(summary=list(parts))

    return vectors.mapInPandas(run, "id bigint, label bigint, anchor boolean, vector array<bigint>, summary array<double>")


def _halves(rows: pd.DataFrame, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of each turn, from the stored summaries."""
    counts = np.repeat([-(-size // length) for length in SEGMENTS], 2)
    parts = np.split(np.stack(rows["summary"]), np.cumsum(counts)[:-1], axis=1)
    return list(zip(parts[::2], parts[1::2]))


def _scores(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact products of the pairs (i, j)."""
    parts = [np.einsum("pk,pk->p", a[i[s:s + _PAIRS]], b[j[s:s + _PAIRS]]) for s in range(0, len(i), _PAIRS)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _best(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """For each range of each anchor, the ``k`` best of ``rows`` with a score inside it.

    ``lows`` and ``highs`` of an anchor hold its ranges. Each turn bounds the
    scores more closely, and only vectors that can still be in a range go on.
    """
    a, b = np.stack(anchors["vector"]), np.stack(rows["vector"])
    lows, highs = np.stack(anchors["lows"]), np.stack(anchors["highs"])
    ids = rows["id"].to_numpy()
    wanted = (anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()) == same_label
    wanted &= anchors["id"].to_numpy()[:, None] != ids
    norms = [np.sqrt((x.astype(np.float64) ** 2).sum(axis=1)) for x in (a, b)]
    slack = 1 + 1e-9 * norms[0][:, None] * norms[1].max()  # covers rounding
    least, most = lows.min(axis=1).astype(np.float64)[:, None], highs.max(axis=1).astype(np.float64)[:, None]
    left = np.arange(len(ids))
    for turn, ((mean_a, apart_a), (mean_b, apart_b)) in enumerate(zip(_halves(anchors, a.shape[1]), _halves(rows, a.shape[1]))):
        middle, apart = mean_a @ mean_b[left].T, apart_a @ apart_b[left].T + slack
        wanted &= (middle + apart >= least) & (middle - apart <= most)
        if turn == 0 and same_label and wanted.shape[1] > k:
            # The k rows that look best set a score which any other must reach.
            upper = np.where(wanted, middle + apart, -np.inf)
            column = np.argpartition(-upper, k - 1, axis=1)[:, :k]
            full = np.take_along_axis(wanted, column, axis=1).all(axis=1)
            i = np.repeat(np.flatnonzero(full), k)
            reached = _scores(a, b, i, column[full].ravel()).reshape(-1, k).min(axis=1, initial=1 << 62)
            least[full, 0] = np.maximum(least[full, 0], reached)
            wanted &= middle + apart >= least
        some = wanted.any(axis=0)
        left, wanted = left[some], wanted[:, some]
    i, j = np.nonzero(wanted)
    j = left[j]
    score = _scores(a, b, i, j)
    found = []
    for slot in range(lows.shape[1]):
        inside = np.flatnonzero((score >= lows[i, slot]) & (score <= highs[i, slot]))
        inside = inside[np.lexsort((ids[j[inside]], -score[inside], i[inside]))]
        place = np.arange(len(inside)) - np.searchsorted(i[inside], i[inside])
        inside = inside[place < k]
        found.append(pd.DataFrame({"anchor_id": anchors["id"].to_numpy()[i[inside]], "slot": slot,
                                   "id": ids[j[inside]], "score": score[inside]}))
    return pd.concat(found)


def _search(anchors: DataFrame, vectors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Rank the ``k`` best vectors for each range of each anchor: anchor_id, slot, rank, id, score."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("anchor_id", "slot", "id", "score")})
        return _best(left, right, same_label, k)

    key = ["size", "anchor_block", "block"]
    every = lambda n, name: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)).alias(name)
    # Both sides come from one table: new aliases keep their columns apart.
    asked = anchors.select(*(F.col(c).alias(c) for c in anchors.columns if c != "block"), every("blocks", "block"))
    met = vectors.where("anchor_blocks > 0").select("*", every("anchor_blocks", "anchor_block"))
    found = asked.groupBy(*key).cogroup(met.groupBy(*key)).applyInPandas(run, "anchor_id bigint, slot int, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_share: float = 0.8,
         scale: int = 256) -> DataFrame:
    """Find hard negatives for pairs of an anchor and a vector of its label.

    Reads vec_id, label (a whole number) and embedding. The score of two
    vectors is the product of their components floor(scale * x). ``is_anchor``
    picks the anchors. The best vectors of an anchor's label are its positives;
    for each, the best ones of other labels with at least ``least_share`` (read
    to a hundredth) of its score, and no more than it, are the negatives.

    Higher scores come first, then smaller ids. Rows without a vec_id or label
    and vectors that ``whole_vectors`` leaves out take no part. Of rows that
    share a vec_id, the one with the least label and vector does. Vectors meet
    only those of their length. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    rows = whole_vectors(table, "embedding", scale).where("vec_id IS NOT NULL AND label IS NOT NULL").select(
        F.col("vec_id").cast("bigint").alias("id"), F.struct(F.col("label").cast("bigint").alias("label"),
                                                             F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                                                             F.col("embedding").alias("vector")).alias("row"))
    vectors = stored(_with_summaries(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")))
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(
        F.ceil(F.count("*") / ROWS).alias("blocks"), F.ceil(F.count_if("anchor") / ANCHORS).alias("anchor_blocks"))
    placed = vectors.withColumn("size", F.size("vector")).join(sizes, "size").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    anchors = placed.where("anchor").withColumn("anchor_block", F.pmod(F.xxhash64("id", F.lit(1)), F.col("anchor_blocks")))

    anywhere = F.lit(1 << 61)
    first = _search(anchors.withColumns({"lows": F.array(-anywhere), "highs": F.array(anywhere)}), placed, True, positives)
    found = stored(first.select(F.col("anchor_id").alias("id"), "rank", F.col("id").alias("positive_id"), "score"))
    hundredths = round(100 * least_share)
    ranges = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("found"))
    # Anchors with fewer positives get empty ranges for the rest.
    score = lambda n: F.get("found.score", F.lit(n))
    lows = F.array(*(F.coalesce(F.ceil(score(n) * hundredths / 100), F.lit(1)) for n in range(positives)))
    highs = F.array(*(F.coalesce(score(n), F.lit(0)) for n in range(positives)))
    second = _search(anchors.join(ranges, "id").withColumns({"lows": lows, "highs": highs}).drop("found"), placed, False, negatives)
    named = found.select(F.col("id").alias("anchor_id"), (F.col("rank") - 1).alias("slot"), "positive_id",
                         F.col("score").alias("positive_score"))
    return second.join(named, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
