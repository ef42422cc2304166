"""Near-duplicate groups of embeddings, found by refining a neighbour graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from forumtone.llm.common import components, lookup, stored

# Vectors compared with each other at once; neighbours a vector's list holds of its own group, and of others.
BLOCK, NEIGHBOURS = 256, 10

# Share of pairs just at the threshold that may meet in no leaf of a pass.
APART = 0.01

# Queries of the recall audit for each size class of links, each compared with all vectors of its label.
AUDITED = 256


def unit(vector: Column) -> Column:
    """The vector at length 1 in double precision; null if it has no direction."""
    wide = vector.cast("array<double>")
    length = F.sqrt(F.aggregate(wide, F.lit(0.0), lambda total, x: total + x * x))
    usable = (length > 0) & (length < float("inf")) & ~F.isnan(length)  # null if a component is
    return F.when(usable, F.transform(wide, lambda x: x / length))


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def trees_needed(depth: int, threshold: float, least: int) -> int:
    """Trees of ``depth`` splits that let all but ``APART`` of the pairs at the threshold share a leaf."""
    together = (1 - math.acos(threshold) / math.pi) ** depth
    return max(least, math.ceil(math.log(APART) / math.log1p(-together))) if together < 1 else least


def _leaves(vectors: DataFrame, turn: int, least: int, threshold: float) -> DataFrame:
    """Split each label's vectors by random planes, anew for each tree and turn: id, label, size, tree, leaf."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for (size, depth), rows in b.groupby(["size", "depth"]):
                x, trees = _matrix(rows["vector"]), trees_needed(depth, threshold, least)
                for tree in range(turn * trees, (turn + 1) * trees):
                    planes = np.random.default_rng([tree, size]).normal(size=(size, depth))
                    yield rows[["id", "label", "size"]].assign(tree=tree, leaf=(x @ planes > 0) @ (1 << np.arange(depth)))

    counts = vectors.groupBy("label", "size").agg(F.count("*").alias("n"))
    depth = F.greatest(F.lit(0), F.least(F.lit(40), F.ceil(F.log2(F.col("n") / (BLOCK / 4))))).cast("int")
    known = lookup(vectors, counts.select("label", "size", depth.alias("depth")), "label", "size")
    return known.mapInPandas(run, "id bigint, label int, size int, tree int, leaf bigint")


def _block_groups(linked: np.ndarray) -> np.ndarray:
    """For each vector of a block, the first one that it reaches by links."""
    first = np.arange(len(linked))
    while True:
        least = np.where(linked, first, len(first)).min(axis=1)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def _nearest(vectors: DataFrame, turn: int, trees: int, threshold: float, floor: float) -> DataFrame:
    """First neighbours, from blocks of each leaf: a, b, cosine, and whether links join them.

    A vector meets the closest of those it reaches by links in its block, and
    the closest others. It also meets the first it reaches, so no group of a
    block comes apart, however many links it has.
    """
    leaf = ["label", "size", "tree", "leaf"]
    leaves = stored(_leaves(vectors, turn, trees, threshold))
    counts = leaves.groupBy(*leaf).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = lookup(leaves, counts, *leaf).withColumn("block", F.pmod(F.xxhash64("id", "tree"), F.col("blocks")))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        x, ids = _matrix(rows["vector"]), rows["id"].to_numpy()
        near, every = x @ x.T, np.arange(len(ids))
        np.fill_diagonal(near, 1)
        first = _block_groups(near >= threshold)
        own = first[:, None] == first
        np.fill_diagonal(near, -2)
        a, b = [every[first < every]], [first[first < every]]
        for among in (own, ~own):
            known = np.where(among, near, -2)
            best = np.argpartition(-known, min(NEIGHBOURS, len(ids)) - 1, axis=1)[:, :NEIGHBOURS]
            rank, column = np.nonzero(np.take_along_axis(known, best, axis=1) >= floor)
            a.append(rank)
            b.append(best[rank, column])
        a, b = np.concatenate(a), np.concatenate(b)
        return pd.DataFrame({"a": ids[a], "b": ids[b], "cosine": near[a, b], "joined": own[a, b]})

    return placed.join(vectors.select("id", "vector"), "id").groupBy(*leaf, "block").applyInPandas(
        run, "a bigint, b bigint, cosine double, joined boolean")


def _join_groups(groups: DataFrame, found: DataFrame) -> DataFrame:
    """The groups (node, component) after joining those that ``found`` links."""
    return components(found.where("joined").select("a", "b").union(groups))


def _lists(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Each vector's lists: its closest known neighbours in its own group, and those in others.

    With one list for both, a dense group would fill it and hide its links to others.
    """
    both = pairs.select("a", "b", "cosine").union(pairs.select("b", "a", "cosine"))
    both = both.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    for end in ("a", "b"):
        both = lookup(both, groups.toDF(end, f"group_{end}"), end, how="left").withColumn(
            f"group_{end}", F.coalesce(f"group_{end}", end))
    closest = F.row_number().over(Window.partitionBy("a", F.col("group_a") == F.col("group_b")).orderBy(
        F.desc("cosine"), F.xxhash64("a", "b")))
    return stored(both.withColumn("rank", closest).where(F.col("rank") <= NEIGHBOURS).drop("rank"))


def cosine(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _refine(lists: DataFrame, vectors: DataFrame, threshold: float, floor: float) -> DataFrame:
    """Meet the neighbours of neighbours that belong to another group."""
    onward = lists.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("group_b").alias("group_c"))
    met = lists.select("a", "b", "group_a").join(onward, "b").where("a < c AND group_a <> group_c").select(
        "a", F.col("c").alias("b")).distinct()
    met = met.join(lists.select("a", "b"), ["a", "b"], "left_anti")
    met = met.join(vectors.select(F.col("id").alias("a"), F.col("vector").alias("va")), "a").join(
        vectors.select(F.col("id").alias("b"), F.col("vector").alias("vb")), "b")
    found = met.select("a", "b", cosine(F.col("va"), F.col("vb")).alias("cosine")).where(F.col("cosine") >= floor)
    return stored(found.withColumn("joined", F.col("cosine") >= threshold))


def _block_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Every two blocks of the rows of one ``key``, each with itself too, dealt evenly to tasks.

    The blocks of a large key form a grid of up to 16 x 16 pairs a cell, and
    each cell is joined on its own.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = stored(lookup(rows, sizes, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).groupBy(
        key, "block", "blocks").agg(F.collect_list(F.struct("id", "copies", "vector")).alias("rows")))
    side = F.ceil(F.col("blocks") / 16)
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), side - 1))
    left = blocks.select(key, F.pmod("block", side).alias("row"), every.alias("column"), F.col("rows").alias("a"))
    right = blocks.select(key, every.alias("row"), F.pmod("block", side).alias("column"), F.col("rows").alias("b"))
    return left.join(right, [key, "row", "column"])


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """For each vector of a group, the rows it is linked to, itself included.

    Lists hold only some of the links. So groups are compared whole, block by
    block; only the counts leave a task.
    """
    pairs = _block_pairs(members, "component").selectExpr(
        "a.id AS ids", "a.vector AS own", "b.vector AS vectors", "b.copies AS copies")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for ids, own, vectors, copies in b.itertuples(index=False):
                linked = _matrix(own) @ _matrix(vectors).T >= threshold
                yield pd.DataFrame({"id": ids, "rows": linked @ np.asarray(copies, np.int64)})

    return pairs.mapInPandas(run, "id bigint, rows bigint").groupBy("id").agg(F.sum("rows").alias("rows"))


def _exact_groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """The groups (node, component) from comparing all vectors of a label with each other, block by block."""
    pairs = _block_pairs(vectors.withColumn("of", F.struct("label", "size")), "of").selectExpr(
        "a.id AS a", "a.vector AS va", "b.id AS b", "b.vector AS vb")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, va, b, vb in batch.itertuples(index=False):
                x, ids = _matrix([*va, *vb]), np.concatenate([a, b])
                first = _block_groups(x @ x.T >= threshold)
                joins = first < np.arange(len(ids))
                yield pd.DataFrame({"a": ids[joins], "b": ids[first[joins]]})

    return components(pairs.mapInPandas(run, "a bigint, b bigint"))


def audit(vectors: DataFrame, links: DataFrame, threshold: float) -> float:
    """Mean share of its true links that a vector has in ``links`` (id, rows), in the size class where it is least.

    Vectors with 1, 2 to 3, 4 to 7 and so on true links are judged apart, so a
    large group can't outweigh small ones. Drawn vectors are compared with all
    others. As true links aren't known before, as many are drawn from each
    class of found links, and count for those that were not.
    """
    found = F.coalesce("rows", "copies") - F.col("copies")
    judged = vectors.where("id IS NOT NULL").join(links, "id", "left").withColumn("found", found).withColumn(
        "class", F.floor(F.log2(F.col("found") + 1)).cast("int"))
    shares = {r["class"]: min(1.0, AUDITED / r["count"]) for r in judged.groupBy("class").count().collect()}
    if not shares:
        return 1.0
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("class")]
    drawn = judged.withColumn("share", share).where(F.abs(F.xxhash64("id") / 2.0 ** 63) <= F.col("share")).select(
        "id", "label", "size", "vector", "copies", "found", "share").toPandas()
    queries = {key: (rows["id"].to_numpy(), _matrix(rows["vector"])) for key, rows in drawn.groupby(["label", "size"])}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for key, rows in b.groupby(["label", "size"]):
                if key in queries:
                    ids, x = queries[key]
                    linked = x @ _matrix(rows["vector"]).T >= threshold
                    yield pd.DataFrame({"id": ids, "true_rows": linked @ rows["copies"].to_numpy()})

    truth = vectors.mapInPandas(run, "id bigint, true_rows bigint").groupBy("id").agg(
        F.sum("true_rows").alias("true_rows"))
    drawn = drawn.merge(truth.toPandas(), on="id")
    drawn["true"] = drawn["true_rows"] - drawn["copies"]
    drawn = drawn[drawn["true"] > 0]
    weight = 1 / drawn["share"]
    sums = pd.DataFrame({"all": weight, "found": weight * np.minimum(drawn["found"] / drawn["true"], 1)}).groupby(
        np.floor(np.log2(drawn["true"].astype(float)))).sum()
    return float((sums["found"] / sums["all"]).min()) if len(sums) else 1.0


def _links_within(groups: DataFrame, vectors: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """All vectors of the groups with their component, and the number of rows each is linked to."""
    whole = stored(groups.union(groups.select("component", "component").distinct()))
    return whole, stored(_count_links(vectors.join(whole.withColumnRenamed("node", "id"), "id"), threshold))


def near_vectors(table: DataFrame, threshold: float = 0.93, trees: int = 8, rounds: int = 2,
                 recall: float = 0.95, most_passes: int = 5) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Reads vec_id, embedding and label. Vectors link with nothing if they or
    their label are null, if they have no direction, or a null or non-finite
    component. Lists start with close vectors of random splits and improve
    through neighbours of neighbours, until no link is found that joins two
    groups. If a link joins two vectors to a third, these are within twice the
    link's angle, so lists hold nothing further away. An audit
    against exact search adds passes with new splits until small and large
    groups meet ``recall``. If ``most_passes`` don't get there, each label's
    vectors are all compared with each other.
    ``trees`` is the least number of splits of a pass; large labels get more.

    Returns a row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable) and kept (vec_id is that one).
    """
    rows = table.select("vec_id", "label", unit(F.col("embedding")).alias("vector"))
    linkable = F.col("label").isNotNull() & F.col("vector").isNotNull()
    classes = rows.where(linkable).groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    vectors = stored(classes.withColumn("size", F.size("vector")))
    floor = math.cos(min(2 * math.acos(threshold), math.pi))

    spark = table.sparkSession
    lists = spark.createDataFrame([], "a bigint, b bigint, cosine double")
    groups = spark.createDataFrame([], "node bigint, component bigint")
    for turn in range(most_passes):
        found = stored(_nearest(vectors, turn, trees, threshold, floor))
        groups = _join_groups(groups, found)
        lists = _lists(lists.select("a", "b", "cosine").union(found.drop("joined")), groups)
        done, joined = 0, False
        while done < rounds or joined:
            found = _refine(lists, vectors, threshold, floor)
            joined = not found.where("joined").isEmpty()
            if joined:
                groups = _join_groups(groups, found)
            lists = _lists(lists.select("a", "b", "cosine").union(found.drop("joined")), groups)
            done += 1
        whole, links = _links_within(groups, vectors, threshold)
        if audit(vectors, links, threshold) >= recall:
            break
    else:
        whole, links = _links_within(_exact_groups(vectors, threshold), vectors, threshold)

    known = vectors.join(links, "id", "left").join(whole.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.coalesce("rows", "copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked = lookup(rows.where(linkable), known, "label", "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~linkable).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
