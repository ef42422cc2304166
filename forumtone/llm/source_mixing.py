"""Mixing document sources to target weights, in blocks of words.

Every source is packed into blocks of one length. The output has shards, each
with its own random number of blocks from every source, and takes a source's
blocks in a pseudorandom order that visits all of them before any comes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from forumtone.llm.common import WORD, count_words, stored

# Words of a source are taken this many times at most.
MOST_REPEATS = 3

# A source has this many blocks at least, if it has as many words: small
# sources come as near to their targets as large ones.
LEAST_BLOCKS = 64

# Groups of documents whose places in their source are counted separately.
GROUPS = 1024

# A prime over any number of blocks: its multiples visit every block once.
_STEP = (1 << 61) - 1


def source_targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has source and source_size. In the order of their names (by code
    point, null last) sources get the weights in turn, and share the sum of
    all sizes by weight. No target exceeds three times its source's size; what
    is over is shared again among the others. Adds source_no and target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights)))
    # Sources reach their limits in the order of limit to weight. One is at its
    # limit if what those before it leave would give it more.
    limit = (MOST_REPEATS * F.col("source_size")).cast("double")
    order = Window.orderBy(limit / F.col("weight"), "source_no")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    share = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    full = ranked.withColumns({"limit": limit, "share": share}).withColumn(
        "full", F.col("share") * F.col("weight") >= F.col("limit"))
    free = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "source_no", "share"))).over(
        Window.partitionBy())["share"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(free * F.col("weight"))
    return full.select("source", "source_no", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _version(docs: DataFrame) -> Column:
    """A digest of a row's text and source."""
    return F.xxhash64("text", F.lit(0), "source")


def pack(docs: DataFrame, weights: tuple[int, ...], block_words: int) -> tuple[DataFrame, DataFrame]:
    """Size the documents and place them in their sources.

    Returns the sources with their targets and numbers of blocks, and the
    documents (doc_id, version, twin, size, source columns) with ``start``, the
    words before them in their source. ``twin`` numbers rows that repeat doc_id,
    text and source.
    """
    sizes = docs.select("doc_id", _version(docs).alias("version"), "source",
                        F.coalesce(count_words("text"), F.lit(0)).cast("bigint").alias("size"))
    twin = F.row_number().over(Window.partitionBy("doc_id", "version").orderBy("size"))
    sized = stored(sizes.withColumns({"part": F.pmod(F.xxhash64("doc_id", "version"), F.lit(GROUPS)), "twin": twin}))
    parts = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.least("source_size", F.lit(LEAST_BLOCKS)))
    sources = stored(source_targets(sizes, weights).withColumn("blocks", blocks).withColumn(
        "draws", F.when(F.col("blocks") > 0, F.round(
            F.col("target") / F.col("source_size") * F.col("blocks"))).otherwise(0).cast("bigint")))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    known = offsets.join(sources, offsets["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "version", "twin").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = placed["source"].eqNullSafe(known["source"]) & (placed["part"] == known["part"])
    return sources, placed.join(known, same).select(
        "doc_id", "version", "twin", placed["source"], "size", "source_no", "source_size", "target", "blocks",
        (F.col("part_start") + F.col("before")).alias("start"))


def draw_blocks(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Draw the blocks of every output shard: shard, source_no and block.

    A source's draws fall on shards at random, so the source counts of a shard
    are multinomial while each source's total is as planned. The k-th draw
    takes the k-th block of a pseudorandom permutation; each further pass over
    the source has its own.
    """
    stretch = 1 << 12
    shards = F.greatest(F.ceil(F.sum("draws").over(Window.partitionBy()) / shard_blocks), F.lit(1))
    ranges = sources.withColumn("shards", shards).where("draws > 0").select(
        "source_no", "blocks", "draws", "shards",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("draws") - 1, F.lit(stretch).cast("bigint"))).alias("from"))
    draws = ranges.repartition("source_no", "from").select("source_no", "blocks", "shards", F.explode(
        F.sequence("from", F.least(F.col("from") + stretch, F.col("draws")) - 1)).alias("draw"))
    wide = lambda c: c.cast("decimal(19,0)")
    turn = F.floor(F.col("draw") / F.col("blocks"))
    shift = F.pmod(F.xxhash64("source_no", turn, F.lit(seed)), F.col("blocks"))
    step = F.lit(_STEP) % F.col("blocks")
    block = (wide(F.col("draw") % F.col("blocks")) * wide(step) + wide(shift)) % wide(F.col("blocks"))
    return draws.select(F.pmod(F.xxhash64("source_no", "draw", F.lit(seed)), F.col("shards")).alias("shard"),
                        "source_no", block.cast("bigint").alias("block"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block_words: int = 128,
        shard_blocks: int = 1024, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Mix all documents by source.

    Returns two tables. The first has a row per input row: doc_id, version (a
    digest of its text and source), twin (its number among equal rows), source, size, source_size, target. The second has the
    mix: shard, doc_id, version, twin, and the words (from_word, to_word) of that
    document in a drawn block. A null text has no words, a null source is a
    source. Runs with one seed agree.
    """
    sources, placed = pack(docs, weights, block_words)
    # Block b of a source has the words from b * size / blocks on.
    size, blocks = F.col("source_size"), F.col("blocks")
    edge = lambda b: F.floor(b * (size / blocks)).cast("bigint")
    first = F.floor((F.col("start") + 0.5) * blocks / size).cast("bigint")
    last = F.floor((F.col("start") + F.col("size") - 0.5) * blocks / size).cast("bigint")
    pieces = placed.where("size > 0").select("doc_id", "version", "twin", "source_no", "source_size", "blocks", "start", "size", F.explode(
        F.sequence(F.greatest(first - 1, F.lit(0)), F.least(last + 1, blocks - 1))).alias("block")).withColumns({
            "from_word": F.greatest(edge(F.col("block")) - F.col("start"), F.lit(0)),
            "to_word": F.least(F.when(F.col("block") == blocks - 1, size).otherwise(edge(F.col("block") + 1))
                               - F.col("start"), F.col("size"))}).where("from_word < to_word")
    # The draws come from a few rows, so Spark would take them for a small table and broadcast them.
    mixed = draw_blocks(sources, shard_blocks, seed).hint("merge").join(
        pieces.select("doc_id", "version", "twin", "source_no", "block", "from_word", "to_word"), ["source_no", "block"])
    return placed.select("doc_id", "version", "twin", "source", "size", "source_size", "target"), mixed


def _by_document(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on doc_id, which may be null, version and twin.

    The numbers of twins are compared by their difference, so that Spark deals
    rows by doc_id and version only, as they were dealt to number them.
    """
    other = found.withColumnsRenamed({"doc_id": "_doc_id", "version": "_version", "twin": "_twin"})
    same = F.expr("doc_id <=> _doc_id AND version = _version AND twin - _twin = 0")
    return rows.join(other, same, how).drop("_doc_id", "_version", "_twin")


def words_taken(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """Add ``taken`` to the documents: how many of their words the mix has, repeats counted."""
    taken = mixed.groupBy("doc_id", "version", "twin").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return _by_document(documents, taken, "left").withColumn(
        "taken", F.coalesce("taken", F.lit(0).cast("bigint"))).drop("version", "twin")


def mixed_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as the mix has them, with all their columns.

    A document comes once for each time it was taken, up to three rows; a text
    of which only some blocks were taken is cut to their words. The blanks
    after a word stay with it.
    """
    cuts = mixed.groupBy("doc_id", "version", "twin", "from_word", "to_word").agg(F.count("*").alias("n")).select(
        "doc_id", "version", "twin", F.struct("from_word", "to_word").alias("cut"),
        F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
    copies = cuts.groupBy("doc_id", "version", "twin", "copy").agg(
        F.array_sort(F.collect_list("cut")).alias("_cuts")).drop("copy")
    words = F.regexp_extract_all("text", F.lit(rf"^\s*{WORD}[\x20\x09-\x0D]*|{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    taken = F.aggregate("_cuts", F.lit(0).cast("bigint"), lambda n, c: n + c["to_word"] - c["from_word"])

    def cut(words):
        return F.array_join(F.flatten(F.transform("_cuts", lambda c: F.slice(
            words, c["from_word"].cast("int") + 1, (c["to_word"] - c["from_word"]).cast("int")))), "")

    # As the one element of an array, a text's words are split once and not for each cut.
    part = F.transform(F.array(words), cut)[0]
    own = docs.select(*(F.col(c).alias(f"_own_{i}") for i, c in enumerate(docs.columns)), "doc_id", "text",
                      _version(docs).alias("version"))
    numbered = own.withColumn("twin", F.row_number().over(Window.partitionBy("doc_id", "version").orderBy(F.lit(0))))
    found = _by_document(numbered, copies, "inner").withColumn(
        "text", F.when(taken < count_words("text"), part).otherwise(F.col("text")))
    return found.select(*(F.col("text" if c == "text" else f"_own_{i}").alias(c) for i, c in enumerate(docs.columns)))
