"""Removal of passages that repeat across documents, by winnowed line fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from forumtone.llm.common import count_words, lookup, stored

# A line's place: documents in the order of their ids, rows that share an id by text.
PLACE = ("doc_id", "version", "line")


def line_table(docs: DataFrame) -> DataFrame:
    """A row per line with words: its place, content hash, and the words up to its end.

    Rows that repeat both id and text count as one document.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n"))).select(
        "doc_id", "version", F.col("pos").alias("line"), F.xxhash64("col").alias("hash"),
        count_words("col").alias("words")).where("words > 0")
    lines = lines.repartition("doc_id", "version").dropDuplicates([*PLACE])
    so_far = Window.partitionBy("doc_id", "version").orderBy("line")
    return lines.withColumn("at", F.sum("words").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Places of all lines in runs of ``min_words`` words or more that occur earlier too.

    The window of a line is the shortest run of lines ending there that has at
    least ``min_words`` words. The line with the least hash of each window is
    a fingerprint, so any two equal runs of that length share one. Only around
    fingerprints found in several places are the windows themselves compared;
    overlapping repeated windows extend a match in both directions as far as
    the lines stay equal. A window that overlaps its own first place isn't a
    later copy of it.
    """
    lines = stored(line_table(docs))
    document = Window.partitionBy("doc_id", "version").orderBy("at")
    window = document.rangeBetween(-(min_words - 1), 0)

    picked = lines.select("doc_id", "version", F.min(F.struct("hash", "line")).over(window).alias("least")).select(
        "doc_id", "version", "least.*").distinct()
    shared = picked.groupBy("hash").agg(F.count("*").alias("places")).where("places > 1").select("hash")
    anchors = lookup(picked, shared, "hash").select(*PLACE, F.lit(True).alias("anchor"))

    runs = lines.join(anchors, [*PLACE], "left").select(
        *PLACE, F.collect_list("hash").over(window).alias("run"), F.sum("words").over(window).alias("run_words"),
        F.min("line").over(window).alias("first_line"), F.count("anchor").over(window).alias("anchors")).where(
        (F.col("run_words") >= min_words) & (F.col("anchors") > 0))
    runs = runs.select(*PLACE, "first_line", F.xxhash64("run").alias("run"))
    first = runs.groupBy("run").agg(F.min(F.struct(*PLACE)).alias("first"))
    elsewhere = ~F.expr("doc_id <=> first.doc_id AND version = first.version") | (F.col("first_line") > F.col("first.line"))
    later = lookup(runs, first, "run").where(elsewhere)
    return later.select("doc_id", "version", F.explode(F.sequence("first_line", "line")).alias("line")).distinct()


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete every later copy of a passage of ``min_words`` words or more.

    A passage is a run of whole lines, blank ones between them ignored; its
    first copy stays, in the order of doc_id. Shorter repeated lines stay.
    All columns and rows are kept: only ``text`` changes, and a text that was
    all copied ends up empty. A null text stays null, and rows without a doc_id
    stay as they are. Adds ``lines_removed``.
    """
    gone = repeated_lines(docs.where("text IS NOT NULL").select("doc_id", "text"), min_words)
    gone = gone.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list("line")).alias("_gone"))
    marked = docs.drop("lines_removed").withColumn("version_", F.xxhash64("text")).join(
        gone.withColumnRenamed("version", "version_"), ["doc_id", "version_"], "left")

    def rest(lines):
        """The stretches of lines between those that go."""
        edges = F.concat(F.array(F.lit(-1)), "_gone", F.array(F.size(lines)))
        gaps = F.zip_with(edges, F.slice(edges, 2, F.size("_gone") + 1), lambda a, b: F.struct(
            (a + 2).alias("start"), (b - a - 1).alias("n")))
        return F.array_join(F.flatten(F.transform(F.filter(gaps, lambda gap: gap["n"] > 0), lambda gap: F.slice(
            lines, gap["start"], gap["n"]))), "\n")

    # As the one element of an array, a text's lines are split once and not for each stretch.
    kept = F.transform(F.array(F.split("text", "\n")), rest)[0]
    return marked.withColumns({
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept),
        "lines_removed": F.coalesce(F.size("_gone"), F.lit(0)),
    }).select(*(c for c in docs.columns if c != "lines_removed"), "lines_removed")
