"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The search for that entry uses sums: the squared difference of two parts'
component sums, divided by their length, never exceeds their squared distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from forumtone.llm.common import whole_vectors


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each part; of equally near ones, the first.

    Entries are sorted by their component sums. The search starts at a part's
    own sum and moves outwards, always to the closer sum, until the squared gap
    over the number of components is more than the best distance so far.
    """
    width = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], parts.sum(axis=1)
    far = 1 << 31  # the gap beyond the first and last entry: more than any other
    right = np.searchsorted(sums, own)
    left = right - 1
    number = np.full(len(parts), len(entries))
    best = np.full(len(parts), (1 << 62) // width - 1)
    searching = np.arange(len(parts))
    while len(searching):
        below, above = left[searching], right[searching]
        to_left = np.where(below >= 0, own[searching] - sums[below], far)
        to_right = np.where(above < len(sums), sums[np.minimum(above, len(sums) - 1)] - own[searching], far)
        gap = np.minimum(to_left, to_right)
        near = gap * gap <= width * best[searching]
        searching, goes_left = searching[near], (to_left <= to_right)[near]
        entry = order[np.where(goes_left, left[searching], right[searching])]
        left[searching] -= goes_left
        right[searching] += ~goes_left
        distance = ((parts[searching] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[searching]) | ((distance == best[searching]) & (entry < number[searching]))
        best[searching[better]], number[searching[better]] = distance[better], entry[better]
    return number, best


def _parts(batch: pa.RecordBatch, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The vectors of a batch, cut like the codebooks."""
    widths = [book.shape[1] for book in codebooks]
    vectors = batch.column("vector").flatten().to_numpy().reshape(-1, sum(widths))
    return np.split(vectors, np.cumsum(widths)[:-1], axis=1)


def train(vectors: DataFrame, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """Codebooks for each part position, from rows (id, vector) of whole numbers and one length.

    They start as the parts of the vectors with the smallest ids. In each round
    every entry moves to the mean, rounded down, of the parts nearest to it; an
    entry without parts stays. A task hands on one sum for each entry.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = np.array_split(np.array([row["vector"] for row in first], np.int64), parts, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = [np.zeros_like(book) for book in codebooks], np.zeros((parts, len(first)), np.int64)
        for batch in batches:
            for k, own in enumerate(_parts(batch, codebooks)):
                number, _ = nearest_entries(own, codebooks[k])
                np.add.at(totals[k], number, own)
                counts[k] += np.bincount(number, minlength=len(first))
        for k, total in enumerate(totals):
            entry, place = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, k)), pa.array(entry), pa.array(place), pa.array(
                total.ravel()), pa.array(counts[k][entry])], ["part", "entry", "place", "total", "n"])

    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(run, "part bigint, entry bigint, place bigint, total bigint, n bigint")
        moved = [book.copy() for book in codebooks]
        for row in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            if row["n"]:
                moved[row["part"]][row["entry"], row["place"]] = row["total"] // row["n"]
        codebooks = moved
    return codebooks


def encode(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Add ``code``, one byte for each part, and ``error``, its summed squared distances; drops ``vector``."""
    others = [name for name in vectors.columns if name != "vector"]
    schema = ", ".join(f"`{name}` {vectors.schema[name].dataType.simpleString()}" for name in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(own, book) for own, book in zip(_parts(batch, codebooks), codebooks)]
            codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in others), pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found), pa.int64())], [*others, "code", "error"])

    return vectors.select(*others, "vector").mapInArrow(run, f"{schema}, code binary, error bigint")


def compress(table: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
             scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn codebooks from all vectors of a table and encode each of them.

    Reads vec_id, label and embedding. Components x count as floor(scale * x);
    vectors that ``whole_vectors`` leaves out get no row, nor do those whose
    length differs from that of the smallest vec_id's. Repeated rows each count
    and get the same code; with fewer vectors than entries, books are shorter.
    Returns the codes (vec_id, label, code, error), and the codebooks: for each
    part an array of entries, up to 256 of them.
    """
    vectors = whole_vectors(table.select("vec_id", "label", "embedding"), "embedding", scale).select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector").alias("size")).first()
    if first is None:
        return vectors.select(F.col("id").alias("vec_id"), "label", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")), []
    vectors = vectors.where(F.size("vector") == first["size"])
    codebooks = train(vectors.select("id", "vector"), min(parts, first["size"]), entries, rounds)
    return encode(vectors, codebooks).withColumnRenamed("id", "vec_id"), codebooks
