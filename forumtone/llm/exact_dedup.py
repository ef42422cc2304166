"""Exact deduplication of documents through recipes of content-defined chunks.

Each text is cut where its own content says so, and every chunk becomes a
64-bit identifier. Documents are then compared as ordered lists of identifiers,
so a long text is read once and never moves between executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from forumtone.llm.common import lookup, stored

# A chunk ends where the rolling hash of the last 32 bytes has 12 zero bits:
# 4 KiB on average, never under 1 KiB nor over 64 KiB.
LEAST_BYTES, MOST_BYTES, CUT_BITS = 1 << 10, 1 << 16, 12

# One pseudorandom 32-bit value for each byte value.
_GEAR = ((np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def cut_candidates(data: bytes) -> np.ndarray:
    """Positions after which the rolling hash of the last 32 bytes allows a cut."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        older = h[:-width] << np.uint32(width)
        h[width:] += older
    return np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + 1


def chunk_ends(data: bytes) -> list[int]:
    """End positions of the chunks of one text; equal texts are cut alike."""
    size = len(data)
    if size <= LEAST_BYTES:
        return [size] if size else []
    cuts, ends, start = cut_candidates(data), [], 0
    while size - start > LEAST_BYTES:
        k = np.searchsorted(cuts, start + LEAST_BYTES)
        end = min(int(cuts[k]) if k < len(cuts) else size, start + MOST_BYTES, size)
        ends.append(end)
        start = end
    if start < size:
        ends.append(size)
    return ends


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, chunks, checks = [], [], []
        for text in batch.column("text").to_pylist():
            data = text.lower()  # of bytes: A-Z only
            texts.append(hashlib.sha256(data).hexdigest())
            start, digest = 0, b""
            for end in chunk_ends(data):
                digest += hashlib.sha256(data[start:end]).digest()[:16]
                start = end
            pairs = np.frombuffer(digest, "<i8").reshape(-1, 2)
            chunks.append(pairs[:, 0])
            checks.append(pairs[:, 1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts), pa.array(chunks, pa.list_(pa.int64())),
             pa.array(checks, pa.list_(pa.int64()))], ["doc_id", "text_sha256", "chunks", "checks"])


def exact_copies(docs: DataFrame) -> DataFrame:
    """Find groups of equal texts; the row with the largest doc_id of a group stays.

    Texts are equal when they match after lower-casing A-Z; a null text counts
    as empty. Reads ``doc_id`` and ``text`` only. Rows that repeat a doc_id are
    counted singly and kept or dropped together. A null doc_id stays only in a
    group that has no other.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    recipes = stored(texts.mapInArrow(
        _recipes, "doc_id bigint, text_sha256 string, chunks array<bigint>, checks array<bigint>"))

    # An identifier is good if all chunks that carry it agree in the rest of
    # their digest. Documents with any other are compared by both halves.
    parts = recipes.select("doc_id", F.explode(F.arrays_zip("chunks", "checks")).alias("c")).select(
        "doc_id", F.col("c.chunks").alias("chunk"), F.col("c.checks").alias("check"))
    unclear = parts.groupBy("chunk").agg(F.min("check").alias("a"), F.max("check").alias("b")).where("a <> b")
    doubtful = lookup(parts.select("doc_id", "chunk"), unclear.select("chunk"), "chunk").select(
        "doc_id", F.lit(True).alias("doubtful")).distinct()
    listed = recipes.join(doubtful, "doc_id", "left").select(
        "doc_id", "text_sha256",
        F.when(F.col("doubtful"), F.concat("chunks", "checks")).otherwise(F.col("chunks")).alias("recipe"))

    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return lookup(listed, groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
