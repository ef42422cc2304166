"""Near-duplicate groups by SimHash fingerprints and the pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from forumtone.llm.common import components, lookup, stored

# Hashes whose bits are counted at once: bounds the memory that a very long text takes.
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 majority bits over the XXH64 hashes of a text's word shingles; 0 without words.

    A text with fewer words than a shingle is one shingle as a whole.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[start:start + _BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) with the fingerprint as a signed 64-bit number; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(fps, np.uint64).view(np.int64))], ["doc_id", "fp"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, fp bigint")


def _mask(bits) -> int:
    """A signed 64-bit number with the given bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _segments(max_bits: int) -> list[range]:
    cuts = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:])]


def _buckets(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every row once for each ``meet``, a set of bit places, with its ``bits`` there.

    A set is the segment that a chain of segments begins at, ``start``, and one half of the next.
    """
    segments, meets = _segments(max_bits), []
    for start, first in enumerate(segments):
        second = segments[(start + 1) % len(segments)] if max_bits else []
        for half in ([second[:len(second) // 2], second[len(second) // 2:]] if second else [[]]):
            meets.append(F.struct(F.lit(start).alias("start"), F.lit(len(meets)).alias("meet"),
                                  F.col("fp").bitwiseAND(F.lit(_mask([*first, *half]))).alias("bits")))
    return prints.select("*", F.explode(F.array(*meets)).alias("k")).select(*prints.columns, "k.*")


def _close(a: str, b: str, max_bits: int) -> Column:
    """Whether two fingerprints of a bucket keep every prefix of its chain within its share of ``max_bits``."""
    segments, differs, close = _segments(max_bits), F.col(a).bitwiseXOR(F.col(b)), F.lit(True)
    for length in range(2, len(segments) + 1):
        chains = [(segments[i:] + segments[:i])[:length] for i in range(len(segments))]
        masks = F.array(*(F.lit(_mask([b for s in chain for b in s])) for chain in chains))
        close &= F.bit_count(differs.bitwiseAND(F.get(masks, F.col("start")))) <= length * max_bits // len(segments)
    return close


def first_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between fingerprints and the smallest ``id`` of each bucket they are in, where close."""
    buckets = _buckets(prints.select("id", "fp"), max_bits)
    firsts = buckets.groupBy("meet", "bits").agg(F.min("id").alias("b"), F.min_by("fp", "id").alias("fb"))
    return lookup(buckets, firsts, "meet", "bits").where(_close("fp", "fb", max_bits)).select(F.col("id").alias("a"), "b")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of groups with fingerprints that differ in ``max_bits`` bits or fewer.

    ``prints`` holds each fingerprint ``fp`` once, with its ``group``. The 64
    bits form a ring of ``max_bits + 1`` segments. If two fingerprints differ in no
    more than ``max_bits`` bits, some chain of consecutive segments keeps every
    prefix within its proportional share of that budget: no difference in the
    first segment, one at most in the first two, and so on. So the first
    segment and one half of the second are equal, which is what pairs meet on;
    the longer prefixes then rule pairs out before the full distance does.

    Members of a bucket's largest group are compared with those of its other
    groups only, so the work on one large group grows with its size, not the square.
    """
    buckets = _buckets(prints.select("group", "fp"), max_bits)
    largest = buckets.groupBy("meet", "bits", "group").agg(F.count("*").alias("n")).groupBy("meet", "bits").agg(
        F.max_by("group", "n").alias("largest"))
    left = lookup(buckets, largest, "meet", "bits").where("group <> largest").select(
        "start", "meet", "bits", F.col("group").alias("a"), F.col("fp").alias("fa"))
    right = buckets.select("meet", "bits", F.col("group").alias("b"), F.col("fp").alias("fb"))
    return left.join(right, ["meet", "bits"]).where("a <> b").where(_close("fa", "fb", max_bits)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` bits or fewer.

    Reads ``doc_id`` and whole ``text`` (null counts as empty). Texts without
    words share fingerprint zero. Returns a row per input row: doc_id,
    fingerprint (16 hex digits) and component_id, the smallest doc_id of the
    group.
    """
    prints = stored(fingerprints(docs, shingle_words))
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id")))
    # Most members of a dense group are close to a few of them; other pairs only matter between the groups so found.
    for own, links in (("id", first_links), ("group", close_pairs)):
        found = components(links(classes, max_bits)).withColumnRenamed("node", own)
        classes = stored(classes.join(found, own, "left").select("id", "fp", F.coalesce("component", own).alias("group")))
    classes = classes.select("fp", F.col("group").alias("component_id"))
    return lookup(prints, classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents that are the first of their group, with all their columns.

    Rows that share a doc_id count as one document, of which one row stays.
    Rows without one stay, but for exact repeats.
    """
    later = near_copies(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return docs.join(later, "doc_id", "left_anti").withColumn("_unnamed", unnamed).dropDuplicates(
        ["doc_id", "_unnamed"]).select(*docs.columns)
