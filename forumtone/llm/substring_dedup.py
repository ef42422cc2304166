"""Removal of word sequences that repeat anywhere in a corpus, by suffix automata.

Hashes only pick and place the candidates. One copy of every sequence that
seems to repeat goes to a reference shard. Each shard's suffix automaton then
reads the texts that may share something with it, word by word, and tells how
long a match ends at each word.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from forumtone.llm.common import lookup, saved

# Words of a gram, the unit by which equal windows find each other.
GRAM = 12

# Words of a reference shard, of one stretch of a text in it, and of the texts that one task reads against it.
SHARD, STRETCH, READ = 50_000, 20_000, 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class SuffixAutomaton:
    """All word sequences of a text: a state for each set of places where sequences end."""

    def __init__(self, words: list) -> None:
        self.next, self.link, self.length, self.end = [{}], [-1], [0], [-1]
        last = 0
        for place, word in enumerate(words):
            new = self._state({}, 0, self.length[last] + 1, place)
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                known = self.next[at][word]
                if self.length[known] > self.length[at] + 1:
                    copy = self._state(dict(self.next[known]), self.link[known], self.length[at] + 1, self.end[known])
                    self.link[known] = copy
                    while at >= 0 and self.next[at].get(word) == known:
                        self.next[at][word] = copy
                        at = self.link[at]
                    known = copy
                self.link[new] = known
            last = new

    def _state(self, following: dict, link: int, length: int, end: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.end.append(end)
        return len(self.next) - 1

    def matches(self, words: list, least: int) -> Iterator[tuple[int, int, int]]:
        """Maximal matches of ``least`` words or more: where they start, where in the automaton's text, and their length."""
        following, link, state, length = self.next, self.link, 0, 0
        for i, word in enumerate(words):
            to = following[state].get(word)
            if to is None:
                if length >= least:
                    yield i - length, self.end[state] + 1 - length, length
                while to is None and state:
                    state = link[state]
                    to = following[state].get(word)
                length = self.length[state]
                if to is None:
                    continue
            state = to
            length += 1
        if length >= least:
            yield len(words) - length, self.end[state] + 1 - length, length


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64), dtype=np.uint64)


def _hashes(words: list[bytes], length: int) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(own * _powers(_BASE, len(own)), dtype=np.uint64)])
    # The inverse powers take a run's place out of its sum, so that equal runs get equal hashes.
    return (sums[length:] - sums[:-length]) * _powers(_INVERSE, len(sums) - length)


def marks(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The gram with the least hash in every window of words: its hash and place."""
    grams = _hashes(words, GRAM)
    place = np.lib.stride_tricks.sliding_window_view(grams, window - GRAM + 1).argmin(axis=1) + np.arange(len(words) - window + 1)
    return grams[place].view(np.int64), place


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").split()  # bytes split at the ASCII blanks only


def find_marks(texts: DataFrame, window: int) -> DataFrame:
    """Every mark of every text: doc_id, version, mark and its place ``at``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, places = [], [], []
            for row, text in enumerate(batch.column("text")):
                words = _words(text.as_py())
                if len(words) >= window:
                    mark, place = marks(words, window)
                    place, first = np.unique(place, return_index=True)
                    rows.append(np.full(len(place), row))
                    found.append(mark[first])
                    places.append(place)
            if rows:
                own = batch.select(["doc_id", "version"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.concatenate(found)), pa.array(
                    np.concatenate(places), pa.int32())], ["doc_id", "version", "mark", "at"])

    return texts.mapInArrow(run, "doc_id bigint, version bigint, mark bigint, at int")


def _digest(words: list[bytes]) -> str:
    return sha256(b" ".join(words)).hexdigest()


def _measured(texts: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``kept_sha256`` of whole texts; a text without shared marks isn't needed any more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_words(text.as_py()) for text in batch.column("text")]
            shared = batch.column("marks").is_valid()
            kept = pa.compute.if_else(shared, batch.column("text"), pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), kept, batch.column("marks"), pa.array(map(len, words), pa.int64()),
                 pa.array(map(_digest, words), pa.string())], ["doc_id", "text", "marks", "n_words", "kept_sha256"])

    return texts.select("doc_id", "text", "marks").mapInArrow(
        run, "doc_id bigint, text binary, marks array<struct<at: int, mark: bigint>>, n_words bigint, kept_sha256 string")


def _windows(candidates: DataFrame, window: int) -> DataFrame:
    """The windows around shared marks: ``hash``, ``mark``, ``doc`` and where they ``start``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, own in zip(*(batch.column(c) for c in ("doc", "text", "marks"))):
                words = _words(text.as_py())
                mark, place = marks(words, window)
                start = np.flatnonzero(np.isin(place, own.values.field("at").to_numpy()))
                hashes = _hashes(words, window)[start].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(mark[start]), pa.array(np.full(
                    len(start), doc.as_py())), pa.array(start, pa.int32())], ["hash", "mark", "doc", "start"])

    return candidates.select("doc", "text", "marks").mapInArrow(run, "hash bigint, mark bigint, doc bigint, start int")


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """Cut texts into what a reading task gets: reference stretches, and those to be read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, out = _words(row["text"]), []
                for to_read in row["read"]:
                    # The windows around a mark reach from the one that ends with it to the one that starts with it.
                    around = [(max(at - window + GRAM, 0), at + window) for at in to_read["places"]]
                    out += [(to_read["shard"], to_read["task"], False, start, words[start:end]) for start, end in joined(around)]
                for given in row["given"] or []:
                    starts = np.unique(given["starts"])
                    for run_ in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                        own = words[run_[0]:run_[-1] + window]
                        out += [(given["shard"], task, True, int(run_[0]), own) for task in range(given["tasks"])]
                yield pa.RecordBatch.from_pylist([
                    {"shard": shard, "task": task, "given": given, "doc": row["doc"], "start": start, "text": b" ".join(own)}
                    for shard, task, given, start, own in out], _PIECE)

    return texts.select("doc", "text", "read", "given").mapInArrow(
        run, "shard bigint, task bigint, given boolean, doc bigint, start bigint, text binary")


_PIECE = pa.schema([("shard", pa.int64()), ("task", pa.int64()), ("given", pa.bool_()), ("doc", pa.int64()),
                    ("start", pa.int64()), ("text", pa.binary())])


def joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges (start, end) in order, overlapping and touching ones made one."""
    out = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _read(pieces: DataFrame, window: int) -> DataFrame:
    """Ranges of words that match a reference stretch at another place, on both sides: doc, start, end."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        given, found = rows[rows["given"]], {}
        docs, starts = given["doc"].tolist(), given["start"].tolist()
        words, begins = [], []
        for text in given["text"]:
            begins.append(len(words))
            words += [*text.split(), len(words)]  # a number parts the stretches: no text holds one
        automaton = SuffixAutomaton(words)
        for doc, start, text in rows.loc[~rows["given"], ["doc", "start", "text"]].itertuples(index=False):
            for here, there, length in automaton.matches(text.split(), window):
                k = bisect_right(begins, there) - 1
                other, at = docs[k], starts[k] + there - begins[k]
                if (other, at) != (doc, start + here):
                    found.setdefault(doc, set()).add((start + here, start + here + length))
                    found.setdefault(other, set()).add((at, at + length))
        return pd.DataFrame([(doc, *r) for doc, ranges in found.items() for r in joined(ranges)], columns=["doc", "start", "end"])

    return pieces.groupBy("shard", "task").applyInPandas(run, "doc bigint, start bigint, end bigint")


def _cut(texts: DataFrame) -> DataFrame:
    """Remove the found ranges from texts: adds ``n_removed``, ``kept`` and its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                words = _words(text.as_py())
                stays = np.ones(len(words), bool)
                for r in ranges.as_py():
                    stays[r["start"]:r["end"]] = False
                removed.append(len(words) - int(stays.sum()))
                kept.append([words[i] for i in np.flatnonzero(stays)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(
                map(_digest, kept), pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return texts.select("doc_id", "n_words", "text", "ranges").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts anywhere else.

    Words are separated by ASCII blanks and compared exactly; all copies go,
    the first included. Null texts have no words. Repeated rows are places of
    their own, so long texts in them go whole; rows may lack a doc_id.

    Returns a row per input row: doc_id, n_words, n_removed and kept_sha256,
    the digest of the words left, joined by one space.

    A removed range always matched word by word. Two different runs with one
    64-bit hash could hide a repetition of one of them.
    """
    if window < GRAM:
        raise ValueError(f"a window has {GRAM} words at least")
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))

    # Texts that share marks, with these marks; the others are done.
    every = saved(find_marks(texts, window), "marks")
    shared = every.groupBy("mark").agg(F.count("*").alias("places")).where("places > 1").select("mark")
    own = lookup(every, shared, "mark").groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("at", "mark")).alias("marks")).toDF("_doc_id", "_version", "marks")
    measured = saved(_measured(texts.join(own, F.expr("doc_id <=> _doc_id AND version = _version"), "left")).withColumn(
        "doc", F.monotonically_increasing_id()), "texts")
    candidates = measured.where("marks IS NOT NULL")

    # One copy of each window that seems to repeat goes to a shard, with its neighbours in the text.
    repeated = saved(_windows(candidates, window).groupBy("hash").agg(
        F.count("*").alias("places"), F.min("mark").alias("mark"), F.min("doc").alias("doc"),
        F.min_by("start", "doc").alias("start")).where("places > 1").drop("hash", "places"), "windows")
    shards = repeated.count() // SHARD + 1
    # All windows around one mark share a shard, so a text reads one shard for each mark. Only those of a mark with
    # more windows than a shard holds are spread, by the text they come from.
    homes = repeated.groupBy("mark").agg(F.min("doc").alias("home"), F.min_by("start", "doc").alias("home_start"),
                                         F.ceil(F.count("*") / SHARD).alias("parts"))
    placed = lookup(repeated, homes, "mark").withColumn("shard", F.pmod(F.xxhash64(
        "home", F.floor(F.col("home_start") / STRETCH), F.pmod(F.xxhash64("doc"), F.col("parts"))), F.lit(shards))).select(
        "mark", "doc", "start", "shard")

    # A text reads the shards that hold a window around one of its marks.
    hits = candidates.select("doc", F.inline("marks"))
    reads = lookup(hits, placed.select("mark", "shard").distinct(), "mark").groupBy("doc", "shard").agg(
        F.collect_list("at").alias("places"))
    # Marks lie about half a window's grams apart.
    tasks = reads.groupBy("shard").agg(F.ceil(F.sum(F.size("places")) * (window - GRAM + 2) / 2 / READ).alias("tasks"))
    read = lookup(reads, tasks, "shard").select("doc", F.struct(
        "shard", F.pmod(F.xxhash64("doc"), F.col("tasks")).alias("task"), "places").alias("read")).groupBy("doc").agg(
        F.collect_list("read").alias("read"))
    given = lookup(placed.groupBy("doc", "shard").agg(F.collect_list("start").alias("starts")), tasks, "shard").groupBy("doc").agg(
        F.collect_list(F.struct("shard", "tasks", "starts")).alias("given"))
    pieces = _pieces(candidates.join(read, "doc").join(given, "doc", "left"), window)
    ranges = _read(pieces, window).distinct().groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    found = measured.join(saved(ranges, "ranges"), "doc", "left")
    whole = found.where("ranges IS NULL").select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "kept_sha256")
    return whole.union(_cut(found.where("ranges IS NOT NULL")))
