"""Byte-level BPE encoding of whole documents, and decoding.

Long texts are cut into overlapping chunks that tasks split into pre-tokens
independently. Where the splits of two neighbours agree on a boundary they
agree on everything after it, so the chunks are stitched there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F

# How the vocabulary splits a text into pre-tokens: contractions, words, numbers, symbols, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 1 << 10


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content: a line with a base64 token and its id for each token."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The tokenizer of a rank file; each Python worker builds it once."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=table, special_tokens={})


def _ids(tokens: list[int]) -> bytes:
    return np.array(tokens, "<u4").tobytes()


def stitch(chunks: list[tuple[str, np.ndarray, np.ndarray, bytes]], step: int) -> bytes | None:
    """Token ids of a whole text from those of its overlapping chunks.

    Each chunk gives its text, the start of every pre-token, how many tokens
    the chunk has before each, and its ids. Returns None if two neighbours
    share no boundary in their overlap, as in a run of letters longer than it.
    """
    out, begin = [], 0
    for k, (_, starts, before, ids) in enumerate(chunks):
        if k + 1 == len(chunks):
            out.append(ids[4 * int(before[begin]):] if len(before) else b"")
            break
        after = chunks[k + 1][1]
        shared = np.intersect1d(starts[begin:], after + step)
        if not len(shared):
            return None
        end = int(np.searchsorted(starts, shared[0]))
        out.append(ids[4 * int(before[begin]):4 * int(before[end])])
        begin = int(np.searchsorted(after, shared[0] - step))
    return b"".join(out)


def encode(docs: DataFrame, ranks: bytes, chunk_chars: int = CHUNK_CHARS,
           overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Encode every whole text; ids equal those of encoding it in one piece.

    Reads ``doc_id`` and ``text`` (null counts as empty). No string is treated
    as a special token. Returns doc_id and ids (little-endian unsigned 32-bit
    numbers) for every input row, repeated rows included.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file: fixed size
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(table.value)
        for batch in batches:
            ids = [_ids(tokenizer.encode_ordinary(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, pattern = encoding(table.value), regex.compile(SPLIT)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = [(m.start(), tokenizer.encode_ordinary(m.group())) for m in pattern.finditer(text)]
                before = np.cumsum([0, *(len(ids) for _, ids in found)])[:-1]
                rows.append((np.array([at for at, _ in found], np.int64), before,
                             _ids([i for _, ids in found for i in ids])))
            yield batch.assign(starts=[r[0] for r in rows], before=[r[1] for r in rows], ids=[r[2] for r in rows])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        copies = int((group["chunk"] == 0).sum())
        group = group.drop_duplicates("chunk").sort_values("chunk")
        parts = list(zip(group["text"], group["starts"], group["before"], group["ids"]))
        ids = stitch(parts, chunk_chars)
        if ids is None:
            text = "".join(t[:chunk_chars] for t in group["text"])
            ids = _ids(encoding(table.value).encode_ordinary(text))
        return pd.DataFrame({"doc_id": [group["doc_id"].iloc[0]] * copies, "ids": [ids] * copies})

    size = F.length("text")
    short = texts.where(size <= chunk_chars).mapInArrow(whole, "doc_id bigint, ids binary")
    chunks = texts.where(size > chunk_chars).select(
        "doc_id", F.xxhash64("text").alias("version"), "text",
        F.explode(F.sequence(F.lit(0), F.floor((size - 1) / chunk_chars).cast("int"))).alias("chunk")).select(
        "doc_id", "version", "chunk",
        F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars + overlap_chars)).alias("text"))
    long = chunks.repartition("doc_id", "version", "chunk").mapInPandas(
        split, "doc_id bigint, version bigint, chunk int, text string, "
               "starts array<bigint>, before array<bigint>, ids binary")
    return short.union(long.groupBy("doc_id", "version").applyInPandas(join, "doc_id bigint, ids binary"))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Turn ids back into the bytes of the text: the tokens' own bytes in a row.

    Adds the column ``bytes``, since a list of ids needn't end on a whole
    character.
    """
    table = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(table.value)
        for batch in batches:
            texts = [tokenizer.decode_bytes(np.frombuffer(ids, "<u4").tolist())
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "bytes"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(run, f"{schema}, bytes binary")
