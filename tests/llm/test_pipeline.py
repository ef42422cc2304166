"""The job from documents to tokens, on odd and on empty tables. All texts are made up for the test."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from forumtone.llm import byte_bpe
from odd_rows import ODD, PASSAGE

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def tables(spark, docs, labels):
    folder = tempfile.mkdtemp(prefix="forumtone-pipeline-")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_documents_become_tokens(spark, kind):
    docs = [(i, t, None, "a" if i % 2 else None, len(t or "")) for i, t in ODD if i != 5]
    docs += [(20 + i, " ".join(f"own{i}x{k}" for k in range(80)), "en", "b", 0) for i in range(12)] + [(40, PASSAGE + " more", "en", "a", 0)]
    folder = tables(spark, docs if kind == "odd" else [], [])
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = rows.columns, stage(spark, rows, folder)
        assert rows.columns == before, name
    found = corpus_pipeline.run(spark, folder).collect()
    if kind == "empty":
        assert not found
        return
    whole = byte_bpe.encoding(byte_bpe.read_ranks())
    kept = {r.doc_id for r in found}
    assert kept & set(range(20, 32)) and len(kept & {7, 40}) < 3
    # Every token sequence decodes, and no text says more than its document did.
    texts = {i: t or "" for i, t, *_ in docs}
    for r in found:
        ids = memoryview(bytes(r.ids)).cast("I").tolist()
        assert len(ids) == r.n_tokens and set(whole.decode(ids).split()) <= set(texts[r.doc_id].split())
