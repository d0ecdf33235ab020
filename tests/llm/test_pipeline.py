"""The pipeline's stages, one after the other, over a small folder with odd rows."""

from __future__ import annotations

import corpus_pipeline
from shopstar.tables import read_table


def test_stages_keep_the_columns_and_pack_every_document(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, odd_dir), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] == counts[-2] > 0.5 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_an_empty_table_passes_every_stage(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, odd_dir), name)
    assert docs.count() == 0
