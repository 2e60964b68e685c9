"""The vector range join against all pairs, and the stages of the pipeline in order."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tallygrid.llm.embedding_duplicates import embedding_duplicates


def test_vector_links_equal_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 8))
    vectors = [centres[i % 12] + random.normal(size=8) * random.choice([0.02, 0.1, 0.6]) for i in range(300)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 8, 0), (303, [float("nan")] * 8, 0), (304, [None] * 8, 0), (305, rows[1][1], None)]
    found = {r.vec_id: r for r in embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=40).collect()}
    used = [r for r in rows if r[0] <= 300]
    unit = np.array([r[1] for r in used])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in used])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, True)
    component = np.arange(len(used))
    for _ in used:
        component = np.where(near, component, len(used)).min(1)
    for i in range(len(used)):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum() - 1, component[i])
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(301, 306))


def test_stages_keep_columns_and_only_remove(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, docs, small), "stage")
        assert left.columns == docs.columns
        assert 0 < left.count() <= docs.count(), name
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()
