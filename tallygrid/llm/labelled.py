"""Bounded samples of labelled texts, on which classifiers are fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> pa.Table:
    """``text`` and ``label`` of at most ``size`` documents of ``docs(doc_id, text)``.

    Documents are drawn by a hash of their id, so the same tables give the same sample.
    Null ids and labels in ``labels(doc_id, label)`` are passed over; of several labels of
    one document the largest counts. A null text is empty.
    """
    chosen = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(size).select("text", "label").toArrow()
