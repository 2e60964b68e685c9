"""Preparation of a document collection for model training, as a chain of stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before it kept, and
the folder that holds the other tables. Its result is written as Parquet and read back, so
the next stage starts from files. All stages but the last return the columns of ``docs``.

Rows may hold nulls in any column. A null or empty text is clean, so it stays until the last
stage, where it takes up one token. Of rows repeated with id and text one stays. Columns
beyond ``doc_id`` and ``text`` are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrid.llm import decontamination, near_duplicates, packing, repeated_passages, toxicity
from tallygrid.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a classifier fitted to the ``labels`` table takes for harmless."""
    return toxicity.without_toxic(docs, toxicity.fit_on_tables(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut what a document repeats from documents with smaller ids."""
    return repeated_passages.without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no item of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all remaining documents in sequences of equal length."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` table below ``folder`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
