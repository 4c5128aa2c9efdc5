"""Prepares a document table for language-model training, stage by stage.

Each stage takes what the one before it kept, and its result is written to the
shared folder before the next stage reads it, so a lost executor costs no more than
its own tasks. ``run`` applies all stages to the documents of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm import exact_copies, mixing, near_copies, packing, toxicity
from halfstar.llm.common import read_parquet
from halfstar.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that a model trained on the labelled ones finds toxic."""
    return toxicity.drop_toxic(docs, read_parquet(spark, data_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of all texts that are equal but for white space."""
    return exact_copies.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of fixed length, similar documents side by side."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_parquet(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
