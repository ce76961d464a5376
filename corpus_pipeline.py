"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables)``, where ``tables`` is the folder of
the stored tables, and returns what is left of ``docs``. Every result is stored
as Parquet before the next stage reads it, so a failure costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm.decontamination import drop_contaminated
from lakeloom.llm.mixing import mix_sources
from lakeloom.llm.packing import pack_documents
from lakeloom.llm.simhash import drop_near_duplicates
from lakeloom.llm.toxicity import drop_toxic, train
from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the stored labels."""
    return drop_toxic(docs, train(docs, read_table(spark, tables, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group whose fingerprints lie within four bits."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of the words."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents in training sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_to_weights),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents and return the stored last result."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables))
    return docs
