"""From raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that the stage before kept and returns those it
keeps with all their columns; the last one returns their token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from premiumlake.llm.decontamination import remove_contaminated
from premiumlake.llm.mixing import mix_sources
from premiumlake.llm.simhash import keep_one_of_each
from premiumlake.llm.token_files import encode_documents
from premiumlake.llm.toxicity import remove_toxic
from premiumlake.sources.tables import checkpoint_dir


def toxicity(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    return remove_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that repeat benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the documents' token ids and return them as read back."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
