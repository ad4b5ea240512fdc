"""Prepare the ``documents`` table for training: from raw texts to packed sequences.

Every stage takes the documents that the one before has kept, written as
Parquet, so that a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.llm.exact_dedup import without_duplicates
from tierflow.llm.language import in_known_language
from tierflow.llm.mixing import mix
from tierflow.llm.near_dedup import without_near_duplicates
from tierflow.llm.packing import pack
from tierflow.llm.tables import documents, scratch
from tierflow.llm.tokens import tokenizer_file


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject texts without letters or unlike every language in the table."""
    return in_known_language(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target weight."""
    return mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the ids of all documents into sequences."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", exact_dedup),
    ("n-gram Jaccard join", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        with scratch(spark) as result:
            docs = result(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
