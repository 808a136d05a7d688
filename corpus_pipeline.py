"""The corpus pipeline: from raw documents to compressed token shards.

Each stage takes ``(spark, docs, folder)`` and returns the documents for the next
one, which reads them back from Parquet; the last returns the place of every
document's tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.llm.decontaminate import drop_leaking
from reelkit.llm.line_quality import clean_documents
from reelkit.llm.mixing import mixed_documents
from reelkit.llm.ngram_join import keep_one_per_class
from reelkit.llm.storage import documents, written
from reelkit.llm.token_grammar import default_tokenizer, tokenize_documents


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that many documents of a source share."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned out to the target weights of their sources."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place, number and checksum of each document's token ids in the shard files."""
    return tokenize_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("token shards", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
