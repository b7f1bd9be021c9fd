"""Prepares the documents of a folder as training tokens, stage by stage.

Documents that fail the quality rules go, one document of each near-duplicate group stays,
passages of benchmark items are cut out, personal data is generalised, and what is left is
encoded.  Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicmart.llm import decontaminate, personal_data, quality_rules, sentencepiece_codec, simhash
from civicmart.session import fresh_folder, work_root
from civicmart.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group."""
    work_root(spark)
    return simhash.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark table; those that mostly consist of them go."""
    return decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data generalised to its kind."""
    return personal_data.sanitise(docs, fresh_folder(spark, "sanitised"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, with its language and source."""
    encode = sentencepiece_codec.encode(sentencepiece_codec.read_model())
    return docs.select("doc_id", "lang", "source", encode(docs["text"]).alias("t")).select("doc_id", "lang", "source", "t.*")


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark),
    ("personal data", remove_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
