"""From raw documents to packed training sequences.

Stages, each reading what the one before it wrote:

1. `language` drops documents whose language cannot be told;
2. `near_duplicates` keeps one document of each group of near copies;
3. `secrets` blanks out credentials and other secret strings;
4. `packing` cuts and packs the tokenized documents into sequences.

A stage takes (spark, docs, source_dir) and returns a DataFrame. All but the last return the columns
of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legislake.llm import language, packing, queries, secrets, simhash
from legislake.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with a recognisable language."""
    known = language.profiles(docs, ~queries.held_out(F.col("doc_id")))
    return docs.withColumn("_found", language.identify(F.col("text"), known)).where("_found.lang != 'und'").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link."""
    return simhash.drop_near_duplicates(docs, words=4, max_bits=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets in their text replaced by a mark."""
    clean = docs.withColumn("text", secrets.redact(F.col("text"), secrets.train(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every piece of every document and its place in the training sequences."""
    return packing.assign_sequences(packing.tokenize(docs, queries.tokenizer_file("word_bpe_49k.json")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to `{source_dir}/documents.parquet`, writing each result to the shared folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
