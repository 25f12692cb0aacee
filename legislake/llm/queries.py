"""The training-data operators applied to whole tables: one function of (spark, source_dir) each.

`documents`, `pages`, `embeddings`, `benchmark` and `labels` are read as `{source_dir}/{name}.parquet`. Tokenizer files come from
the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legislake.llm import bpe, codes, html, language, packing, pii, quality, resampling, secrets, simhash, topk, urls, vectors

# Host, path and verdict of the url rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every page: `page_id`, `url`, `text` and its length in code points."""
    pages = read(spark, source_dir, "pages")
    text = html.extract_text(F.col("html"), html.tag_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(read(spark, source_dir, "documents"), words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return topk.top_k(read(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, source_dir, "pages"), rules)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, source_dir, "documents")
    found = language.identify(F.col("text"), language.profiles(docs, ~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.langs", "found.proportions"
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.tokenize(read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_length"
    )


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = bpe.round_trip(spark, F.col("text"), ranks)
    return read(spark, source_dir, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95 to others, and the groups they form."""
    return vectors.near_vectors(read(spark, source_dir, "embeddings"), 0.95)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds secrets: counts by pattern, a digest of the pattern matches and all spans."""
    docs = read(spark, source_dir, "documents")
    found = docs.select("doc_id", secrets.find_secrets(F.col("text"), secrets.train(docs)).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "random")
    n = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", n("assign"), n("access"), n("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text with surrogates in place of personal data.

    Surrogates follow from the secret in PSEUDONYM_KEY; without one, each run draws its own and they cannot be made again.
    """
    return pii.pseudonymize(read(spark, source_dir, "documents"), key=os.environ.get("PSEUDONYM_KEY") or os.urandom(32).hex())


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 16-byte code for every usable embedding, its error and that of its label, and a digest of the codebooks."""
    coded, books = codes.encode(read(spark, source_dir, "embeddings").select("vec_id", "label", "embedding"))
    return codes.with_group_error(coded, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        F.col("group_error").alias("label_error"),
        F.lit(codes.digest(books)).alias("codebooks_sha256"),
    )


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts, and the rank of the twentieth that is drawn by it."""
    return resampling.resample(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is good text, learned from four fifths of the labels."""
    docs = read(spark, source_dir, "documents")
    net = quality.train(docs, read(spark, source_dir, "labels"), ~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
