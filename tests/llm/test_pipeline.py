"""The corpus pipeline from documents to packed sequences, stage by stage."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from legislake.llm import queries


def test_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").persist()
    # Made-up rows: an exact copy, a text without letters, a missing text and a made-up credential.
    text = docs.where("n_chars > 1000").orderBy("doc_id").first()["text"]
    extra = [(10**6, text), (10**6 + 1, "123 456"), (10**6 + 2, None), (10**6 + 3, "and the of password=aaaa1111bbbb2222 that")]
    docs = docs.union(spark.createDataFrame([(i, t, None, "x", len(t or "")) for i, t in extra], docs.schema))
    told = corpus_pipeline.identify_language(spark, docs, folder)
    assert told.columns == docs.columns and {r[0] for r in told.select("doc_id").where("doc_id >= 1000000").collect()} == {10**6, 10**6 + 3}
    single = corpus_pipeline.drop_near_duplicates(spark, told, folder)
    assert single.columns == docs.columns and {r[0] for r in single.select("doc_id").where("doc_id >= 1000000").collect()} == {10**6 + 3}
    clean = corpus_pipeline.remove_secrets(spark, single, folder)
    assert clean.columns == docs.columns and clean.count() == single.count()
    assert clean.where("doc_id = 1000003").first()["text"] == "and the of [SECRET] that"
    packed = corpus_pipeline.pack_sequences(spark, clean, folder)
    assert packed.select("doc_id").distinct().count() == clean.count()
    plain = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    ids = b"".join(r["ids"] for r in packed.where("doc_id = 1000003").orderBy("start").collect())
    assert np.frombuffer(ids, "<u4").tolist() == plain.encode("and the of [SECRET] that", add_special_tokens=False).ids + [2]
    assert packed.where("length(ids) != 4 * length").count() == 0
