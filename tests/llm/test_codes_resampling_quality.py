"""Vector codes, importance resampling and text quality against plain versions of the same rules."""

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from legislake.llm import codes, quality, queries, resampling

NAN, INF = float("nan"), float("inf")


def stored(spark, scratch, **tables):
    """The frames as `{name}.parquet` in one folder."""
    for name, frame in tables.items():
        frame.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


# ---------------------------------------------------------------- vector codes


def plain_codes(rows, entries=64, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, v) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    parts = {i: np.floor(np.array(v) * 256).astype(int).reshape(16, -1) for i, v in kept}
    books = np.array([parts[i] for i, _ in kept[:entries]]).transpose(1, 0, 2)
    nearest = lambda: {i: [int(((book - part) ** 2).sum(1).argmin()) for book, part in zip(books, p)] for i, p in parts.items()}
    for _ in range(rounds):
        found, after = nearest(), books.copy()
        for p in range(16):
            for e in range(books.shape[1]):
                own = [parts[i][p] for i in parts if found[i][p] == e]
                if own:
                    after[p, e] = np.sum(own, axis=0) // len(own)
        books = after
    found = nearest()
    errors = {i: int(sum(((books[p, e] - parts[i][p]) ** 2).sum() for p, e in enumerate(found[i]))) for i in parts}
    text = ",".join(str(x) for x in books.ravel())
    return {i: bytes(found[i]).hex() for i in parts}, errors, hashlib.sha256(text.encode()).hexdigest()


def test_vector_codes_equal_a_plain_version(spark, scratch):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(0, 0.3, 32).round(2).tolist(), i % 3 or None) for i in range(300)]
    rows += [(400 + i, rows[i][1], 7) for i in range(40)]  # equal vectors
    rows += [(500, None, 1), (501, [NAN] * 32, 1), (502, [0.1] * 31 + [INF], 2), (503, [0.1] * 31 + [None], None), (504, [0.0] * 32, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    got = queries.vector_codes(spark, stored(spark, scratch, embeddings=frame)).collect()
    code, error, digest = plain_codes(rows)
    assert {r.vec_id: r.code for r in got} == code and {r.vec_id: r.error for r in got} == error
    assert {r.codebooks_sha256 for r in got} == {digest}
    label = {i: k for i, _, k in rows}
    assert all(r.label_error == sum(error[i] for i in error if label[i] == label[r.vec_id]) for r in got)


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, error string, c array<int>"
    none, books = codes.encode(spark.createDataFrame([], schema))
    assert none.count() == 0 and books.shape[:2] == (16, 0)
    # A huge component, an empty vector, a shorter one and a repeated id, beside columns of the same names.
    odd = spark.createDataFrame([(1, [1e30] * 20, "x", [1]), (2, [], "y", None), (2, [0.5], None, []), (None, [0.25] * 3, "", [2])], schema)
    got, books = codes.encode(odd)
    assert books.shape == (16, 4, 2) and got.columns == ["vec_id", "c", "code", "error"]
    assert got.count() == 4 and got.where("error <> 0").count() == 0
    assert codes.with_group_error(got, "vec_id").where("group_error = 0").count() == 4


def test_grid_cells_with_equal_hashes_stay_apart():
    memo = codes.CellMemo(np.array([[0, 0], [100, 100], [100, 100]]))
    memo.factors = np.array([0, 0])  # every cell has the same hash now
    entry, distance = memo.nearest(np.array([[1, 1], [99, 99], [50, 50]]))
    assert entry.tolist() == [0, 1, 0] and distance.tolist() == [2, 2, 5000]


# ---------------------------------------------------------------- resampling


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def plain_draw(docs, target, percent=5):
    found = {i: plain_features(t) for i, t in docs}
    s, t = np.zeros(10000, int), np.zeros(10000, int)
    for _, buckets in found.values():
        np.add.at(s, buckets, 1)
    for text in target:
        np.add.at(t, plain_features(text)[1], 1)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10000) / ((a + 1) * (t.sum() + 10000)))) for a, b in zip(s, t)]
    out, able = {}, []
    for i, (words, buckets) in found.items():
        weight = sum(gain[b] for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(buckets), weight, score, None]
        if words >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        out[i][3] = rank
    return out


def test_resampling_equals_a_plain_version(spark, scratch):
    draw = np.random.default_rng(2)
    words = ["Tax", "energy", "crédit", "a", "the", "Bill", "x" * 90, "2024", "ñandú", "house;senate"]
    docs = [(i, " ".join(draw.choice(words, draw.integers(1, 90)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "?!\n"), (503, "tax " * 40_000), (504, docs[0][1]), (505, "one"), (506, "\u0085  two")]
    target = ["Tax credit: energy", "the TAX energy bill", None, ""]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string").repartition(6),
        "benchmark": spark.createDataFrame(enumerate(target), "item_id long, text string"),
    }
    got = queries.resampled_documents(spark, stored(spark, scratch, **tables)).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == plain_draw(docs, target)


def test_resampling_of_odd_tables(spark):
    schema = "doc_id long, text string, weight int, part string"
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(spark.createDataFrame([], schema), target).count() == 0
    long = "word " * 30
    rows = [(1, long, 5, "a"), (1, long, 5, "a"), (None, long, None, None), (2, None, 0, "")]
    got = resampling.resample(spark.createDataFrame(rows, schema), target, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert [(r.n_features, r.weight, r["rank"]) for r in got if r.doc_id == 2] == [(0, 0, None)]


# ---------------------------------------------------------------- quality


def test_quality_is_learned_and_held_out(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality")
    got = queries.document_quality(spark, source)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.join(truth, "doc_id").where("held_out").collect()
    good, bad = [r.predicted for r in rows if r.quality == 1], [r.predicted for r in rows if r.quality == 0]
    assert len(bad) > 50 and np.mean(good) > 0.98 and np.mean(bad) < 0.2


def test_gradients_match_small_changes():
    texts, labels = [b"good words here " * 30, b"### $$$ " * 5, b"x"], np.array([1, 0, 0], np.float32)
    net = quality.Network(0.6)
    draw = np.random.default_rng(0)
    net.filters, net.bias = net.filters.astype(float), net.bias.astype(float)
    net.weights, net.offsets = draw.normal(0, 0.3, len(net.weights)), draw.normal(0, 0.1, len(net.offsets))
    rows = [quality.chunked(t) for t in texts]
    found = quality._gradients(net, np.concatenate(rows), np.cumsum([0] + [len(r) for r in rows[:-1]]), labels, np.ones(3))

    def loss():
        p = net.score(texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for values, gradient in zip([net.filters, net.offsets, net.weights, net.bias], found):
        for at in np.argsort(-np.abs(gradient.ravel()))[:5]:
            old = values.flat[at]
            values.flat[at] = old + 1e-5
            above = loss()
            values.flat[at] = old - 1e-5
            slope = (above - loss()) / 2e-5
            values.flat[at] = old
            assert slope == pytest.approx(gradient.flat[at], rel=1e-3, abs=1e-6)


def test_chunks_cover_every_place_of_a_text():
    for length in (0, 1, 7, 8, 127, 128, 129, 1000, 5003):
        text = bytes(i % 251 for i in range(length))
        rows = quality.chunked(text)
        places = {bytes(r[i : i + quality.WIDTH].tolist()) for r in rows for i in range(0, quality.CHUNK - quality.WIDTH + 1, quality.STEP) if r[i : i + quality.WIDTH].max() < 256}
        assert {text[i : i + quality.WIDTH] for i in range(0, length - quality.WIDTH + 1, quality.STEP)} <= places


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", None), (2, "", None), (None, "A" * 400_000, 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (9, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        net = quality.train(docs, known, F.lit(True))
        scores = [r[0] for r in docs.select(quality.score(F.col("text"), net)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(quality.score(F.col("text"), net)).count() == 0
