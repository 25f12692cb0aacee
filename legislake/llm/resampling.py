"""Target-distribution importance resampling of documents by hashed n-grams.

A document's features are all runs of one to three consecutive words, hashed into buckets. A bucket's gain
says how much likelier it is in the target texts than in the corpus, and a document's weight is the sum of
its features' gains. Random keys added to the weights turn the highest scores into a weighted draw without
replacement.

Weights are summed bit by bit. A document's bucket counts are cut into planes of one bit per bucket, and so
are the gains, whose top plane holds the sign. Two planes are joined by AND, their common bits are counted,
and the counts are added up by powers of two. All of it is exact integer arithmetic.

Null and wordless texts have no features and weight 0. Rows that repeat a doc_id are weighed and ranked each
on its own. An empty corpus gives no rows; without target texts all gains come from smoothing alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legislake.session import checkpoint_dir

BUCKETS = 10_000
LONGEST = 3  # words in the longest feature
GROUP_BYTES = 1 << 20
GROUP_TEXTS = 64

# Bytes of words: digits and letters, lower-cased, and all of characters beyond ASCII. Others part words.
WORD_BYTES = bytes(b if chr(b).isdigit() or b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _zero_byte(crc: np.ndarray) -> np.ndarray:
    """The checksums after one more zero byte, without their usual complement."""
    for _ in range(8):
        crc = (crc >> 1) ^ (crc & 1) * np.uint32(0xEDB88320)
    return crc


def _shift_tables() -> np.ndarray:
    """[level, m, place, byte]: what that byte of a checksum becomes after m * 64**level zero bytes."""
    tables = np.zeros((5, 64, 4, 256), np.uint32)
    step = _zero_byte
    for level in tables:
        level[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
        for m in range(1, 64):
            level[m] = step(level[m - 1])
        step = lambda crc, last=level[63], step=step: step(_look_up(last, crc))
    return tables


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


SHIFTS = _shift_tables()


def shifted(crc: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Checksums made ready to take in `count` more bytes: the joined text's is this, xor the checksum of those bytes."""
    for level in SHIFTS:
        digit = count & 63
        crc = level[digit, 0, crc & 255] ^ level[digit, 1, crc >> 8 & 255] ^ level[digit, 2, crc >> 16 & 255] ^ level[digit, 3, crc >> 24]
        count = count >> 6
        if not count.any():
            return crc
    raise ValueError("a word over a gigabyte")


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text index and bucket of every feature, and the number of words in each text.

    A feature's CRC-32 is put together from those of its words, so that no n-gram is ever written out.
    """
    words = [text.translate(WORD_BYTES).split() for text in texts]
    counts = np.array([len(w) for w in words])
    listed = [w for some in words for w in some]
    crc = np.fromiter(map(zlib.crc32, listed), np.uint32, len(listed))
    length = np.fromiter(map(len, listed), np.int64, len(listed))
    owner = np.repeat(np.arange(len(texts)), counts)
    spaced = shifted(np.full(len(crc), zlib.crc32(b" "), np.uint32), length) ^ crc
    owners, buckets, run = [owner], [crc % BUCKETS], crc
    for n in range(1, LONGEST):
        run = shifted(run[:-1], length[n:] + 1) ^ spaced[n:]
        whole = owner[n:] == owner[:-n]
        owners.append(owner[n:][whole])
        buckets.append(run[whole] % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets).astype(np.int64), counts


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts with the index of the first, in groups of bounded size; a very long one stands alone."""
    start, group, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.as_py() or b""
        if group and (size + len(data) > GROUP_BYTES or len(group) == GROUP_TEXTS):
            yield start, group
            start, group, size = i, [], 0
        group.append(data)
        size += len(data)
    if group:
        yield start, group


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in _groups(batch["text"]):
                total += np.bincount(features(texts)[1], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": some, "n": total[some]})

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier the target is to use it, rounded down; counts are smoothed by one."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())])


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """[..., plane, word]: one bit of each number along the last axis, packed into 64-bit words."""
    bits = (numbers[..., None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    packed = np.packbits(bits, axis=-1)
    spare = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)]).view(np.uint64)


def sum_gains(counts: np.ndarray, gain_planes: np.ndarray) -> np.ndarray:
    """Each row's sum of counts times gains. The last gain plane is the sign: it counts negative."""
    powers = 1 << np.arange(len(gain_planes), dtype=np.int64)
    powers[-1] *= -1
    total = np.zeros(len(counts), np.int64)
    for bit, plane in enumerate(np.moveaxis(bit_planes(counts, int(counts.max(initial=0)).bit_length()), 1, 0)):
        common = np.bitwise_count(plane[:, None] & gain_planes).sum(-1, dtype=np.int64)
        total += (common @ powers) << bit
    return total


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """`doc_id`, `n_words`, `n_features` and `weight` of every document."""
    planes = bit_planes(gain, int(np.abs(gain).max()).bit_length() + 1)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _groups(batch["text"]):
                owner, bucket, words = features(texts)
                counts = np.bincount(owner * BUCKETS + bucket, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(start, len(texts)),
                        "n_words": words,
                        "n_features": counts.sum(1),
                        "weight": sum_gains(counts, planes),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        weighed, "doc_id long, n_words long, n_features long, weight long"
    )


def random_key(doc_id: Column, seed: int) -> Column:
    """A draw from the Gumbel distribution in thousandths, fixed by seed and doc_id; a null id counts as empty text."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Every document's `doc_id`, `n_features`, `weight`, `score` and, if drawn, its `rank`.

    `docs` has `doc_id` and `text`, `target` has `text`. Of the documents with at least `min_words` words, `percent`
    of a hundred are drawn, highest scores first and ties to the smaller doc_id.
    """
    checkpoint_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = weigh(docs, gain).withColumn("score", F.col("weight") + random_key(F.col("doc_id"), seed)).checkpoint()
    eligible = F.col("n_words") >= min_words
    # All rows in their order over all partitions; a row's id then tells its partition and its place there.
    ordered = (
        scored.withColumn("eligible", eligible)
        .repartitionByRange(F.desc("eligible"), F.desc("score"), "doc_id")
        .sortWithinPartitions(F.desc("eligible"), F.desc("score"), "doc_id")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", 33))
        .checkpoint()
    )
    sizes = ordered.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("eligible").alias("able")).orderBy("part").collect()
    before = np.cumsum([0] + [r["rows"] for r in sizes]).tolist()
    drawn = percent * sum(r["able"] for r in sizes) // 100
    starts = docs.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ordered.join(F.broadcast(starts), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )
