"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Distances to reference fingerprints, the pivots, bound the distance of two
fingerprints from below: they differ by no more than the two are apart. Candidates
whose distance tables differ by more than the allowed bits at any pivot are
discarded, and survivors are verified bit by bit. Fingerprints within `max_bits`
agree on at least two of `max_bits + 2` bit blocks, so candidates meet by
pairs of equal blocks and no link is lost.

A null text counts as empty; a text without words has fingerprint zero, which
links like any other. Rows that repeat a doc_id share one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legislake.llm.graph import connected_components, meeting_cells, smallest_linked, whole_cells
from legislake.session import checkpoint_dir

PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 16, dtype=np.uint64)


def simhash(text: str, words: int = 4) -> int:
    """Signed 64-bit fingerprint: each bit is the strict majority over the XXH64 (seed 42) of all word shingles."""
    found = text.encode().lower().split()
    if not found:
        return 0
    if len(found) < words:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(found), 42)], np.uint64)
    else:
        joined = b" ".join(found)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[: len(found) - words + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(joined[s:e], 42) for s, e in zip(starts, ends[words - 1 :].tolist())), np.uint64, len(starts)
        )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at : at + (1 << 15), None].view(np.uint8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py() or "", words) for t in texts), pa.int64())

    return hashed(text)


def close_pairs(prints: np.ndarray, cell: np.ndarray, stripe: np.ndarray, mixed: np.ndarray, max_bits: int):
    """Row pairs (a, b) of one cell at most `max_bits` apart; rows are sorted by cell, then distance to the first pivot."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    found_a, found_b = [], []
    a = np.arange(len(prints))
    for gap in range(1, len(prints)):
        a = a[a < len(prints) - gap]
        # Within a cell the first distance only grows with the gap, so a row that falls behind is done.
        a = a[(cell[a] == cell[a + gap]) & (table[a + gap, 0] - table[a, 0] <= max_bits)]
        if not len(a):
            break
        left = a[~mixed[a] | (stripe[a] != stripe[a + gap])]
        left = left[np.abs(table[left] - table[left + gap]).max(1, initial=0) <= max_bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + gap]) <= max_bits]
        found_a.append(left)
        found_b.append(left + gap)
    return np.concatenate([*found_a, a[:0]]), np.concatenate([*found_b, a[:0]])


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (`a`, `b`) that connect every two distinct `fingerprint`s at most `max_bits` apart, directly or by others."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    signed = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]
    keys = F.explode(
        F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    )
    routed = meeting_cells(
        prints.select("fingerprint", keys.alias("key")).select("fingerprint", "key.*"), ["pair", "bits"], "fingerprint"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cell, prints = table["cell"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            order = np.lexsort((np.bitwise_count(prints ^ PIVOTS[0]), cell))
            prints = prints[order]
            stripe, mixed = table["stripe"].to_numpy()[order], table["mixed"].to_numpy()[order]
            a, b = close_pairs(prints, cell[order], stripe, mixed, max_bits)
            label = smallest_linked(len(prints), a, b)
            rows = np.flatnonzero(label != np.arange(len(prints)))
            ends = prints.view(np.int64)
            yield pa.record_batch({"a": ends[rows], "b": ends[label[rows]]})

    return routed.select("fingerprint", "stripe", "mixed", "cell").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """`doc_id`, `fingerprint` (long) and `component_id`, the smallest doc_id reachable over links, for every row."""
    checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(fingerprint_links(firsts, max_bits))
    linked = firsts.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(linked.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without those that link to one with a smaller doc_id, directly or by others."""
    extra = near_duplicates(docs, words, max_bits).where("doc_id != component_id").select("doc_id")
    return docs.join(extra.distinct(), "doc_id", "left_anti").select(*docs.columns)
