"""Secrets in text: fixed patterns, and random strings found by two character Markov models.

One model is trained on the values that the patterns find, the other on ordinary long
words and identifiers of the same documents. A long string counts as random when
its characters are far likelier under the first model than under the second.

Null texts count as empty and hold nothing. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SPANS = "array<struct<kind: string, start: int, end: int>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the pattern matches, kinds by their place in `KINDS`."""
    found = []
    if ":" in text or "=" in text:
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _moves(word: str) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(word.encode(), np.uint8)
    return codes[:-1], codes[1:]


def train(docs: DataFrame, column: str = "text", sample: int = 20_000) -> np.ndarray:
    """Log-likelihood ratio, random over ordinary, of each character after another.

    Learned from about `sample` documents, chosen by the hash of their text. Half of the random
    model's weight is spread evenly over the characters of base64.
    """
    texts = docs.where(F.col(column).isNotNull()).select(F.col(column).alias("text"))
    part = min(1.0, sample / max(texts.count(), 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 128, 128), np.int64)
        for batch in batches:
            for value in batch["text"]:
                text = value.as_py()
                spans = base_spans(text)
                for start, _, end in spans:
                    np.add.at(total[1], _moves(re.sub(r".*[^A-Za-z0-9+/_=-]", "", text[start:end].rstrip("\"'"), flags=re.S)), 1)
                for word in WORD.finditer(text):
                    if not any(start < word.end() and word.start() < end for start, _, end in spans):
                        np.add.at(total[0], _moves(word[0]), 1)
        where = np.nonzero(total)
        yield pa.record_batch({"label": where[0], "a": where[1], "b": where[2], "n": total[where]})

    few = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(part * (1 << 30)))
    rows = few.mapInArrow(count, "label long, a long, b long, n long").groupBy("label", "a", "b").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros((2, 128, 128))
    for r in rows:
        counts[r["label"], r["a"], r["b"]] = r["n"]
    ordinary, random = ((c + 0.5 / 64) / (c.sum(1, keepdims=True) + 0.5 * 2) for c in counts)
    return np.log(0.5 * random + 0.5 / 64) - np.log(ordinary)


def all_spans(text: str, ratio: np.ndarray, least: float = 20.0) -> list[tuple[int, int, int]]:
    """The pattern matches, and other long strings whose ratio exceeds `least` and half a nat a character."""
    found = base_spans(text)
    more = []
    for word in WORD.finditer(text):
        score = ratio[_moves(word[0])].sum()
        if score > max(least, 0.5 * len(word[0])) and not any(s < word.end() and word.start() < e for s, _, e in found):
            more.append((word.start(), 3, word.end()))
    return sorted(found + more)


def find_secrets(text: Column, ratio: np.ndarray) -> Column:
    """All spans of a text column, ordered by start, then kind."""

    @F.arrow_udf(SPANS)
    def find(rows: pa.Array) -> pa.Array:
        found = ([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in all_spans(r.as_py() or "", ratio)] for r in rows)
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def redact(text: Column, ratio: np.ndarray, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by `mark`; texts without one, and nulls, stay as they are."""

    @F.arrow_udf("string")
    def clean(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows:
            text, at, parts = row.as_py(), 0, []
            for start, _, end in all_spans(text or "", ratio):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    return clean(text)
