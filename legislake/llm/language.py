"""Language identification as a mixture of languages per document.

Each language has a profile of letter trigrams. A document's words are taken as drawn from
a mixture of languages, whose proportions expectation-maximisation estimates. Of the
nested sets of its strongest languages, the one with the best likelihood after a penalty per
language is kept; its strongest member is the document's language.

Null texts and texts without a letter get `und` with score 0 and no languages. Without any
labelled text every document gets `und`. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = 1 << 16
CHUNK_CHARS = 1 << 19
HAS_LETTER = regex.compile(r"\p{L}").search
RESULT = "struct<lang: string, score: double, langs: array<string>, proportions: array<double>>"

# Bytes that part words: everything in ASCII but letters.
BREAKS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram codes of the texts' words, where each word starts among them, and the text each word is from."""
    data = np.frombuffer(("\n\n" + "\n\n".join(t.lower() for t in texts) + "\n\n").encode(), np.uint8)
    apart = BREAKS[data]
    plain = np.where(apart, 32, data).astype(np.uint32)
    codes = (plain[:-2] * 40503 + plain[1:-1] * 2971 + plain[2:] * 211) % 65521
    inner = ~apart[1:-1]  # a trigram belongs to the word of its middle letter
    first = inner & apart[:-2]
    starts = np.flatnonzero(first[inner])
    ends_of_text = np.cumsum([len(t.lower().encode()) + 2 for t in texts])
    return codes[inner], starts, np.searchsorted(ends_of_text, np.flatnonzero(first), "right")


def profiles(docs: DataFrame, usable: Column, sample: int = 1000) -> dict[str, np.ndarray]:
    """Log probabilities of trigrams by language, from about `sample` labelled documents of each, chosen by the hash of doc_id."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    share = {r["lang"]: min(1.0, sample / r["n"]) for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return {}
    limit = F.create_map(*[F.lit(x) for lang, part in share.items() for x in (lang, int(part * (1 << 30)))])[F.col("lang")]
    few = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limit).select("lang", "text")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(GRAMS, np.int64)
        for text in rows["text"]:
            total += np.bincount(grams([text])[0], minlength=GRAMS)
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "counts": [total.tobytes()]})

    counted = few.groupBy("lang").applyInPandas(count, "lang string, counts binary").collect()
    smooth = {r["lang"]: np.frombuffer(r["counts"], np.int64) + 0.1 for r in counted}
    return {lang: np.log(c / c.sum()).astype(np.float32) for lang, c in sorted(smooth.items())}


def mixtures(texts: list[str], tables: np.ndarray, rounds: int = 6, penalty: float = 6.0) -> np.ndarray:
    """Proportions (languages x texts) of each text's chosen language set; texts without a word get zeros."""
    codes, starts, doc = grams(texts)
    out = np.zeros((len(tables), len(texts)), np.float32)
    if not len(starts):
        return out
    word = np.stack([np.add.reduceat(table[codes], starts) for table in tables])
    word = np.exp(np.maximum(word - word.max(0), -30))
    texts_with, first, n = np.unique(doc, return_index=True, return_counts=True)
    share = np.full((len(tables), len(n)), 1 / len(tables), np.float32)

    def improve(share: np.ndarray) -> np.ndarray:
        part = word * np.repeat(share, n, axis=1)
        part /= part.sum(0)
        return np.add.reduceat(part, first, axis=1) / n

    for _ in range(rounds):
        share = improve(share)
    order = np.argsort(-share, axis=0, kind="stable")
    best, chosen = np.full(len(n), -np.inf), share
    kept = np.zeros_like(share)
    for size in range(1, len(tables) + 1):
        np.put_along_axis(kept, order[size - 1 : size], np.take_along_axis(share, order[size - 1 : size], 0), 0)
        trial = kept / np.maximum(kept.sum(0), 1e-30)
        likelihood = np.add.reduceat(np.log((word * np.repeat(trial, n, axis=1)).sum(0) + 1e-30), first) - penalty * size
        better = likelihood > best
        best, chosen = np.where(better, likelihood, best), np.where(better, trial, chosen)
    out[:, texts_with] = improve(chosen)
    return out


def _chunks(rows: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about `CHUNK_CHARS` characters, nulls as empty texts."""
    part, size = [], 0
    for row in rows:
        part.append(row.as_py() or "")
        size += len(part[-1])
        if size > CHUNK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def identify(text: Column, known: dict[str, np.ndarray]) -> Column:
    """A struct per text: `lang`, its share of the text as `score`, and all chosen `langs` with their `proportions`."""
    names = list(known)
    tables = np.stack(list(known.values())) if known else np.zeros((0, GRAMS), np.float32)

    @F.arrow_udf(RESULT)
    def judge(rows: pa.Array) -> pa.Array:
        found = []
        for part in _chunks(rows):
            share = mixtures(part, tables) if names else np.zeros((0, len(part)))
            for i, text in enumerate(part):
                order = [k for k in np.argsort(-share[:, i], kind="stable").tolist() if share[k, i] > 0]
                if not names or not HAS_LETTER(text) or not order:
                    found.append({"lang": "und", "score": 0.0, "langs": [], "proportions": []})
                else:
                    sizes = [min(1.0, float(share[k, i])) for k in order]
                    found.append({"lang": names[order[0]], "score": sizes[0], "langs": [names[k] for k in order], "proportions": sizes})
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("langs", pa.list_(pa.string())), ("proportions", pa.list_(pa.float64()))])
        return pa.array(found, kind)

    return judge(text)
