"""Packing documents into training sequences by cutting-stock column generation.

Documents are cut where a sequence is full, and once more where their rest passes its last
multiple of 64 tokens. That leaves at most 127 different lengths, whose histogram a linear
program over packing patterns fits with the fewest sequences; knapsack dynamic programming
prices the patterns. They are rounded, and pieces, ranked within their length, fill their places.

A null text is empty and holds only the end token. Rows that repeat a doc_id are packed each
on its own. No documents give no sequences.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from legislake.session import checkpoint_dir

CAPACITY = 4096
GRID = 64
BUCKET_ROWS = 20_000
MAX_WORDS = 250_000
BLOCK = 1 << 21  # bytes of text encoded at once
MARK = "|"
# Characters whose lower case might join with a mark behind it, or depend on its place in a word.
COMPOSABLE = re.compile("[^\x00-\u02ff\u2010-\u2027]").search
LETTER, SIGN, DIGIT, SPACE = 1, 2, 4, 8
BLANKS = " \n\r\t"


def kind_of(char: str) -> int:
    """The kinds of neighbour that the character may share a token with, as bits. An apostrophe may start a token with letters."""
    plain = unicodedata.normalize("NFC", char.lower())  # as the tokenizer sees it: `İ` gets a dot behind it
    if char in BLANKS:
        return SPACE
    if char in string.digits:
        return DIGIT
    if char in string.punctuation and char != "'":
        return SIGN
    return LETTER if plain.isalpha() else LETTER | SIGN | DIGIT


# Latin, Greek and Cyrillic; the last entry stands for all characters behind them.
KINDS = np.array([*(kind_of(chr(code)) for code in range(0x530)), LETTER | SIGN | DIGIT], np.uint8)


def split_words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, and how many of them come before each text and in all.

    Words end at white space and where letters, signs and digits meet, as no token reaches over these places.
    """
    text = "\n" + "\n".join(texts)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = KINDS[np.minimum(codes, len(KINDS) - 1)]
    cuts = np.flatnonzero(np.append(True, (kinds[1:] & kinds[:-1]) == 0))
    width = (codes > 0x7F).view(np.uint8) + (codes > 0x7FF) + (codes > 0xFFFF) + np.uint8(1)
    words = kinds[cuts] != SPACE
    ends = np.cumsum(np.add.reduceat(width, cuts, dtype=np.int64)[words])
    array = pa.LargeStringArray.from_buffers(
        len(ends), pa.py_buffer(np.append(0, ends)), pa.py_buffer(text.encode().translate(None, BLANKS.encode()))
    )
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return array.dictionary_encode(), np.searchsorted(cuts[words], starts)


class WordTokenizer:
    """A tokenizer that never joins text over spaces, with the ids of known words kept at hand.

    New words are encoded together, parted by a mark whose single id shows where each ends.
    Some `MAX_WORDS` words are held, and as many older ones, which make way; the words of one call are always held.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids[0]
        # Runs of plain small letters pass the normalizer unchanged and are never split, so they go straight to the merges.
        self.merges = Tokenizer.from_str(content)
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.ignores_case = self._ids("AÉ").tolist() == self._ids("aé").tolist()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _marked_ids(self, words: list[str]) -> np.ndarray:
        """Ids of the words with the mark's id between them."""
        return self._ids(f" {MARK} ".join(words))

    def _letter_ids(self, words: list[str]) -> np.ndarray:
        """The same for words of plain small letters."""
        marked = [MARK] * (2 * len(words) - 1)
        marked[::2] = words
        return np.array(self.merges.encode_batch_fast([marked], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        known, older = self.known, self.older
        letters, others = [], []
        for word in words:
            if word in older:
                known[word] = older[word]
            elif MARK in word:
                known[word] = self._ids(word).tobytes()
            elif word.isalpha() and word == word.lower() and not COMPOSABLE(word):
                letters.append(word)
            else:
                others.append(word)
        for encode, group, at in [(e, g, at) for e, g in ((self._letter_ids, letters), (self._marked_ids, others)) for at in range(0, len(g), 2000)]:
            some = group[at : at + 2000]
            ids = encode(some)
            cuts = np.flatnonzero(ids == self.mark)
            if len(cuts) == len(some) - 1:
                ends = [*(cuts * 4).tolist(), len(ids) * 4]
                data, start = ids.tobytes(), 0
                for word, end in zip(some, ends):
                    known[word] = data[start:end]
                    start = end + 4
            else:
                known.update((word, self._ids(word).tobytes()) for word in some)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        if len(self.known) > MAX_WORDS:
            self.older, self.known = self.known, {}
        # Without capitals there are fewer different words.
        words, bounds = split_words([t.lower() if self.ignores_case and not COMPOSABLE(t) else t for t in texts])
        distinct = words.dictionary.to_pylist()
        self._learn([word for word in distinct if word not in self.known])
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[bounds].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]


@lru_cache(1)
def _tokenizer(content: str) -> WordTokenizer:
    return WordTokenizer(content)


def text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most 1024 texts, and of one text or at most `BLOCK` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
    start = total = 0
    for at, size in enumerate(sizes):
        if at > start and (total + size > BLOCK or at - start == 1024):
            yield batch.slice(start, at - start)
            start, total = at, 0
        total += size
    if sizes:
        yield batch.slice(start)


def tokenize(docs: DataFrame, tokenizer_path: str, end_token: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document: `doc_id`, `start`, `length`, `ids` (little-endian unsigned
    32-bit integers) and `doc_tokens`. Every document ends with `end_token`; pieces hold at most `capacity` ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(content.value)
        for batch in batches:
            for part in text_blocks(batch):
                rows = []
                texts = [text or "" for text in part["text"].to_pylist()]
                for doc, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    cuts = sorted({*range(0, n, capacity), n // GRID * GRID, n})
                    rows += [(doc, s, e - s, ids[4 * s : 4 * e], n) for s, e in zip(cuts, cuts[1:])]
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                    ["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size make the most worth within the capacity: an unbounded knapsack."""
    value, steps = np.zeros(capacity + 1), []
    for i in np.flatnonzero(worth > 1e-12):
        times = 1
        while times * sizes[i] <= capacity:
            room = times * sizes[i]
            trial = value[:-room] + times * worth[i]
            better = trial > value[room:] + 1e-12
            steps.append((i, times, better))
            value[room:] = np.where(better, trial, value[room:])
            times *= 2
    pattern, left = np.zeros(len(sizes)), capacity
    for i, times, better in reversed(steps):
        room = times * sizes[i]
        if left >= room and better[left - room]:
            pattern[i] += times
            left -= room
    return pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.002, rounds: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often each is used in the linear program's solution.

    New patterns are priced by the program's dual prices, drawn towards the prices of a perfect packing,
    which keeps them from swinging. The search ends at the optimum, within `gap` of perfect packing, or
    after `rounds` patterns; the solution holds all pieces at any time.
    """
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    used = inverse @ demand
    perfect = sizes / capacity
    for _ in range(rounds):
        if used.sum() <= (1 + gap) * (perfect @ demand):
            break
        prices = inverse.sum(0)
        for pull in (0.8, 0.4, 0.0):
            pattern = best_pattern(sizes, pull * perfect + (1 - pull) * prices, capacity)
            if prices @ pattern > 1 + 1e-6:
                break
        else:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        least = ratio[out]
        used = np.maximum(used - change * least, 0)
        used[out] = least
        columns[:, out] = pattern
    return columns.round().astype(int), used


def plan(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[int, Counter]]:
    """(times, pieces by size index) that together hold every counted piece.

    The solution's whole uses come first. What rounding leaves is packed by the patterns
    that still fit, then largest first.
    """
    size, left = np.array(sizes), np.array(counts)
    columns, used = solve_patterns(size, left.astype(float), capacity)
    out = []
    for extra in (False, True):
        for p in np.argsort(-(used % 1), kind="stable"):
            need = columns[:, p]
            fits = int((left[need > 0] // need[need > 0]).min(initial=1 << 40)) if need.any() else 0
            times = min(fits, 1 if extra else int(used[p] + 1e-6))
            if times:
                left = left - times * need
                out.append((times, Counter({int(i): int(need[i]) for i in np.flatnonzero(need)})))
    while left.any():
        room, pieces = capacity, Counter()
        for i in np.flatnonzero(left)[::-1]:
            n = min(int(left[i]), room // int(size[i]))
            if n:
                pieces[int(i)] = n
                room -= n * int(size[i])
                left[i] -= n
        out.append((1, pieces))
    return out


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with `sequence_id`, `offset` and the sequence's `padded_length`.

    `pieces` needs `doc_id`, `start` and `length` (1 to `capacity`) as `tokenize` cuts them; other columns are kept.
   
    A sequence is padded to `capacity` unless it ends at a power of two.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    whole_pieces = pieces.withColumn("_piece", F.monotonically_increasing_id()).checkpoint()
    sized = whole_pieces.select("_piece", "doc_id", "start", "length")  # other columns join once all places are known
    counts = {r["length"]: r["n"] for r in sized.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, base, taken = [], 0, Counter()
    for on_grid in (True, False):
        lengths = sorted(n for n in counts if (n % GRID == 0) == on_grid)
        unit = int(np.gcd.reduce([capacity, *lengths]))
        packed = plan([n // unit for n in lengths], [counts[n] for n in lengths], capacity // unit) if lengths else []
        for times, pattern in packed:
            for slot, (i, per) in enumerate(sorted(pattern.items())):
                length = lengths[i]
                places.append((length, taken[length], taken[length] + times * per, per, base, slot))
                taken[length] += times * per
            base += times
    place = spark.createDataFrame(places, "length long, _low long, _high long, _per long, _base long, _slot int")

    # Ranks within a length: hashed buckets of bounded size, each ranked alone behind those before it.
    wide = spark.createDataFrame([(c, -(-n // BUCKET_ROWS)) for c, n in counts.items()], "length long, _buckets long")
    dealt = sized.join(F.broadcast(wide), "length").withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.col("_buckets")))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n")).select(
        "length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")
    )
    inner = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start")
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(inner) - 1).join(starts, ["length", "_bucket"])
        .withColumn("_rank", F.col("_rank") + F.col("_first"))
    )
    placed = (
        ranked.join(F.broadcast(place), "length").where("_rank >= _low AND _rank < _high")
        .withColumn("sequence_id", F.expr("_base + (_rank - _low) div _per"))
        .withColumn("_turn", F.expr("(_rank - _low) % _per"))
    )
    whole = Window.partitionBy("sequence_id")
    total = F.sum("length").over(whole)
    placed = placed.select(
        "_piece",
        "sequence_id",
        (F.sum("length").over(whole.orderBy("_slot", "_turn").rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
        F.when(F.bit_count(total) == 1, total).otherwise(F.lit(capacity)).cast("long").alias("padded_length"),
    )
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "padded_length")]
    return whole_pieces.select("_piece", *kept).join(placed, "_piece").select(*kept, "sequence_id", "offset", "padded_length")
