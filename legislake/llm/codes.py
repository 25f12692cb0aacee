"""Short codes for vectors: each of a vector's equal parts is replaced by its nearest codebook entry.

Components become integers in steps of 1/256 and are held within `LARGEST`. Codebooks, one per part position,
start as the parts of the first vectors and are refined by rounds of assigning and averaging.

Nearest entries are found through memoised grid cells. A part falls into a coarse cell, which is looked up by
its hash. For every cell seen, the entries are kept that can be nearest somewhere in its box: those whose least
distance to the box does not exceed another entry's greatest. Only these are compared exactly.

Vectors that are null or hold null or non-finite components are left out. A vector is filled up with zeros
to the longest length in the table and to a multiple of the number of parts, so shorter ones get codes too.
Rows that repeat a vec_id are coded each on its own. With fewer vectors than entries, codebooks are smaller.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legislake.llm.topk import finite
from legislake.session import checkpoint_dir

PARTS, ENTRIES, ROUNDS = 16, 64, 2
LARGEST = 1 << 22
CELL = 16  # width of a grid cell, in steps of a component
MAX_CELLS = 50_000
ROWS = 4096


class CellMemo:
    """One codebook and, for each grid cell seen, the entries that may be nearest to a part within it.

    Holds at most `MAX_CELLS` cells and those of one batch; a full table makes way for a new one.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.factors = np.random.default_rng(5).integers(1, 1 << 62, entries.shape[1]) | 1
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.cells = np.zeros((0, self.entries.shape[1]), np.int64)
        self.fit = np.zeros((0, len(self.entries)), bool)

    def _learn(self, keys: list[int], cells: np.ndarray) -> None:
        """Keep the entries of new cells that no other beats all over the box."""
        low = cells[:, None] * CELL
        high = low + CELL - 1
        least = (np.maximum(np.maximum(low - self.entries, self.entries - high), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(self.entries - low), np.abs(high - self.entries)) ** 2).sum(2)
        self.known.update(zip(keys, range(len(self.cells), len(self.cells) + len(keys))))
        self.cells = np.concatenate([self.cells, cells])
        self.fit = np.concatenate([self.fit, least <= most.min(1, keepdims=True)])

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each part, ties to the lower index, and its squared distance."""
        cells = parts // CELL
        keys, first, own = np.unique((cells * self.factors).sum(1), return_index=True, return_inverse=True)
        if len(self.cells) > MAX_CELLS:
            self._forget()
        listed = keys.tolist()
        new = [i for i, key in enumerate(listed) if key not in self.known]
        for at in range(0, len(new), 512):
            some = new[at : at + 512]
            self._learn([listed[i] for i in some], cells[first[some]])
        slot = np.array([self.known[key] for key in listed])[own]
        fit = self.fit[slot]
        fit[(self.cells[slot] != cells).any(1)] = True  # another cell has the same hash: compare with all entries
        row, entry = np.nonzero(fit)
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(1)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        best = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == best[row])
        return entry[hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]], best


def _split(column: pa.Array, width: int) -> np.ndarray:
    """[row, part, component]: vectors as integers, filled up with zeros to `width`."""
    lengths = column.value_lengths().to_numpy()
    whole = np.zeros((len(column), width))
    whole[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return np.clip(np.floor(whole * 256), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), PARTS, width // PARTS)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            block = batch.slice(at, ROWS)
            yield block, _split(block["embedding"], width)


def refine(vectors: DataFrame, books: np.ndarray, width: int) -> np.ndarray:
    """The codebooks after one round: every entry becomes the mean, rounded down, of the parts nearest to it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(book) for book in books]
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for _, parts in _blocks(batches, width):
            for p, memo in enumerate(memos):
                entry = memo.nearest(parts[:, p])[0]
                counts[p] += np.bincount(entry, minlength=len(memo.entries))
                np.add.at(sums[p], entry, parts[:, p])
        part, entry = np.nonzero(counts)
        yield pa.record_batch({"part": part, "entry": entry, "n": counts[part, entry], "sums": pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))})

    found = vectors.select("embedding").mapInArrow(gather, "part long, entry long, n long, sums array<long>")
    totals = found.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(books.shape[2])]).alias("sums")
    )
    after = books.copy()
    for row in totals.collect():
        after[row["part"], row["entry"]] = np.array(row["sums"]) // row["n"]
    return after


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable `vectors` (`vec_id`, `embedding`), and the codebooks as [part, entry, component].

    The frame has all columns but `embedding`, then `code` (one byte per part) and `error`, the squared distance to
    the entries. Codebooks start from the vectors with the `entries` smallest vec_ids and take `rounds` rounds.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = vectors.where(finite(F.col("embedding")))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(-(-longest // PARTS), 1) * PARTS
    first = usable.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).select(F.col("embedding").cast("array<double>")).toArrow()
    books = np.concatenate([_split(c, width) for c in first["embedding"].chunks] or [np.zeros((0, PARTS, width // PARTS), np.int64)]).transpose(1, 0, 2)
    for _ in range(rounds):
        books = refine(usable, books, width)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(book) for book in books]
        for block, parts in _blocks(batches, width):
            found = [memo.nearest(parts[:, p]) for p, memo in enumerate(memos)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            kept = block.drop_columns(["embedding"])
            yield kept.append_column("code", pa.array([c.tobytes() for c in codes], pa.binary())).append_column("error", pa.array(error))

    others = usable.drop("embedding", "code", "error")
    schema = T.StructType([*others.schema, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return usable.select(*others.columns, "embedding").mapInArrow(coded, schema), books


def with_group_error(codes: DataFrame, group: str) -> DataFrame:
    """Adds `group_error`: `error` summed over all rows equal in `group`, nulls together.

    The sums are joined back, one row per value. Rows of a very common value stay where they are when the
    sums are small enough to broadcast, and are split over tasks by adaptive execution when not.
    """
    codes = codes.drop("group_error").checkpoint()
    sums = codes.groupBy(F.col(group).alias("value")).agg(F.sum("error").alias("group_error"))
    same = F.col(f"c.{group}").eqNullSafe(F.col("s.value"))
    return codes.alias("c").join(sums.alias("s"), same, "left").select("c.*", "s.group_error")
