"""Byte-level BPE encoding and decoding by finite-state machines.

Encoding. A token sequence is the BPE encoding of its bytes exactly when every
neighbouring pair of tokens is the encoding of the pair's own bytes. A finite-state
machine reads the bytes; its state is the longest end of them that begins a token, which
tells the tokens that may end at this byte. The local test leaves one of them: the last
token of all that was read, given the last tokens at earlier bytes. Followed back from
the end, these are the encoding. States are built when text first leads to them.

Decoding. Token ids become text through an incremental UTF-8 machine whose state
is the unfinished character, so a stream may be cut between any two ids.

Null texts count as empty and encode to no ids. Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MAX_PIECES = 250_000
BLOCK = 1 << 18  # bytes of ids decoded at once
BYTES = [bytes([b]) for b in range(256)]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the content of a `.tiktoken` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Known(dict):
    """Ids of short pieces, worked out by `find` when first asked for; a full table takes no more."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, piece: str) -> bytes:
        ids = self.find(piece)
        if len(piece) < 40 and len(self) < MAX_PIECES:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes text by the ranks.

    Holds at most twice `MAX_PIECES` encoded pieces; older ones make way, which changes speed and never results.
    There are no more states than beginnings of tokens.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pieces_of = regex.compile(pattern).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:n] for token in ranks for n in range(len(token) + 1)}
        self.fits = lru_cache(1 << 18)(self._fits)
        self.states: dict[bytes, tuple] = {}
        self.start = self._state(b"")
        self.known, self.older = Known(self._new_piece), {}

    def _state(self, read: bytes) -> tuple[bytes, list[tuple[int, int]], dict[int, tuple]]:
        """The state after some bytes: their longest end that begins a token, the length and id of tokens that end there, and known moves."""
        while read not in self.beginnings:
            read = read[1:]
        if read not in self.states:
            ends = [(len(read) - at, self.ranks[read[at:]]) for at in range(len(read)) if read[at:] in self.ranks]
            self.states[read] = (read, ends, {})
        return self.states[read]

    def _fits(self, left: int, right: int) -> bool:
        """Whether the two tokens' joined bytes encode to just these two tokens; a `left` of -1 stands for none."""
        tokens = [self.bytes_of[token] for token in (left, right) if token >= 0]
        parts = [BYTES[b] for b in b"".join(tokens)]
        while len(parts) > 1:
            joins = [self.ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
            best = min(joins)
            if best == 1 << 40:
                break
            at = joins.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == tokens

    def piece(self, data: bytes) -> list[int]:
        """Ids of one piece of text."""
        if data in self.ranks:
            return [self.ranks[data]]
        state, fits = self.start, self.fits
        last = [(0, -1)]  # length and id of the last token of all bytes read so far
        for at, byte in enumerate(data, 1):
            after = state[2].get(byte)
            if after is None:
                after = state[2][byte] = self._state(state[0] + BYTES[byte])
            state = after
            for end in state[1]:
                if fits(last[at - end[0]][1], end[1]):
                    break
            last.append(end)
        ids, at = [], len(data)
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def _new_piece(self, piece: str) -> bytes:
        return self.older.get(piece) or np.array(self.piece(piece.encode()), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if len(self.known) >= MAX_PIECES:
            self.older, self.known = self.known, Known(self._new_piece)
        return b"".join(map(self.known.__getitem__, self.pieces_of(text)))


class Decoder:
    """Turns ids back into text. Their bytes are gathered block by block and read by an incremental UTF-8
    machine, whose state is the unfinished character at a block's end."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.machine = codecs.getincrementaldecoder("utf-8")

    def stream(self, blocks: Iterable[bytes]) -> Iterator[str]:
        """The text each block of ids completes; a character left unfinished at the end becomes U+FFFD."""
        machine, bytes_of = self.machine("replace"), self.bytes_of.__getitem__
        for block in blocks:
            yield machine.decode(b"".join(map(bytes_of, np.frombuffer(block, "<u4").tolist())))
        yield machine.decode(b"", True)

    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ids."""
        return "".join(self.stream(ids[at : at + BLOCK] for at in range(0, len(ids), BLOCK)))


@lru_cache(2)
def _encoder(lines: bytes, pattern: str) -> Encoder:
    return Encoder(read_ranks(lines), pattern)


@lru_cache(2)
def _decoder(lines: bytes) -> Decoder:
    return Decoder(read_ranks(lines))


def encode_text(spark: SparkSession, text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column: binary, little-endian unsigned 32-bit integers."""
    with open(ranks_path, "rb") as file:
        lines = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(lines.value, pattern)
        return pa.array((encoder.encode(t.as_py() or "") for t in texts), pa.binary())

    # Called nondeterministic so that Spark encodes once, not once for every use of the ids.
    return encode.asNondeterministic()(text)


def decode_ids(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """Text of a column of token ids as `encode_text` makes them; null ids give an empty text."""
    with open(ranks_path, "rb") as file:
        lines = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        decoder = _decoder(lines.value)
        return pa.array((decoder.decode(r.as_py() or b"") for r in rows), pa.string())

    return decode(ids)


def round_trip(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """A struct of the text's `ids` and of the `text` they decode to, made in one pass."""
    with open(ranks_path, "rb") as file:
        lines = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<ids: binary, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        encoder, decoder = _encoder(lines.value, SPLIT_PATTERN), _decoder(lines.value)
        ids = [encoder.encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(decoder.decode, ids), pa.string())], ["ids", "text"])

    return both(text)
