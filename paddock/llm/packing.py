"""Packing of tokenized documents into rows of one length for training.

Best-fit decreasing: the longest piece goes first, each into the open row that it fills
best. The rows are kept by their free space, and a segment tree over the possible amounts
finds the smallest one that suffices. Documents longer than a row are split into whole rows
and a rest, so no token is lost.

Tasks pack their own documents a few million tokens at a time. Nothing is shuffled, memory is
bounded, and only the last few rows of each load are not full.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS_AT_ONCE = 4_000_000


def load_ranks(path: str | None = None) -> bytes:
    """A tiktoken rank file's content; by default ``byte_bpe_50k.tiktoken`` of the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


_encodings: dict[int, tiktoken.Encoding] = {}


def worker_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of this Python worker, kept from task to task."""
    if hash(ranks) not in _encodings:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        _encodings[hash(ranks)] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _encodings[hash(ranks)]


class FreeSpace:
    """Open rows by free space, with a segment tree to find the smallest free space of at least a given size."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def _count(self, free: int, change: int) -> None:
        at = self.leaves + free
        while at:
            self.filled[at] += change
            at >>= 1

    def add(self, row: int, free: int) -> None:
        if free:
            self.rows.setdefault(free, []).append(row)
            self._count(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(row, free space) of a row with the least free space that holds ``size``, removed; None if there is none."""
        at = self.leaves + size
        while not self.filled[at]:
            while at & 1:  # a right child: everything larger lies right of the parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        free = at - self.leaves
        self._count(free, -1)
        return self.rows[free].pop(), free


def best_fit(sizes: list[int], most: int) -> list[list[int]]:
    """Rows of piece numbers, each with sizes that sum to ``most`` or less; sizes lie between 1 and ``most``."""
    rows: list[list[int]] = []
    space = FreeSpace(most)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, free = space.take(sizes[piece]) or (len(rows), most)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        space.add(row, free - sizes[piece])
    return rows


def pack_documents(
    docs: DataFrame, ranks: bytes, row_tokens: int = 2048, pad: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows of ``row_tokens`` ids for training, holding every token of every text exactly once.

    * ``token_ids``: the row's ids, padded with ``pad``, as little-endian unsigned 32-bit integers
    * ``positions``: places counted from 0 in each segment, in the same form (0 in the padding)
    * ``segment_ends``: cumulative segment lengths, starting with 0
    * ``segment_ids``, ``segment_starts``: each segment's document, and the place in the document where it starts

    NULL and empty texts have no tokens and no segment. Repeated rows are packed each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one tokenizer file, of fixed size
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def packed(ids: pa.Array, pieces: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        rows = best_fit([len(p[2]) for p in pieces], row_tokens)
        tokens = np.full((len(rows), row_tokens), pad, "<u4")
        places = np.zeros((len(rows), row_tokens), "<u4")
        count = np.arange(row_tokens, dtype="<u4")
        ends = []
        for i, row in enumerate(rows):
            ends.append([0])
            for piece in row:
                a, n = ends[-1][-1], len(pieces[piece][2])
                tokens[i, a : a + n], places[i, a : a + n] = pieces[piece][2], count[:n]
                ends[-1].append(a + n)
        each = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
        order = [p for row in rows for p in row]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r.tobytes() for r in tokens], pa.binary()),
                pa.array([r.tobytes() for r in places], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.ListArray.from_arrays(each, ids.take(pa.array([pieces[p][0] for p in order], pa.int64()))),
                pa.ListArray.from_arrays(each, pa.array([pieces[p][1] for p in order], pa.int64())),
            ],
            ["token_ids", "positions", "segment_ends", "segment_ids", "segment_starts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = worker_encoding(shared.value)
        ids, pieces, held, first = [], [], 0, 0
        for batch in batches:
            ids.append(batch.column(0))
            for i, text in enumerate(batch.column(1).to_pylist()):
                tokens = np.array(encoding.encode_ordinary(text or ""), "<u4")
                pieces += [(first + i, a, tokens[a : a + row_tokens]) for a in range(0, len(tokens), row_tokens)]
                held += len(tokens)
                if held >= TOKENS_AT_ONCE:
                    yield packed(pa.concat_arrays(ids), pieces)
                    pieces, held = [], 0
            first += batch.num_rows
            if not pieces:
                ids, first = [], 0
        if pieces:
            yield packed(pa.concat_arrays(ids), pieces)

    return source.mapInArrow(
        run,
        "token_ids binary, positions binary, segment_ends array<int>, "
        f"segment_ids array<{kind}>, segment_starts array<bigint>",
    )
