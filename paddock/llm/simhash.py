"""Near-duplicate documents by SimHash, with bit-sliced distance comparison.

A fingerprint bit is the majority vote of the hashes of a text's word shingles. Two
documents are linked when their fingerprints differ in at most ``radius`` bits.

Candidates come from the pigeonhole principle: cut the bits into radius + 1 blocks, and
two fingerprints within the radius agree on at least one block. A bucket (the fingerprints
agreeing on a block) that is larger than ``BUCKET`` is cut again by its remaining bits, so no
task holds an unbounded bucket and no link is lost; after a few cuts too few bits remain
free for a bucket to be large.

Inside a bucket, distances are computed bit-sliced: 64 fingerprints are stored as 64
vertical planes of one bit each, and a carry-save counter of a few machine words adds a
plane to 64 distances at once. A block is abandoned once all its distances exceed the radius.
Only one link per fingerprint to its group in the bucket is kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.operators.tables import shared_folder

BITS = 64
BUCKET = 1024
SEED = 42
HASHES_AT_ONCE = 1 << 20
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


# ---------------------------------------------------------------- fingerprints


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words (repeats included); a shorter text is one shingle."""
    words = text.lower().split()  # of bytes: A-Z only, and exactly the ASCII white space
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= size:
        shingles = [joined]
    else:
        ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
        starts = [0, *(e + 1 for e in ends[: len(words) - size])]
        shingles = [joined[a:b] for a, b in zip(starts, ends[size - 1 :], strict=True)]
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per consecutive group of hashes, the bits set in over half of them (0 for an empty group).

    Eight bit positions are counted at once, in the eight bytes of a word, over runs short
    enough for a byte.
    """
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    n = sizes[full]
    runs = -(-n // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    run_starts = np.repeat(np.cumsum(n) - n, runs) + within * 255
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(lanes, run_starts).astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        votes = np.add.reduceat(counts, first_run, axis=0)
        for byte in range(8):
            out[full] |= (2 * votes[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint BIGINT) of every whole text; a NULL text or one without words has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, held, sizes, total = [], [], [], 0
            for text in batch.column(1).to_pylist():
                hashes = shingle_hashes(text or b"", shingle)
                held.append(hashes)
                sizes.append(len(hashes))
                total += len(hashes)
                if total >= HASHES_AT_ONCE:
                    prints.append(majority_bits(np.concatenate(held), np.array(sizes)))
                    held, sizes, total = [], [], 0
            if sizes:
                prints.append(majority_bits(np.concatenate(held), np.array(sizes)))
            values = np.concatenate([np.empty(0, np.uint64), *prints]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["id", "fingerprint"])

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fingerprint bigint")


# ---------------------------------------------------------------- links


def near_pairs(values: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j < ends[i] whose values differ in at most ``radius`` bits.

    ``ends[i]`` is where the bucket of row i ends. Row i is compared with blocks of 64 rows.
    """
    n = len(values)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = values
    planes = [
        np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), bitorder="little").view("<u8")
        for b in range(BITS)
    ]
    start = np.arange(n) + 1
    blocks = np.where(ends > start, (ends - 1) // 64 - start // 64 + 1, 0)
    row = np.repeat(np.arange(n), blocks)
    block = np.repeat(start // 64, blocks) + np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.clip(start[row] - block * 64, 0, 63).astype(np.uint64)
    high = np.clip(ends[row] - block * 64, 1, 64).astype(np.uint64)
    far = ~((ALL << low) & (ALL >> (np.uint64(64) - high)))  # rows outside the bucket count as far
    width = radius.bit_length()
    lead = (1 << width) - radius - 1  # counters start here, so that they overflow just beyond the radius
    counters = [np.full(len(row), ALL if lead >> k & 1 else 0, np.uint64) for k in range(width)]
    for b in range(BITS):
        carry = planes[b][block] ^ (np.uint64(0) - ((values[row] >> np.uint64(b)) & np.uint64(1)))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        far |= carry
        if b % 8 == 7:
            alive = far != ALL
            if not alive.all():
                row, block, far = row[alive], block[alive], far[alive]
                counters = [c[alive] for c in counters]
    near = np.unpackbits((~far).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    at, bit = np.nonzero(near)
    return row[at], block[at] * 64 + bit


def group_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of n indexes."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def _bucket_links(radius: int):
    """Links of sorted buckets: each fingerprint with the first of its group in the bucket."""

    def links(mask: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        key = values & mask
        new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (mask[1:] != mask[:-1])])
        ends = np.repeat(np.r_[new[1:], len(values)], np.diff(np.r_[new, len(values)]))
        label = group_labels(len(values), *near_pairs(values, ends, radius))
        linked = np.flatnonzero(label != np.arange(len(values)))
        pair = [pa.array(values[x].view(np.int64)) for x in (linked, label[linked])]
        return pa.RecordBatch.from_arrays(pair, ["left", "right"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((2, 0), np.uint64)  # the last bucket may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                kept = np.hstack([kept, [batch.column(i).to_numpy().view(np.uint64) for i in (0, 1)]])
                mask, values = kept
                last = np.flatnonzero((mask != mask[-1]) | (values & mask != values[-1] & mask[-1]))
                cut = last[-1] + 1 if len(last) else 0
                if cut:
                    yield links(mask[:cut], values[:cut])
                kept = kept[:, cut:]
        if kept.shape[1]:
            yield links(*kept)

    return run


def _blocks(free: list[int], parts: int) -> list[list[int]]:
    return [list(map(int, x)) for x in np.array_split(free, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """(left, right) links that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    rows = prints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    masks, found = {0: 0}, None  # signed mask of the bits a bucket agrees on: the same, unsigned
    while True:
        cuts = {
            signed: [
                mask | sum(1 << b for b in block)
                for block in _blocks([b for b in range(BITS) if not mask >> b & 1], radius + 1)
                if block
            ]
            for signed, mask in masks.items()
        }
        table = F.create_map(
            *(x for k, v in cuts.items() for x in (F.lit(k).cast("bigint"), F.array(*(F.lit(_signed(m)).cast("bigint") for m in v))))
        )
        rows = rows.select("fingerprint", F.explode(table[F.col("mask")]).alias("mask")).distinct()
        rows = rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").count()
        large = sizes.where(F.col("count") > BUCKET).select("mask", "key").checkpoint()
        small = rows.join(large, ["mask", "key"], "left_anti").repartition("mask", "key").sortWithinPartitions("mask", "key")
        links = small.select("mask", "fingerprint").mapInArrow(_bucket_links(radius), "left bigint, right bigint")
        found = links if found is None else found.union(links)
        if large.isEmpty():
            return found
        rows = rows.join(large, ["mask", "key"], "left_semi").select("fingerprint", "mask")
        masks = {_signed(m): m for v in cuts.values() for m in v}


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint BIGINT, component_id): every row with the smallest id of its near-duplicate group.

    Documents belong to one group when a chain of links joins them. Equal texts, repeated
    rows and texts without words (NULL included, fingerprint 0) link like any others. A NULL id
    keeps its row and never names a group unless the whole group has none. Other columns are not read.
    """
    shared_folder(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    nodes = connected_components(fingerprint_links(distinct, radius), "left", "right")
    rooted = distinct.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest id.

    Rows are told apart by id and text. So an id that names several texts is judged for each of
    them, and of repeated rows one stays. NULL ids come last: a row without an id stays only when
    its group has no row with one.
    """
    row_id, text = docs[id_col], docs[text_col]
    key = F.struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), F.xxhash64(text).alias("digest"))
    groups = near_duplicates(docs.select(key.alias("key"), text.alias("text")), shingle, radius, "key", "text")
    copies = groups.groupBy("key", "component_id").agg(F.count(F.lit(1)).alias("copies"))
    rest = copies.where("key <> component_id OR copies > 1").checkpoint()
    alone = docs.join(rest, key == rest["key"], "left_anti")
    repeated = rest.where("key = component_id")
    if repeated.isEmpty():  # saves a second pass over the texts
        return alone
    return alone.union(docs.join(repeated, key == repeated["key"], "left_semi").dropDuplicates([id_col, text_col]))
