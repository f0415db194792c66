"""Removal of repeated byte strings, with suffix arrays and longest-previous-factor tests.

A place in a text is repeated when the ``length`` bytes that start there also start at
another place. In a suffix array the suffixes that share that many bytes stand together, and
the neighbours with the next smaller place tell whether an earlier match is long enough (the
longest previous factor); seen from the other side they tell the same of a later match.

The array is built for small parts that together hold every match:

1. The windows of ``length`` bytes are grouped by the least hash of the ``PHRASE``-byte
   phrases inside them, so equal windows meet. Only keys and places travel.
2. Groups with one member cannot hold a match. The text around the members of the others
   is cut out and sent to its group, equal cuts of one batch only once.
3. Each group's distinct cuts form one text with a suffix array, made by prefix doubling.

A group too large for one task is split again by the hash of the whole window, in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.windows import LONGEST_RUN, mixed, rolling, runs, spread

PHRASE = 32
BYTES_AT_ONCE = 1 << 20
GROUP_BYTES = 16 << 20  # of text that one group may hold in a task's memory
SPAN = "id {0}, low bigint, high bigint"


def _byte_hashes() -> np.ndarray:
    numbers = np.arange(1, 257, dtype=np.uint64)
    return mixed(numbers, numbers[::-1].copy())


def _may_repeat(text: bytes, start: int, count: int, length: int) -> bool:
    """Whether two of the ``count`` windows from ``start`` on can be equal.

    The text then has a period below ``count``, so the part that all windows share occurs again further on.
    """
    return count > 1 and text.find(text[start + count - 1 : start + length], start + count, start + count + length - 1) >= 0


def _window_keys(length: int):
    """Documents to the runs of their windows: (key, id, start, n)."""
    phrase = min(PHRASE, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _byte_hashes()
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))]
            for doc, text in enumerate(batch.column(1).to_pylist()):
                text = text or b""
                data = np.frombuffer(text, np.uint8)
                for at in range(0, len(data) - length + 1, BYTES_AT_ONCE):
                    hashes = rolling(table[data[at : at + BYTES_AT_ONCE + length - 1]], phrase)
                    key, start, count = runs(hashes, length - phrase + 1, min(LONGEST_RUN, length))
                    places = zip((start + at).tolist(), count.tolist(), strict=True)
                    periodic = [_may_repeat(text, s, n, length) for s, n in places]
                    found.append((np.full(len(key), doc), key, start + at, count, np.array(periodic)))
            doc, key, start, count, periodic = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.view(np.int64)),
                    batch.column(0).take(pa.array(doc)),
                    pa.array(start),
                    pa.array(count.astype(np.int32)),
                    pa.array(periodic),
                ],
                ["key", "id", "start", "n", "periodic"],
            )

    return run


def matched_places(cuts: list[bytes], counts: np.ndarray, group: np.ndarray, length: int, later_only: bool) -> np.ndarray:
    """For the first ``counts[i]`` places of each cut, end to end: whether a match of ``length`` bytes exists in its group.

    The suffixes are named by prefix doubling: the name of 2k bytes comes from the names of k
    bytes at the place and k further on. Names are hashes, so no round but the last has to sort;
    the suffix array is in the order of names, and suffixes that share ``length`` bytes stand
    together in it, in the order of their places. The neighbour before a suffix is then its
    next smaller place and the one after it its next larger place; an equal name means that
    the factor shared with it is long enough. ``later_only`` asks for the smaller one only.
    """
    sizes = np.fromiter(map(len, cuts), np.int64, len(cuts))
    names = rolling(_byte_hashes()[np.frombuffer(b"".join(cuts), np.uint8)], length)
    cut, place = spread(counts)
    groups = group[cut]
    names = mixed(names[(np.cumsum(sizes) - sizes)[cut] + place], groups.view(np.uint64))
    order = np.argsort(names, kind="stable")
    names, groups = names[order], groups[order]
    same = (names[1:] == names[:-1]) & (groups[1:] == groups[:-1])
    found = np.zeros(len(order), bool)
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    return found


def _spans(ids: pa.Array, start: np.ndarray, count: np.ndarray, hit: np.ndarray, length: int) -> pa.RecordBatch:
    """(id, low, high) byte spans of the hit places, which run on from ``start`` for ``count`` places in each row."""
    row, place = spread(count)
    at = np.flatnonzero(hit)
    joins = (np.diff(at) == 1) & (row[at[1:]] == row[at[:-1]])
    first, last = at[np.r_[True, ~joins][: len(at)]], at[np.r_[~joins, True][: len(at)]]
    low, high = start[row[first]] + place[first], start[row[last]] + place[last] + length
    return pa.RecordBatch.from_arrays([ids.take(pa.array(row[first])), pa.array(low), pa.array(high)], ["id", "low", "high"])


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, for a smaller shuffle."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = pa.array([squeeze(t or b"") for t in batch.column(1).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["id", "text"])


def _cut_texts(length: int, later_only: bool):
    """Texts with the runs to look at, to (key, id, start, n, cut).

    Of equal cuts in one batch only the first travels with its text. ``n`` is negative where a match is known already.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch.column("id")))
            out: list[list] = [[], [], [], [], []]
            seen: dict[tuple[int, bytes], int] = {}
            for doc, (text, places) in enumerate(zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True)):
                text = expand(text)
                for x in sorted(places, key=lambda x: x["start"]):
                    key, start, n = x["key"], x["start"], x["n"]
                    cut = text[start : start + n + length - 1]
                    first = seen.setdefault((key, cut), len(out[0]))
                    known = first != len(out[0])
                    if known and not later_only:
                        out[3][first] = -n
                    for column, value in zip(out, (key, doc, start, -n if known else n, None if known else cut), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out[0], pa.int64()),
                    batch.column("id").take(pa.array(out[1], pa.int64())),
                    pa.array(out[2], pa.int64()),
                    pa.array(out[3], pa.int32()),
                    pa.array(out[4], pa.binary()),
                ],
                ["key", "id", "start", "n", "cut"],
            )

    return run


def _match_groups(length: int, later_only: bool, group_bytes: int):
    """Sorted cuts to the spans to remove. ``cut`` is returned, for a second split, in groups too large for memory."""

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        key, start, n = (table.column(c).to_numpy() for c in ("key", "start", "n"))
        count = np.abs(n).astype(np.int64)
        hit = (n < 0)[spread(count)[0]]
        cuts: dict[tuple[int, bytes], list[int]] = {}
        for i, cut in enumerate(table.column("cut").to_pylist()):
            if cut is not None:
                cuts.setdefault((int(key[i]), cut), []).append(i)
        ends = np.cumsum(count)
        groups: dict[int, int] = {}
        for k, _ in cuts:
            groups[k] = groups.get(k, 0) + 1
        for rows in cuts.values():  # equal cuts match each other everywhere
            for i in rows[1:] if later_only else rows if len(rows) > 1 else ():
                hit[ends[i] - count[i] : ends[i]] = True
        several = [(k, cut, rows) for (k, cut), rows in cuts.items() if groups[k] > 1 or _may_repeat(cut, 0, int(count[rows[0]]), length)]
        if several:
            counts = np.array([count[rows[0]] for _, _, rows in several])
            found = matched_places([c for _, c, _ in several], counts, np.array([k for k, _, _ in several]), length, later_only)
            at = np.cumsum(counts) - counts
            for (_, _, rows), a, c in zip(several, at, counts, strict=True):
                for i in rows:
                    hit[ends[i] - c : ends[i]] |= found[a : a + c]
        ids = table.column("id").combine_chunks()
        yield _pad(_spans(ids, start, count, hit, length))

    def _pad(spans: pa.RecordBatch) -> pa.RecordBatch:
        n = spans.num_rows
        return pa.RecordBatch.from_arrays(
            [*spans.columns, pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], ["id", "low", "high", "key", "cut"]
        )

    def whole(table: pa.Table) -> Iterator[pa.RecordBatch]:
        known = pa.compute.is_null(table.column("cut"))
        yield from settle(table.filter(known))
        for b in table.filter(pa.compute.invert(known)).to_batches():
            columns = [b.column("id"), b.column("start"), b.column("n").cast(pa.int64()), b.column("key"), b.column("cut")]
            yield pa.RecordBatch.from_arrays(columns, ["id", "low", "high", "key", "cut"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = None, None  # the last group, which may go on in the next batch; its key once it is too large
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            held, key = None, table.column("key").to_numpy()
            if large is not None:
                more = int(np.searchsorted(key, large, side="right"))
                yield from whole(table.slice(0, more))
                table, key = table.slice(more), key[more:]
            if len(key):
                cut, large = int(np.searchsorted(key, key[-1])), None
                yield from settle(table.slice(0, cut))
                held = table.slice(cut)
                if held.get_total_buffer_size() > group_bytes and held.nbytes > group_bytes:
                    yield from whole(held)
                    held, large = None, key[-1]
        if held is not None:
            yield from settle(held)

    return run


def _split_again(large: DataFrame, length: int, later_only: bool) -> DataFrame:
    """(id, low, high) of the matches in groups too large for a task, one row for each window."""
    text = F.col("cut")
    each = F.transform(
        F.sequence(F.lit(1), F.abs("high").cast("int")),
        lambda i: F.struct((F.col("low") + i - 1).alias("low"), F.md5(F.substring(text, i, length)).alias("window"), (F.col("high") < 0).alias("known")),
    )
    rows = large.select("id", "key", F.inline(each))
    place = F.struct("id", "low")
    all_of = rows.groupBy("key", "window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    hit = place != F.col("first") if later_only else F.col("known") | (F.col("n") > 1)
    return rows.join(all_of, ["key", "window"]).where(hit).select("id", "low", (F.col("low") + length).alias("high"))


def without_repeated_bytes(
    docs: DataFrame, length: int = 200, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, kept_bytes BINARY, n_bytes, n_removed, n_spans): every row's UTF-8 bytes without the repeated ones.

    A byte is repeated when a string of ``length`` bytes that covers it also starts elsewhere:
    anywhere else, or with ``keep_first`` only earlier (in a row with a smaller id, or further
    ahead in the same text), so that the first copy stays. ``n_spans`` counts maximal removed
    runs. NULL and empty texts have no bytes; rows with a NULL id lose none; rows that
    repeat an id share what is removed. Other columns are not read.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    keys = source.where("id IS NOT NULL").mapInArrow(_window_keys(length), f"key bigint, id {kind}, start bigint, n int, periodic boolean")
    keys = stored(keys)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.max("periodic").alias("periodic"))
    shared = shared.where("members > 1 OR periodic").select("key")
    looked_at = keys.join(shared, "key").groupBy("id").agg(F.collect_list(F.struct("key", "start", "n")).alias("runs"))
    looked_at = stored(looked_at)  # the shuffles behind it can go before the texts travel
    packed = source.mapInArrow(_compressed, f"id {kind}, text binary")
    cuts = packed.join(looked_at, "id").select("id", "text", "runs")
    cuts = cuts.mapInArrow(_cut_texts(length, keep_first), f"key bigint, id {kind}, start bigint, n int, cut binary")
    cuts = cuts.repartition("key").sortWithinPartitions("key", "id", "start")
    matches = cuts.mapInArrow(_match_groups(length, keep_first, GROUP_BYTES), f"{SPAN.format(kind)}, key bigint, cut binary")
    matches = stored(matches)
    spans = matches.where("cut IS NULL").select("id", "low", "high")
    spans = spans.union(_split_again(matches.where("cut IS NOT NULL"), length, keep_first))
    spans = spans.groupBy("id").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    out = source.join(spans, "id", "left").select("id", "text", "low", "high")
    out = out.mapInArrow(_without_spans, f"id {kind}, kept_bytes binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return out.withColumnRenamed("id", id_col)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, low, high in zip(*(batch.column(c).to_pylist() for c in ("text", "low", "high")), strict=True):
            text, kept, at, n_spans = text or b"", [], 0, 0
            end = -1
            for a, b in sorted(zip(low or (), high or (), strict=True)):
                a, b = min(a, len(text)), min(b, len(text))
                if a > end and b > a:
                    kept.append(text[at:a])
                    n_spans += 1
                end = max(end, b)
                at = max(at, b)
            kept = b"".join([*kept, text[at:]])
            rows.append((kept, len(text), len(text) - len(kept), n_spans))
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["id", "kept_bytes", "n_bytes", "n_removed", "n_spans"])
