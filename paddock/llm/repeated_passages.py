"""Removal of passages of words that occurred earlier, with prefix-partitioned suffix trees.

A passage is repeated when ``length`` consecutive words of a text also start somewhere
earlier. Seen as suffixes of all texts, its copies hang below one node of the suffix tree,
at least ``length`` words deep. The tree is never built whole:

* The suffixes are split by prefix. A group holds the windows around one short phrase of
  ``PHRASE`` words, and a phrase so common that its group would not fit in memory has its
  group split again by the longest prefix that matters, all ``length`` words.
* Each group is sorted into its part of the tree. Only nodes ``length`` words deep count,
  so a suffix is kept as hashes of its phrase and of its whole window. The first leaf below
  such a node stays, all later ones are repeats, and neighbouring repeats join into maximal ones.
* Copies that meet in one batch of documents are settled there and travel as one row, so
  a text copied over a third of the corpus doesn't flood one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.windows import mixed, rolling, runs, spread

PHRASE = 8
GROUP_ROWS = 200_000  # runs of windows that one group may hold in a task's memory
WORDS_AT_ONCE = 1 << 20
BYTES = 6  # of a window's hash; with the phrase's 64 bits, 112 bits tell windows apart
RUN = "key bigint, id {0}, start bigint, n int, windows binary"


def _word_hashes(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The words' hashes in slices that overlap by a window less one word, with the place of each slice."""
    words = text.split()  # of bytes: exactly the ASCII white space
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    for at in range(0, len(words) - length + 1, WORDS_AT_ONCE):
        yield at, hashes[at : at + WORDS_AT_ONCE + length - 1]


def _window_runs(length: int):
    """Documents to runs of windows; ``n`` is 0 less the run's windows where they are known to be repeats."""
    phrase = min(PHRASE, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch.column(0)))  # so that the first of equal runs is the earliest
            found = []
            for doc, text in enumerate(batch.column(1).to_pylist()):
                for at, hashes in _word_hashes(text or b"", length):
                    key, start, count = runs(rolling(hashes, phrase), length - phrase + 1, length)
                    found.append((np.full(len(key), doc), key, start + at, count, rolling(hashes, length)))
            if not found:
                continue
            doc, key, start, count, windows = map(np.concatenate, zip(*found, strict=True))
            ends = np.cumsum(count)
            # Equal first and last windows and equal counts make equal runs, as a run is no longer than a window.
            content = mixed(mixed(windows[ends - count], windows[ends - 1]), key + count.astype(np.uint64))
            order = np.argsort(content, kind="stable")
            again = np.zeros(len(key), bool)
            again[order[1:]] = content[order[1:]] == content[order[:-1]]
            raw = windows.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :BYTES]
            sent = np.ascontiguousarray(raw[~again[np.repeat(np.arange(len(key)), count)]]).reshape(-1)
            offsets = np.r_[0, np.cumsum(np.where(again, 0, count * BYTES))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.where(again, content, key).view(np.int64)),
                    batch.column(0).take(pa.array(doc)),
                    pa.array(start.astype(np.int64)),
                    pa.array(np.where(again, -count, count).astype(np.int32)),
                    pa.BinaryArray.from_buffers(pa.binary(), len(key), [None, pa.py_buffer(offsets), pa.py_buffer(sent)]),
                ],
                ["key", "id", "start", "n", "windows"],
            )

    return run


def _repeats(length: int, group_rows: int):
    """Sorted runs to (id, low, high) word spans to remove; runs of a group too large for memory come back whole."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        key, start, n = (table.column(c).to_numpy() for c in ("key", "start", "n"))
        fresh = n > 0
        count = np.abs(n)
        row, place = spread(count)
        repeated = ~fresh[row]
        raw = np.frombuffer(b"".join(table.column("windows").to_pylist()), np.uint8).reshape(-1, BYTES)
        windows = np.zeros((len(raw), 8), np.uint8)
        windows[:, :BYTES] = raw
        windows = windows.view("<u8").reshape(-1)
        open_rows = np.flatnonzero(fresh[row])
        keys = key[row[open_rows]]
        order = np.lexsort((windows, keys)) if len(windows) else np.empty(0, np.int64)  # stable: the earliest leaf first
        same = (windows[order[1:]] == windows[order[:-1]]) & (keys[order[1:]] == keys[order[:-1]])
        repeated[open_rows[order[1:][same]]] = True
        at = np.flatnonzero(repeated)
        if len(at):
            joins = (np.diff(at) == 1) & (row[at[1:]] == row[at[:-1]])
            first, last = at[np.r_[True, ~joins]], at[np.r_[~joins, True]]
        else:
            first = last = at
        low, high = start[row[first]] + place[first], start[row[last]] + place[last] + length
        ids = table.column("id").combine_chunks().take(pa.array(row[first]))
        return _spans(ids, low, high, pa.nulls(len(low), pa.int64()), pa.nulls(len(low), pa.binary()))

    def _spans(ids, low, high, key, windows) -> pa.RecordBatch:
        columns = [ids, pa.array(low, pa.int64()), pa.array(high, pa.int64()), key, windows]
        return pa.RecordBatch.from_arrays(columns, ["id", "low", "high", "key", "windows"])

    def whole(table: pa.Table) -> Iterator[pa.RecordBatch]:
        fresh = pa.compute.greater(table.column("n"), 0)
        yield settle(table.filter(pa.compute.invert(fresh)))
        for b in table.filter(fresh).to_batches():
            yield _spans(b.column("id"), b.column("start"), b.column("start"), b.column("key"), b.column("windows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = None, None  # the last group, which may go on in the next batch; its key once it is too large
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            held = None
            key = table.column("key").to_numpy()
            if large is not None:
                more = int(np.searchsorted(key, large, side="right"))
                yield from whole(table.slice(0, more))
                table, key = table.slice(more), key[more:]
            if len(key):
                cut, large = int(np.searchsorted(key, key[-1])), None
                yield settle(table.slice(0, cut))
                held = table.slice(cut)
                if held.num_rows > group_rows:
                    yield from whole(held)
                    held, large = None, key[-1]
        if held is not None:
            yield settle(held)

    return run


def _later_windows(large: DataFrame, length: int) -> DataFrame:
    """(id, low, high) of the repeats in groups split again by their whole windows."""
    each = F.transform(
        F.sequence(F.lit(0), (F.octet_length("windows") / BYTES).cast("int") - 1),
        lambda i: F.struct((F.col("low") + i).alias("low"), F.substring("windows", i * BYTES + 1, BYTES).alias("window")),
    )
    rows = large.select("id", "key", F.inline(each))
    first = rows.groupBy("key", "window").agg(F.min(F.struct("id", "low")).alias("first"))
    later = rows.join(first, ["key", "window"]).where(F.struct("id", "low") != F.col("first"))
    return later.select("id", "low", (F.col("low") + length).alias("high"))


def repeated_spans(docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, low, high): spans of words, end excluded, that are repeats of earlier ones; spans may overlap."""
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.where("id IS NOT NULL").mapInArrow(_window_runs(length), RUN.format(kind))
    found = found.repartition("key").sortWithinPartitions("key", "id", "start")
    spans = found.mapInArrow(
        _repeats(length, GROUP_ROWS), f"id {kind}, low bigint, high bigint, key bigint, windows binary"
    )
    spans = stored(spans)
    settled = spans.where("windows IS NULL").select("id", "low", "high")
    return settled.union(_later_windows(spans.where("windows IS NOT NULL"), length))


def without_repeated_passages(
    docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, kept_text, n_words, n_removed): every row's words without those in repeated passages, joined by one space.

    Words stand between ASCII white space. A word goes when some window of ``length`` words
    that covers it also starts earlier: in a row with a smaller id, or further ahead in the
    same text. NULL and empty texts have no words; rows with a NULL id lose none; rows that
    repeat an id share what is removed. Other columns are not read.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    spans = repeated_spans(docs, length, id_col, text_col)
    spans = spans.groupBy("id").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    kind = source.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, low, high in zip(*(batch.column(c).to_pylist() for c in ("text", "low", "high")), strict=True):
                words = (text or b"").split()
                sizes.append(len(words))
                if low:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, np.minimum(low, len(words)), 1)
                    np.add.at(edges, np.minimum(high, len(words)), -1)
                    kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
                    words = [words[i] for i in kept]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(sizes, pa.int64()),
                    pa.array(removed, pa.int64()),
                ],
                ["id", "kept_text", "n_words", "n_removed"],
            )

    joined = source.join(spans, "id", "left").select("id", "text", "low", "high")
    out = joined.mapInArrow(cut, f"id {kind}, kept_text string, n_words bigint, n_removed bigint")
    return out.withColumnRenamed("id", id_col)
