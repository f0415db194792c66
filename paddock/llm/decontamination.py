"""Removal of documents that contain benchmark passages, exactly or with small edits.

An item of n characters may differ in up to n / ``CHARS_PER_ERROR`` edits. Cut into one
piece more than that, an edited copy still holds at least one piece unchanged (pigeonhole).
One automaton finds all pieces of all items in a single pass over a text, and around each
hit the item's true edit distance is computed with bit-parallel columns (Myers), so common
phrases that only share a piece are let go. Items too short for an edit are found as exact
copies that start and end with whole words. Short items that are common phrases also occur in
clean text; callers who want to keep it leave them out.

The benchmark is the fixed side. It is read in blocks of bounded size, each sent to the
tasks and run over all documents. A pass is finished before the next block is sent, so a large
benchmark means more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paddock.llm.storage import stored

CHARS_PER_ERROR = 20
BLOCK_CHARS = 4_000_000  # of items in one pass over the documents


def plain(text: str) -> str:
    """The text in lower case with single spaces, the form in which items and documents are compared."""
    return " ".join(text.lower().split())


def closest_distance(places: dict[str, int], size: int, text: str, enough: int) -> int:
    """Smallest edit distance between a pattern and any part of the text; stops early at ``enough``.

    ``places`` has a bit for every place of a character in the pattern. The integers hold one
    column of the distance table: where it steps up and where it steps down.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance, best = full, 0, size, size
    for char in text:
        same = places.get(char, 0)
        level = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(level | up)), up & level
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
            if distance < best:
                best = distance
                if best <= enough:
                    break
        same |= down
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(same | rise)) & full, rise & same & full
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether a part of the text neither starts nor ends inside a word."""
    return not any(0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum() for i in (start, end))


class PassageFinder:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for key, text in items:
            budget = len(text) // CHARS_PER_ERROR
            places: dict[str, int] = {}
            for i, char in enumerate(text):
                places[char] = places.get(char, 0) | 1 << i
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((key, len(text), budget, places))
        self.pieces = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str | None, first_only: bool = False) -> list[tuple[object, int]]:
        """(item, distance) of the items within their edit budget of some part of the text."""
        text = plain(text or "")
        starts: dict[int, list[int]] = {}
        for end, (size, where) in self.pieces.iter(text):
            for item, offset in where:
                starts.setdefault(item, []).append(end + 1 - size - offset)
        found = []
        for item, at in starts.items():
            key, size, budget, places = self.items[item]
            if not budget:
                at = [s for s in at if whole_words(text, s, s + size)]
            best = budget + 1
            for low, high in _merged([(max(0, s - budget), s + size + budget) for s in at]):
                best = min(best, closest_distance(places, size, text[low:high], 0))
                if not best or first_only and best <= budget:
                    break
            if best <= budget:
                found.append((key, best))
                if first_only:
                    break
        return found


def _merged(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Overlapping spans joined, so that no part of a text is compared twice with an item."""
    if not spans:
        return
    spans.sort()
    low, high = spans[0]
    for a, b in spans[1:]:
        if a > high:
            yield low, high
            low, high = a, b
        high = max(high, b)
    yield low, high


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The searchable items in blocks of bounded size; NULL and blank texts and exact repeats are left out."""
    rows = items.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).where(F.col(f"`{text_col}`").isNotNull())
    block, size = [], 0
    for key, text in rows.distinct().toLocalIterator():
        text = plain(text)
        if text:
            block.append((key, text))
            size += len(text)
            if size >= BLOCK_CHARS:
                yield block
                block, size = [], 0
    if block:
        yield block


def find_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """(id, item, distance): one row for each document and each item it contains within the edit budget.

    A NULL or empty text contains nothing; a repeated row repeats its matches; the items'
    text column is ``text``. Other columns are not read.
    """
    source = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string"))
    kinds = source.schema[0].dataType, items.schema[item_col].dataType
    schema = f"`{id_col}` {kinds[0].simpleString()}, `{item_col}` {kinds[1].simpleString()}, distance int"

    def finder(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = PassageFinder(shared.value)
            for batch in batches:
                rows = [(i, *f) for i, t in enumerate(batch.column(1).to_pylist()) for f in passages.find(t)]
                at, keys, distances = zip(*rows, strict=True) if rows else ((), (), ())
                ids = batch.column(0).take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(keys, to_arrow_type(kinds[1])), pa.array(distances, pa.int32())],
                    [id_col, item_col, "distance"],
                )

        return run

    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, item_col, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = found.union(stored(source.mapInArrow(finder(shared), schema)))
        shared.destroy()
    return found


def without_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The documents that contain no item, with all their columns; rows are judged one by one and nothing is shuffled."""
    at = docs.columns.index(text_col)

    def keeper(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = PassageFinder(shared.value)
            for batch in batches:
                clean = [not passages.find(t, first_only=True) for t in batch.column(at).to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run

    shared = None
    for block in item_blocks(items, item_col, "text"):
        if shared:
            docs = stored(docs)
            shared.destroy()
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = docs.mapInArrow(keeper(shared), docs.schema)
    return docs
