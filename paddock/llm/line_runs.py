"""Removal of repeated runs of lines, with a distributed suffix array over line ids.

A document is the sequence of its lines, each named by a 127-bit hash and whether it is
long. Prefix doubling sorts the suffixes of all sequences: a suffix's rank over 2k lines
follows from its ranks over k lines at its start and k lines further on. Suffixes with equal
ranks over ``min_lines`` lines form an interval of the suffix array whose common prefix is
at least that long, so they are copies of one run. The earliest copy stays and the lines of
the later ones go; runs longer than ``min_lines`` are covered by overlapping copies, so
whole maximal runs disappear. A line of ``min_words`` or more is a passage of its own: its
later copies go whatever lines surround them, while short lines may recur.

Only suffixes that still share their prefix with another one take part in a round, and a
frequent run is reduced to one row before each shuffle that ranks it. Everything is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.tables import shared_folder

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]"
# Thai, Lao, Burmese, Khmer, Japanese and Chinese, as ranges: looking up each letter's script takes several times as long
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"


def _filled(lines: Column) -> Column:
    """Places of the lines that hold a word; runs are counted over these."""
    places = F.transform(lines, lambda line, i: F.when(line.rlike(WORD), i))
    return F.filter(places, lambda i: i.isNotNull())


def _is_long(line: Column, min_words: int) -> Column:
    """Whether a line has so many words; scripts written without spaces have one in every two letters."""
    word = rf"(?:[^{SPACE}{UNSPACED}]++|[{UNSPACED}]{{1,2}}+)"
    return line.rlike(rf"^(?:[{SPACE}]*+{word}){{{min_words}}}")


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once, with ``rank``: a number in the order of the keys.

    Range partitioning and sorting put the distinct keys in order, and the generated ids grow
    along that order. They are checkpointed, as range bounds may differ if computed again.
    The lowest bit of a rank is that of the first key, which tells long lines from short ones:
    read from the rank, it lets all uses of the rows share one shuffle of the texts' lines.
    """
    shared = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(*keys)
    order = shared.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rank = F.monotonically_increasing_id() * 2 + F.col(keys[0]).bitwiseAND(1)
    order = order.select(*keys, rank.alias("rank")).checkpoint()
    return rows.join(order, keys)


def _later_copies(ranks: DataFrame) -> DataFrame:
    """The rows of each rank except the first in the order of documents and lines."""
    place = F.struct("id", "line")
    first = ranks.groupBy("rank").agg(F.min(place).alias("first"))
    return ranks.join(first, "rank").where(place != F.col("first"))


def repeated_runs(docs: DataFrame, min_lines: int, min_words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, line): every line to remove, counted from 0 over the document's lines with a word."""
    lines = F.split(F.col("text"), "\n")
    names = F.transform(
        F.filter(lines, lambda x: x.rlike(WORD)),
        lambda x: F.struct(
            (F.shiftleft(F.xxhash64(x), 1) + _is_long(x, min_words).cast("bigint")).alias("a"),
            F.xxhash64(F.lit(1), x).alias("b"),
        ),
    )
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    rows = rows.where("id IS NOT NULL").select("id", F.posexplode(names).alias("line", "name"))
    ranks = _ranked(rows.select("id", "line", "name.a", "name.b"), ["a", "b"]).select("id", "line", "rank")
    long_lines = _later_copies(ranks.where("rank & 1 = 1")).select("id", "line")
    depth = 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        ahead = ranks.select("id", (F.col("line") - step).alias("line"), F.col("rank").alias("next"))
        pairs = ranks.join(ahead, ["id", "line"]).withColumnRenamed("rank", "here")
        ranks = _ranked(pairs, ["here", "next"]).select("id", "line", "rank")
        depth += step
    covered = F.explode(F.sequence(F.col("line"), F.col("line") + min_lines - 1))
    return _later_copies(ranks).select("id", covered.alias("line")).union(long_lines)


def without_repeated_runs(
    docs: DataFrame, min_lines: int = 2, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20
) -> DataFrame:
    """The documents with later copies of repeated line runs taken out of their text, and what was removed.

    Adds ``n_lines`` (lines with a word) and ``n_removed`` (of those); columns of these names
    are replaced, all others stay, and so does every row. A run is ``min_lines`` or more
    consecutive lines with a word, or one line of ``min_words`` or more; lines without a word
    are skipped over and stay. The first copy is the one in the document with the smallest id,
    then the earliest in it. Texts are NULL or empty as before; a document with nothing left
    keeps an empty text. A row with a NULL id is passed through, and rows that repeat an id
    share what is removed.
    """
    shared_folder(docs.sparkSession)
    runs = repeated_runs(docs, min_lines, min_words, id_col, text_col)
    removed = runs.groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("_removed"))
    rest = docs.drop("n_lines", "n_removed")
    # The documents' columns travel as one, so that none can clash with those added here.
    row = F.struct(*(F.col(f"`{c}`") for c in rest.columns)).alias("row")
    joined = rest.select(row).join(removed, F.col(f"row.`{id_col}`") == F.col("_id"), "left")
    lines = F.split(F.col(f"row.`{text_col}`"), "\n")
    joined = joined.withColumn("_lines", lines).withColumn("_filled", _filled(F.col("_lines")))
    gone = F.transform("_removed", lambda i: F.get(F.col("_filled"), i))
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(every, gone), lambda i: F.get(F.col("_lines"), i))
    columns = [
        F.when(F.col("_removed").isNull(), F.col(f"row.`{c}`")).otherwise(F.array_join(kept, "\n")).alias(c)
        if c == text_col
        else F.col(f"row.`{c}`").alias(c)
        for c in rest.columns
    ]
    return joined.select(
        *columns,
        F.coalesce(F.array_size("_filled"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("_removed"), F.lit(0)).cast("bigint").alias("n_removed"),
    )
