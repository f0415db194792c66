"""Quality rules that clean line by line before they judge a document.

Each line is tested on its own: enough plain words for its symbols (punctuation), no menu
of short links (navigation), no stock phrase of web pages (boilerplate). Failing lines are
taken out, and a document is rejected when too little of its text is left, or when it is
too short or too repetitive as a whole. A clean document with one menu line loses the line,
not its place in the corpus.

All of it is column expressions over one row at a time: nothing is shuffled, whatever the
size of a document, and memory follows the longest text of a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Phrases that mark a line as page furniture, matched in lower case.
BOILERPLATE = (
    "accept cookies|we use cookies|cookie policy|privacy policy|terms of (use|service)|enable javascript"
    "|all rights reserved|subscribe to our|sign up for|log in to|click here|read more|share this|lorem ipsum"
)
MENU = r"[|»›·•]"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # of the words, in windows of three words found twice or more
MAX_SYMBOL_PERCENT = 20  # symbols and shouting marks for each hundred words of a line
MIN_KEPT_PERCENT = 70  # of the words, in lines that pass


def words_of(text: Column) -> Column:
    """The words between ASCII white space; none for NULL."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(inner) > 0, F.split(inner, f"{WHITE}+")).otherwise(F.array().cast("array<string>"))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def line_passes(line: Column) -> Column:
    """Whether a line with a word is running text: the punctuation, navigation and boilerplate rules."""
    n_words = F.size(F.split(F.btrim(line, F.lit(BLANKS)), f"{WHITE}+"))
    symbols = _count_of(line, SYMBOLS) + F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit("!")))
    menu = F.length(line) - F.length(F.regexp_replace(line, MENU, ""))
    return (
        (symbols.cast("bigint") * 100 <= n_words.cast("bigint") * MAX_SYMBOL_PERCENT)
        & ~((menu >= 2) & (menu.cast("bigint") * 4 >= n_words))
        & ~((n_words <= 12) & F.lower(line).rlike(BOILERPLATE))
    )


def _repeated_words(windows: Column) -> Column:
    """Words inside windows of three words found twice or more; ``windows`` is sorted by hash, then place."""
    places = F.array_sort(
        F.transform(
            F.filter(
                F.transform(
                    windows,
                    lambda w, i: F.struct(
                        w["at"].alias("at"),
                        (
                            (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"])
                        ).alias("twice"),
                    ),
                ),
                lambda w: w["twice"],
            ),
            lambda w: w["at"],
        )
    )
    start = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last"))
    return F.aggregate(
        places,
        start,
        lambda s, at: F.struct((s["total"] + F.least(F.lit(3), at - s["last"])).alias("total"), at.alias("last")),
        lambda s: s["total"],
    )


def _measured(docs: DataFrame, text_col: str) -> DataFrame:
    """``row`` (all columns as they came), ``clean_text``, the counts and the verdict."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text.alias("text"))
    rows = rows.select("row", "text", words_of(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    words, lines = F.col("words"), F.col("lines")
    windows = F.when(
        F.size(words) >= 3,
        F.sort_array(
            F.transform(
                F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))),
                lambda third, i: F.struct(
                    F.xxhash64(F.get(words, i), F.get(words, i + 1), third).alias("hash"), i.alias("at")
                ),
            )
        ),
    )
    with_word = F.filter(lines, lambda x: x.rlike(WORD))
    rows = rows.select(
        "row",
        F.size("words").alias("n_words"),
        F.length(F.translate("text", BLANKS, "")).alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        with_word.alias("with_word"),
        windows.alias("windows"),
        F.filter(lines, lambda x: ~x.rlike(WORD) | line_passes(x)).alias("passing"),
    )
    rows = rows.select(
        "row",
        F.array_join("passing", "\n").alias("clean_text"),
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("with_word") - F.size(F.array_distinct("with_word"))).alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("windows")), F.lit(0)).alias("n_repeat_words"),
    )
    rows = rows.withColumns({c: F.col(c).cast("bigint") for c in COUNTS})  # percentages of long texts exceed 32 bits
    left = F.length(F.translate("clean_text", BLANKS, "")).cast("bigint")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.select(
        "row",
        "clean_text",
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & (left * 100 >= F.col("word_chars") * MIN_KEPT_PERCENT)).alias("kept"),
    )


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, clean_text, counts, base_failed, kept): the verdict on every row, and its text without failing lines.

    ``clean_text`` is the text with the lines that fail taken out (lines without a word
    stay). NULL and empty texts have no words, fail the base rule and give an empty text.
    Repeated rows get repeated verdicts; other columns are not read.
    """
    rows = _measured(docs.select(f"`{id_col}`", f"`{text_col}`"), text_col)
    return rows.select(F.col("row")[id_col].alias(id_col), "clean_text", *COUNTS, "base_failed", "kept")


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that the rules keep, with all their columns and without the lines that fail."""
    # A filter pushed below the measurements would compute them again for every word; one on a
    # column that depends on the task stays above them.
    here = F.spark_partition_id() >= 0
    rows = _measured(docs, text_col).withColumn("kept", F.col("kept") & here).where("kept")
    return rows.select(
        *(F.col("clean_text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns)
    )
