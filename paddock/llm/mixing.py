"""Mixing of sources to target weights, by whole documents and without sorting them.

Every document has a fixed hash. A source's budget becomes a threshold: documents with a
hash below it get one copy more than the others. To find the threshold, the words are summed by source
and hash bucket; the bucket in which the budget runs out is cut into finer buckets, and only its
documents are read again, until it holds one hash. A larger budget has a larger threshold, so a
grown mix keeps all documents of the smaller one, and repeated runs agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.operators.ordered import rank_within

WORD = r"[^ \t-\r]+"
HASH_BITS = 60
BUCKET_BITS = 12


def repeating_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """(source, weight): the sources in code point order, a NULL one last, with the given weights over and over."""
    sources = docs.select(F.col(f"`{source_col}`").alias("source")).distinct()
    ranked = rank_within(sources, [], [F.col("source").asc_nulls_last()], "rank")
    table = F.array(*map(F.lit, weights)).cast("array<double>")
    return ranked.select("source", F.get(table, (F.col("rank") - 1) % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, most_copies: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size, weight): the total size shared by weight.

    No target exceeds ``most_copies`` times its source's size; what a source cannot take is shared by
    weight among the others. Each round caps every source above its limit at once, and ends when there is none.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    share, capped = 0.0, -1
    while True:
        full = F.col("weight") * share >= limit
        state = sizes.agg(
            F.count_if(full), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if state[0] == capped or not state[2]:
            return sizes.select("source", "source_size", F.least(limit, F.col("weight") * share).alias("target"))
        capped, share = state[0], (total - state[1]) / state[2]


def _same_source(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with the columns that ``b`` has for their source, NULL being a source like others."""
    return a.join(b.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): for each (source, budget), documents with smaller hashes come as near the budget as whole ones can."""
    now = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("bigint").alias("low"))
    rows = sizes
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        rows = _same_source(rows.select("source", "size", "hash"), now.select("source", "left", "low"))
        rows = rows.where(F.shiftright("hash", shift + BUCKET_BITS) == F.shiftright("low", shift + BUCKET_BITS))
        if shift < HASH_BITS - BUCKET_BITS:
            rows = stored(rows)  # the documents of one bucket for each source
        bucket = F.shiftright("hash", shift)
        sums = rows.groupBy("source", "left", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        order = Window.partitionBy("source").orderBy("bucket")  # at most 2 ** BUCKET_BITS rows for each source
        sums = sums.withColumn("upto", F.sum("words").over(order)).where("upto > left")
        first = sums.groupBy("source").agg(F.min_by(F.struct("bucket", "words", "upto", "left"), "bucket").alias("at"))
        left = F.col("at.left") - F.col("at.upto") + F.col("at.words")
        low = F.shiftleft("at.bucket", shift)
        now = stored(first.select("source", left.alias("left"), low.alias("low"), F.col("at.words").alias("words")))
    # The last bucket holds one hash: its documents go to the side that is nearer to the budget.
    return now.select("source", (F.col("low") + F.when(F.col("left") * 2 > F.col("words"), 1).otherwise(0)).alias("threshold"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    most_copies: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """(id, source, size, source_size, target, taken): the words of each document, and how many of them the mix takes.

    The mix is as large as all documents together, shared over the sources by ``weights`` (source,
    weight), each source repeated at most ``most_copies`` times (see ``source_targets``). ``taken`` is a
    multiple of ``size``: a source is taken whole as often as its target allows, and
    once more in the documents below a hash threshold. A source's sum is off by at most
    half of the document at the threshold.

    NULL and empty texts have no words and are taken zero times. A NULL source is a source; sources without a
    weight, or with a NULL one, get none. Rows with one id share a hash and so their fate. Other columns are not read.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    ident = F.col(f"`{id_col}`")
    sizes = stored(
        docs.select(
            ident.alias("id"),
            F.col(f"`{source_col}`").alias("source"),
            F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
            F.shiftrightunsigned(F.xxhash64(ident), 64 - HASH_BITS).alias("hash"),
        )
    )
    of_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    of_source = of_source.join(weighted, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    targets = stored(source_targets(of_source.fillna(0.0, ["weight"]), most_copies))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("copies", whole.cast("bigint"))
    budgets = targets.select("source", (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"))
    thresholds = _thresholds(sizes, budgets.where("budget > 0"))
    thresholds = thresholds.withColumnRenamed("source", "_source")
    plan = targets.join(thresholds, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    extra = F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    return _same_source(sizes, plan).select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("copies") + extra)).alias("taken"),
    )
