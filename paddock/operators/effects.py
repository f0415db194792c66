"""Regularised two-way effects: which part of a value belongs to each of its two partners.

Every row has a left partner, a right partner and a value. Each partner gets one effect, so that
the squared errors (value minus both effects) and the squared effects have the least sum.
Rows only count through their number and sum per pair of partners. The right effects follow from the left
ones, which leaves a linear system over the left partners. It is solved by conjugate gradients:
an iteration sends one number along each pair and back, and the driver program sees four sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.tables import RoundCopy

TOLERANCE = 1e-9
RESTARTS = 20


def _applied(lefts: DataFrame, pairs: DataFrame, rights: DataFrame, column: str) -> DataFrame:
    """(left, applied): the system's matrix times ``column``, which ``lefts`` holds for every left partner."""
    sent = pairs.join(lefts.select("left", F.col(column).alias("value")), "left")
    heard = sent.groupBy("right").agg(F.sum(F.col("n") * F.col("value")).alias("heard"))
    heard = heard.join(rights.select("right", "weight"), "right").select("right", (F.col("heard") / F.col("weight")).alias("heard"))
    back = pairs.join(heard, "right").groupBy("left").agg(F.sum(F.col("n") * F.col("heard")).alias("back"))
    applied = F.col("weight") * F.col(column) - F.col("back")
    return lefts.join(back, "left").select("left", applied.alias("applied"))


def two_way_effects(rows: DataFrame, left: Sequence[str], right: Sequence[str], value: str) -> tuple[DataFrame, DataFrame]:
    """(left columns, results, effect) and (right columns, results, effect) of every partner.

    ``results`` counts the partner's rows. All partner columns and values must be non-NULL. The effects are
    unique, and each equals the sum of its rows' errors. The search stops when the residual of the
    system, computed anew from the effects, is below 1e-9 of its start.
    """
    pairs = rows.select(F.struct(*left).alias("left"), F.struct(*right).alias("right"), F.col(value).cast("double").alias("value"))
    pairs = RoundCopy().write(pairs.groupBy("left", "right").agg(F.count("*").alias("n"), F.sum("value").alias("total")))

    def partners(side: str) -> DataFrame:
        sums = pairs.groupBy(side).agg(F.sum("n").alias("results"), F.sum("total").alias("total"))
        return RoundCopy().write(sums.withColumn("weight", F.col("results") + F.lit(1.0)))

    lefts, rights = partners("left"), partners("right")
    share = pairs.join(rights.select("right", (F.col("total") / F.col("weight")).alias("share")), "right")
    share = share.groupBy("left").agg(F.sum(F.col("n") * F.col("share")).alias("share"))
    state = lefts.join(share, "left").select(
        "left", "results", "weight", (F.col("total") - F.col("share")).alias("goal"), F.lit(0.0).alias("effect")
    )
    first, kept = None, RoundCopy()
    for _ in range(RESTARTS):
        state = state.join(_applied(state, pairs, rights, "effect"), "left")
        rest = F.col("goal") - F.col("applied")
        step = (rest / F.col("weight")).alias("step")
        state = kept.write(state.select("left", "results", "weight", "goal", "effect", rest.alias("rest"), step))
        size = state.agg(F.sum(F.col("rest") ** 2 / F.col("weight"))).first()[0] or 0.0
        first = size if first is None else first
        if size <= TOLERANCE**2 * first:
            break
        while size > (TOLERANCE / 10) ** 2 * first:
            state = kept.write(state.join(_applied(state, pairs, rights, "step"), "left"))
            apart, mixed, square, size = state.agg(
                F.sum(F.col("step") * F.col("applied")),
                F.sum(F.col("rest") * F.col("applied") / F.col("weight")),
                F.sum(F.col("applied") ** 2 / F.col("weight")),
                F.sum(F.col("rest") ** 2 / F.col("weight")),
            ).first()
            if not apart:
                break
            length = size / apart
            after = max(size - 2 * length * mixed + length**2 * square, 0.0)  # the size of the next rest
            rest = F.col("rest") - length * F.col("applied")
            state = state.select(
                "left",
                "results",
                "weight",
                "goal",
                (F.col("effect") + length * F.col("step")).alias("effect"),
                rest.alias("rest"),
                (rest / F.col("weight") + after / size * F.col("step")).alias("step"),
            )
            size = after
        state = state.select("left", "results", "weight", "goal", "effect")
    else:
        raise ArithmeticError("the effects did not settle")
    heard = pairs.join(state.select("left", "effect"), "left")
    heard = heard.groupBy("right").agg(F.sum(F.col("n") * F.col("effect")).alias("heard"))
    effect = (F.col("total") - F.col("heard")) / F.col("weight")
    return (
        state.select("left.*", "results", "effect"),
        rights.join(heard, "right").select("right.*", "results", effect.alias("effect")),
    )
