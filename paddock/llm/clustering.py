"""K-means clustering of integer vectors with exact, repeatable results.

A few centroids of the start serve as pivots. A point's distances to the pivots, together with
the pivots' distances to each other, place it as the apex of a simplex over them. Two apexes
bound the distance of their points from both sides: from below by the distance between the
apexes, from above by the distance with one apex mirrored at the base. The apexes of all vectors
are computed once. In every round they rule out most centroids, and only the rest is compared
with whole vectors, in integers. Sums and means are integers too, so neither the order
of the rows nor their partitioning changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored

PIVOTS = 5
SLACK = 1e-6  # share of the squared lengths involved that rounding may hide


def integer_vectors(rows: DataFrame, size: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector): the vectors of ``size`` components, each component x turned into floor(scale * x).

    Vectors that are NULL, have another length, or hold a NULL, a NaN, an infinite value or one so
    large that squared distances would exceed 64 bits (2^27 steps for 64 components) drop out. Rows with a repeated or NULL id stay, each on its own.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    largest = math.isqrt((1 << 62) // size) // 2
    fits = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) * scale < largest, F.lit(False)))
    steps = F.transform(vector, lambda x: F.floor(x * scale).cast("bigint"))
    return rows.where(fits).select(F.col(f"`{id_col}`").alias("id"), steps.alias("vector"))


def starting_vectors(vectors: DataFrame, number: int, seed: int) -> list[list[int]]:
    """The ``number`` vectors whose ids come first by a seeded hash; fewer if there are fewer rows."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return [r.vector for r in vectors.orderBy(order, "vector").limit(number).collect()]


class PivotSimplex:
    """Places points by their distances to pivots; ``apexes`` of two points bound the distance between them."""

    def __init__(self, points: np.ndarray):
        """Takes up to PIVOTS of the points, leaving out those too close to the space that the earlier ones span."""
        self.pivots = points[:1].astype(float)
        self.base = np.zeros((0, 0))  # the other pivots as seen from the first, one lower triangular row each
        for point in points[1:].astype(float):
            apex = self.apexes(point[None])[0]
            if len(self.pivots) < PIVOTS and apex[-1] > 0.1 * np.sqrt((apex**2).sum()):
                self.base = np.block([[self.base, np.zeros((len(self.base), 1))], [apex]])
                self.pivots = np.vstack([self.pivots, point])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """One row per point: its place over the base, and its height above it last."""
        squares = np.stack([((points - p) ** 2).sum(1) for p in self.pivots], 1)
        place = np.zeros(squares.shape)
        for i, row in enumerate(self.base):
            known = place[:, :i] @ row[:i]
            place[:, i] = ((squares[:, 0] - squares[:, i + 1] + (row**2).sum()) / 2 - known) / row[i]
        place[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (place[:, :-1] ** 2).sum(1), 0))
        return place


def candidates(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each point and centroid, whether the apexes leave open that it is the nearest one."""
    shared = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(2)
    below = shared + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    above = shared + (apexes[:, None, -1] + centres[None, :, -1]) ** 2
    slack = SLACK * ((apexes**2).sum(1)[:, None] + (centres**2).sum(1)[None] + 1)
    return below - slack <= (above + slack).min(1)[:, None]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: PivotSimplex) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equally near ones the first) and its squared distance, exactly."""
    open_ = candidates(apexes, simplex.apexes(centroids))
    best, least = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, number])
        apart = vectors[rows] - centroid
        distance = np.einsum("ij,ij->i", apart, apart)
        nearer = distance < least[rows]
        best[rows[nearer]], least[rows[nearer]] = number, distance[nearer]
    return best, least


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, start: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """K-means over ``vectors`` (id, vector of bigint) from the centroids ``start``.

    Each round assigns every vector to its nearest centroid (squared Euclidean distance; the first of
    equally near ones) and moves each centroid to the floor of its vectors' mean; a centroid
    without vectors stays. Returns (id, cluster, distance) of a last assignment, one row for each
    row of ``vectors``, and the last centroids. Without centroids or vectors there are no rows.

    The driver holds the centroids only; the sums reach it as one row for each centroid and component.
    """
    kind = vectors.schema["id"].dataType.simpleString()
    none = vectors.sparkSession.createDataFrame([], f"id {kind}, cluster int, distance bigint")
    if not start:
        return none, []
    simplex = PivotSimplex(np.array(start, np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = pa.array(list(simplex.apexes(_matrix(batch.column(1), np.int64))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, apexes], ["id", "vector", "apex"])

    placed = stored(vectors.select("id", "vector").mapInArrow(place, f"id {kind}, vector array<bigint>, apex array<double>"))
    centroids = [list(c) for c in start]

    def assigned(batch: pa.RecordBatch, now: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = _matrix(batch.column("vector"), np.int64)
        return whole, *nearest(whole, _matrix(batch.column("apex"), float), now, simplex)

    def totals(now: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                whole, cluster, _ = assigned(batch, now)
                members = [whole[cluster == c] for c in range(len(now))]
                columns = [pa.array(range(len(now)), pa.int32()), pa.array(map(len, members), pa.int64())]
                columns.append(pa.array([m.sum(0) for m in members], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, ["cluster", "members", "sums"])

        return run

    for _ in range(rounds):
        parts = placed.mapInArrow(totals(np.array(centroids, np.int64)), "cluster int, members bigint, sums array<bigint>")
        parts = parts.where("members > 0").select("cluster", "members", F.posexplode("sums").alias("place", "part"))
        exact = F.sum(F.col("part").cast("decimal(38,0)")).alias("total")
        before = [list(c) for c in centroids]
        for r in parts.groupBy("cluster", "place").agg(exact, F.sum("members").alias("members")).collect():
            centroids[r.cluster][r.place] = int(r.total) // r.members
        if centroids == before:
            break  # further rounds would change nothing
    last = np.array(centroids, np.int64)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assigned(batch, last)
                columns = [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return placed.mapInArrow(label, none.schema), centroids
