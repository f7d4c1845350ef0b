"""Near-duplicate vectors by an inverted multi-index.

Each half of the unit vectors has its own codebook, and the pairs of codes
form a grid of cells. A vector visits the cells nearest to it, in the order
of the multi-sequence algorithm, until it has passed the distance within
which nearly all vectors at the similarity bound have their cell. The cosine
of every pair met there is then computed in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.arrays import starts_of
from churnflow.llm.components import connected_components, tile_labels
from churnflow.session import run_folder

UNITS = "vec_id long, vector binary"
# ``nest`` is the cell of the vector itself; its row there also lists all cells that it visits.
VISITS = "cell int, home boolean, nest int, visited array<int>, id long, copies long, vector binary"
SAMPLE = 20_000
CELL_VECTORS = 200
MAX_CODES = 256
TARGET_RECALL = 0.999
BLOCK = 1500


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return np.maximum(0, (points ** 2).sum(1)[:, None] - 2 * points @ codes.T + (codes ** 2).sum(1))


def _codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``size`` clusters by Lloyd's rounds from evenly spaced rows."""
    codes = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(points, codes).argmin(1)
        counts = np.bincount(nearest, minlength=len(codes))
        for column in range(points.shape[1]):
            sums = np.bincount(nearest, points[:, column], len(codes))
            codes[counts > 0, column] = sums[counts > 0] / counts[counts > 0]
    return codes


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how much further than its nearest cell a vector looks."""

    codes: tuple[np.ndarray, np.ndarray]
    reach: float

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """Each vector's own cell, and all cells that it visits."""
        tables = [_distances(h, c) for h, c in zip(_halves(vectors), self.codes)]
        orders = [t.argsort(1, kind="stable") for t in tables]
        width = len(self.codes[1])
        own = orders[0][:, 0] * width + orders[1][:, 0]
        ranked = [np.take_along_axis(t, o, 1).tolist() for t, o in zip(tables, orders)]
        visits = []
        for first, second, left, right in zip(*ranked, orders[0].tolist(), orders[1].tolist()):
            limit = first[0] + second[0] + self.reach
            heap, seen = [(first[0] + second[0], 0, 0)], []
            while heap and heap[0][0] <= limit:
                _, i, j = heapq.heappop(heap)
                seen.append(left[i] * width + right[j])
                if j + 1 < len(second):
                    heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
                if not j and i + 1 < len(first):
                    heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
            visits.append(seen)
        return own, visits


def fit_index(vectors: np.ndarray, total: int, cosine: float, recall: float = TARGET_RECALL) -> MultiIndex:
    """Codebooks for ``total`` vectors from a sample, with the reach that finds the ``recall``
    share of partners set at exactly ``cosine`` from sample vectors in random directions."""
    size = int(np.clip(np.ceil(np.sqrt(total / CELL_VECTORS)), 1, MAX_CODES))
    codes = tuple(_codebook(h, size) for h in _halves(vectors))
    aside = np.random.default_rng(0).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partners = cosine * vectors + np.sqrt(1 - cosine ** 2) * aside
    extra = np.zeros(len(vectors))
    for own, other, book in zip(_halves(vectors), _halves(partners), codes):
        far = _distances(own, book)
        extra += far[np.arange(len(own)), _distances(other, book).argmin(1)] - far.min(1)
    return MultiIndex(codes, float(np.quantile(extra, recall)) + 1e-9)


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = [], []
        for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("vector")):
            if values.is_valid and values.values.null_count == 0 and len(values.values):
                vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
                largest = np.abs(vector).max()
                if np.isfinite(largest) and largest > 0:
                    vector = vector / largest
                    ids.append(vec_id)
                    vectors.append((vector / np.linalg.norm(vector)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())], ["vec_id", "vector"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _tile(rows: pa.Table, cosine: float) -> pa.Table:
    """Links between the visiting vectors and the members of one cell block.

    A member that visits its guest's cell counts the link there, any other counts it here.
    """
    home = rows["home"].to_numpy()
    ids, copies, vectors = rows["id"].to_numpy(), rows["copies"].to_numpy(), _matrix(rows["vector"])
    linked = vectors[~home] @ vectors[home].T >= cosine
    linked &= ids[~home][:, None] != ids[home][None, :]
    labels, member_labels = tile_labels(linked, ids[~home], ids[home])
    found, reached = linked.any(axis=1), linked.any(axis=0)
    nests, nest = np.unique(rows["nest"].to_numpy()[~home], return_inverse=True)
    visited = rows["visited"].combine_chunks().filter(pa.array(home))
    cells, member = visited.flatten().to_numpy(), np.repeat(np.arange(len(visited)), visited.value_lengths().to_numpy())
    met = np.isin(cells, nests)
    returned = np.zeros((len(nests), len(visited)), bool)
    returned[np.searchsorted(nests, cells[met]), member[met]] = True
    one_sided = copies[~home] @ (linked & ~returned[nest])
    return pa.table({"a": np.concatenate([ids[~home][found], ids[home][reached]]),
                     "b": np.concatenate([labels[found], member_labels[reached]]),
                     "links": np.concatenate([(linked @ copies[home])[found], one_sided[reached]])})


def join_vectors(rows: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link the vectors of ``rows`` whose cosine is at least ``cosine``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (whether that is the vector itself).
    Vectors that are null, empty or zero, or hold a null or non-finite number,
    link with nothing, and vectors link only with those of their own length.
    Equal vectors are compared once, whatever their number.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "vectors")
    source = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    source.where("vec_id is not null").mapInArrow(_unit_vectors, UNITS).write.parquet(f"{folder}/units")
    units = spark.read.schema(UNITS).parquet(f"{folder}/units")
    units.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).write.parquet(f"{folder}/classes")
    classes = spark.read.schema("vector binary, id long, copies long").parquet(f"{folder}/classes")
    sizes = [r["size"] for r in classes.select(F.length("vector").alias("size")).distinct().collect()]
    tiles = None
    for size in sizes:
        same = classes.where(F.length("vector") == size)
        sample = same.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
        index = fit_index(_matrix(sample["vector"]), same.count(), cosine)

        def visit(batches: Iterator[pa.RecordBatch], index: MultiIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 2000):
                    part = batch.slice(start, 2000)
                    own, visits = index.cells(_matrix(part.column("vector")))
                    counts = np.array([len(v) for v in visits])
                    row = np.concatenate([np.arange(len(part)), np.repeat(np.arange(len(part)), counts)])
                    cells = np.concatenate([np.array(v, np.int64) for v in visits])
                    # Only the first rows, those in the vectors' own cells, have a list that is not empty.
                    ends = pa.array(np.append(starts_of(counts), np.full(len(cells), len(cells))), pa.int32())
                    taken = part.select(["id", "copies", "vector"]).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([own, cells]), pa.int32()), pa.array(np.arange(len(row)) < len(part)),
                         pa.array(own[row], pa.int32()), pa.ListArray.from_arrays(ends, pa.array(cells, pa.int32())), *taken.columns],
                        ["cell", "home", "nest", "visited", "id", "copies", "vector"])

        same.mapInArrow(visit, VISITS).write.parquet(f"{folder}/visits-{size}")
        visits = spark.read.schema(VISITS).parquet(f"{folder}/visits-{size}")
        # At most MAX_CODES squared cells, so this table may be broadcast.
        blocks = visits.groupBy("cell").agg(
            F.ceil(F.count_if("home") / BLOCK).alias("homes"), F.ceil(F.count_if(~F.col("home")) / BLOCK).alias("guests"))
        dealt = visits.join(F.broadcast(blocks.where("homes > 0")), "cell")
        own_block = F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("guests")))
        dealt = dealt.withColumn("own", own_block).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.when(F.col("home"), F.col("guests")).otherwise(F.col("homes")) - 1)))
        dealt = dealt.select("cell", "home", "nest", "visited", "id", "copies", "vector", F.when(F.col("home"), F.col("own")).otherwise(
            F.col("other")).alias("home_block"), F.when(F.col("home"), F.col("other")).otherwise(F.col("own")).alias("guest_block"))
        found = dealt.groupBy("cell", "home_block", "guest_block").applyInArrow(lambda t: _tile(t, cosine), "a long, b long, links long")
        tiles = found if tiles is None else tiles.union(found)
    if tiles is None:
        tiles = spark.createDataFrame([], "a long, b long, links long")
    tiles.write.parquet(f"{folder}/links")
    links = spark.read.schema("a long, b long, links long").parquet(f"{folder}/links")
    direct = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    reached = classes.join(direct, "id", "left").join(connected_components(links), "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    known = units.join(reached, "vector").select("vec_id", "n_links", "component_id")
    return source.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
