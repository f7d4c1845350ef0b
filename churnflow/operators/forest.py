"""A random forest of deep trees, grown where Spark brings each node's rows together.

Nodes with many rows are split level by level: every task counts labels per
node, feature and bin, and Spark adds the counts up. Once a node has few
enough rows they are shuffled to one task, which grows the rest of the branch.
So a small node costs its own rows and not a table of counts in every task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import parquet
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.session import file_system, let_workers_import, run_folder

LEAF, BRANCH = 254, 255  # marks in place of a node's feature: an end, or a branch kept in a row of its own
BRANCH_ROWS = 400_000
ROWS_AT_ONCE = 100_000
NODES_AT_ONCE = 500
CUT_ROWS = 10_000
# Chance of 0, 1, 2, ... draws of a row by a bootstrap sample as large as the table.
DRAWS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))
BRANCHES = "tree int, branch int, feature binary, bin binary, child binary, chance binary, gains array<double>"


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Pseudo-random 64-bit numbers that depend on each value and the salt alone."""
    x = values.astype(np.uint64) + np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def drawn_features(keys: np.ndarray, n_features: int, chosen: int) -> np.ndarray:
    """For each node key, ``chosen`` different features."""
    order = np.stack([mixed(keys, f + 1) for f in range(n_features)], axis=1)
    return np.sort(np.argsort(order, axis=1)[:, :chosen], axis=1)


def count_labels(x: np.ndarray, label: np.ndarray, draws: np.ndarray, at: np.ndarray, features: np.ndarray,
                 bins: int) -> np.ndarray:
    """Drawn rows per node, drawn feature, bin and label."""
    nodes, chosen = features.shape
    counts = np.empty((nodes, chosen, bins, 2))
    row = np.arange(len(x))
    for j in range(chosen):
        cell = ((at * bins + x[row, features[at, j]]) << 1) + label
        counts[:, j] = np.bincount(cell, draws, nodes * bins * 2).reshape(nodes, bins, 2)
    return counts


def best_cuts(counts: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per node the place of the best feature, its last bin on the left, the gain in Gini impurity
    times the node's weight (0: no cut leaves ``least`` rows on both sides) and the chance of label 1."""
    left = np.cumsum(counts, axis=2)
    total = left[:, :, -1:]
    right = total - left
    fits = (left.sum(axis=3) >= least) & (right.sum(axis=3) >= least)

    def impurity(part: np.ndarray) -> np.ndarray:
        both = part * weights
        size = both.sum(axis=3)
        return 2 * both[..., 0] * both[..., 1] / np.where(size > 0, size, 1)

    gain = np.where(fits, impurity(total) - impurity(left) - impurity(right), 0.0).reshape(len(counts), -1)
    best = gain.argmax(axis=1)
    whole = total[:, 0, 0] * weights
    gains = gain[np.arange(len(gain)), best]
    gains = np.where(gains > 1e-9 * whole.sum(axis=1), gains, 0.0)
    return best // counts.shape[2], best % counts.shape[2], gains, whole[:, 1] / np.maximum(whole.sum(axis=1), 1e-300)


def grow_branch(x: np.ndarray, label: np.ndarray, draws: np.ndarray, key: int, depth: int, rules: dict) -> dict:
    """All nodes below one node, level by level; children lie side by side, the left one first."""
    keys, at = np.array([key], dtype=np.uint64), np.zeros(len(x), dtype=np.int64)
    levels, used, gains = [], 1, np.zeros(x.shape[1])
    while True:
        features = drawn_features(keys, x.shape[1], rules["chosen"])
        counts = count_labels(x, label, draws, at, features, rules["bins"])
        found = [best_cuts(counts[i:i + NODES_AT_ONCE], rules["weights"], rules["least"]) for i in range(0, len(keys), NODES_AT_ONCE)]
        place, cut, gain, chance = map(np.concatenate, zip(*found))
        split = (gain > 0) & (depth < rules["depth"])
        feature = features[np.arange(len(keys)), place]
        gains += np.bincount(feature[split], gain[split], x.shape[1])
        first = 2 * (np.cumsum(split) - 1)
        levels.append((np.where(split, feature, LEAF).astype(np.uint8), cut.astype(np.uint8),
                       np.where(split, used + first, 0).astype(np.int32), chance.astype(np.float32)))
        if not split.any():
            break
        used += 2 * int(split.sum())
        live = split[at]
        x, label, draws, at = x[live], label[live], draws[live], at[live]
        at = first[at] + (x[np.arange(len(x)), feature[at]] > cut[at])
        keys = np.stack([mixed(keys[split], 101), mixed(keys[split], 102)], axis=1).ravel()
        depth += 1
    parts = [np.concatenate(p) for p in zip(*levels)]
    return dict(zip(("feature", "bin", "child", "chance"), (p.tobytes() for p in parts))) | {"gains": gains.tolist()}


class Tops:
    """The upper nodes of all trees; a node that is not split yet is an open branch."""

    def __init__(self, trees: int, seed: int):
        self.feature = np.full(trees, BRANCH, dtype=np.uint8)
        self.bin, self.child = np.zeros(trees, dtype=np.uint8), np.zeros(trees, dtype=np.int32)
        self.chance, self.depth = np.zeros(trees, dtype=np.float32), np.zeros(trees, dtype=np.int64)
        self.tree = np.arange(trees)
        self.key = mixed(np.arange(trees), seed)

    def split(self, node: int, feature: int, cut: int) -> None:
        self.feature[node], self.bin[node], self.child[node] = feature, cut, len(self.feature)
        for name, values in (("feature", [BRANCH] * 2), ("bin", [0, 0]), ("child", [0, 0]), ("chance", [0, 0]),
                             ("depth", [self.depth[node] + 1] * 2), ("tree", [self.tree[node]] * 2),
                             ("key", [mixed(self.key[node:node + 1], s)[0] for s in (101, 102)])):
            old = getattr(self, name)
            setattr(self, name, np.concatenate([old, np.array(values, dtype=old.dtype)]))


def descend(nodes, x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The node at which each row ends, from the node ``at`` which it starts."""
    at = at.copy()
    live = np.flatnonzero(nodes.feature[at] < LEAF)
    while len(live):
        here = at[live]
        here = nodes.child[here] + (x[live, nodes.feature[here]] > nodes.bin[here])
        at[live] = here
        live = live[nodes.feature[here] < LEAF]
    return at


def bin_cuts(rows: DataFrame, bins: int) -> list[list[float]]:
    """For each feature ascending cuts between at most ``bins`` bins, from the ``CUT_ROWS`` rows with the smallest hashes."""
    some = rows.orderBy("row").limit(CUT_ROWS).toPandas()
    values, cuts = np.stack(some["x"].to_numpy()), []
    for column in values.T:
        found = np.unique(column[~np.isnan(column)])
        if len(found) > bins:
            cuts.append(np.unique(np.nanquantile(column, np.arange(1, bins) / bins, method="lower")).tolist())
        else:
            cuts.append(((found[1:] + found[:-1]) / 2).tolist())
    return cuts


def binned(values: np.ndarray, cuts: list[list[float]]) -> np.ndarray:
    """Bin of every value: how many of its feature's cuts lie below it."""
    return np.stack([np.searchsorted(np.array(c), values[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)


def _slices(batches: Iterator[pa.RecordBatch], cuts: list[list[float]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bins, labels and row hashes of many rows at a time."""
    held, size = [], 0
    for batch in batches:
        x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
        held.append((binned(x, cuts), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)))
        size += len(x)
        if size >= ROWS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _sampled(part: tuple, tops: Tops, trees: int, seed: int) -> Iterator[tuple]:
    """Each tree's bootstrap sample of the rows: tree, bins, labels, draws and the upper node of each row."""
    x, label, row = part
    for tree in range(trees):
        draws = np.searchsorted(DRAWS, mixed(row, seed + 1000 + tree) / 2.0 ** 64, side="right")
        taken = np.flatnonzero(draws)
        own = x[taken]
        yield tree, own, label[taken], draws[taken], descend(tops, own, np.full(len(taken), tree))


class _ForestParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "vector of the inputs", TypeConverters.toString)
    cuts = Param(Params._dummy(), "cuts", "ascending cuts between the bins of each feature", TypeConverters.toList)
    tops = Param(Params._dummy(), "tops", "upper nodes: feature, bin and child of each", TypeConverters.toList)
    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    gains = Param(Params._dummy(), "gains", "share of each feature in the gains", TypeConverters.toListFloat)


class ForestClassifier(Estimator):
    """Random forest for labels 0 and 1 with bootstrap rows and a random choice of features at each node.

    ``rowCol`` identifies rows: samples depend on it and the seed, so the same rows give the same
    forest however they are laid out. The cuts between bins come from the ``CUT_ROWS`` rows with the
    smallest hashes; all rows are counted. Labels have equal weight in total if ``balanced``.
    """

    def __init__(self, featuresCol: str = "features", labelCol: str = "label", rowCol: str = "id", numTrees: int = 20,
                 maxDepth: int = 5, minInstancesPerNode: int = 1, maxBins: int = 32, balanced: bool = False, seed: int = 0,
                 branchRows: int = BRANCH_ROWS):
        super().__init__()
        self.settings = {"featuresCol": featuresCol, "labelCol": labelCol, "rowCol": rowCol, "numTrees": numTrees,
                         "maxDepth": maxDepth, "minInstancesPerNode": minInstancesPerNode, "maxBins": maxBins,
                         "balanced": balanced, "seed": seed, "branchRows": branchRows}

    def _fit(self, df: DataFrame) -> ForestModel:
        s, spark = self.settings, df.sparkSession
        let_workers_import(spark)
        rows = df.select(vector_to_array(s["featuresCol"]).alias("x"), F.col(s["labelCol"]).cast("int").alias("label"),
                         F.xxhash64(s["rowCol"]).alias("row"))
        counted = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        n = sum(counted.values())
        if not n or set(counted) - {0, 1}:
            raise ValueError("a forest needs rows, all with a label of 0 or 1")
        cuts = bin_cuts(rows, s["maxBins"])
        weights = np.array([n / len(counted) / counted[c] if s["balanced"] and c in counted else 1.0 for c in (0, 1)])
        rules = {"bins": s["maxBins"], "weights": weights, "least": s["minInstancesPerNode"], "depth": s["maxDepth"],
                 "chosen": int(np.ceil(np.sqrt(len(cuts))))}
        trees, seed, tops = s["numTrees"], s["seed"], Tops(s["numTrees"], s["seed"])
        gains = np.zeros((trees, len(cuts)))
        wide = np.arange(trees) if n > s["branchRows"] else np.arange(0)
        while len(wide):
            found = self._split_level(rows, cuts, tops, wide, rules)
            wide = []
            for r in found:
                if r.gain > 0 and tops.depth[r.node] < s["maxDepth"]:
                    gains[tops.tree[r.node], r.feature] += r.gain
                    tops.split(r.node, r.feature, r.bin)
                    wide += [len(tops.feature) - 2 + i for i, size in enumerate((r.left, r.right)) if size > s["branchRows"]]
                else:
                    tops.feature[r.node], tops.chance[r.node] = LEAF, r.chance
            wide = np.array(wide, dtype=np.int64)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _slices(batches, cuts):
                for tree, x, label, draws, at in _sampled(part, tops, trees, seed):
                    packed = np.empty((len(x), len(cuts) + 2), dtype=np.uint8)
                    packed[:, :-2], packed[:, -2], packed[:, -1] = x, label, draws
                    branches = np.unique(at[tops.feature[at] == BRANCH])
                    yield pa.RecordBatch.from_pydict(
                        {"tree": pa.array([tree] * len(branches), pa.int32()), "branch": pa.array(branches, pa.int32()),
                         "rows": pa.array([packed[at == b].tobytes() for b in branches], pa.binary())})

        def grow(key: tuple, group: pa.Table) -> pa.Table:
            packed = np.frombuffer(b"".join(group.column("rows").to_pylist()), np.uint8).reshape(-1, len(cuts) + 2)
            tree, branch = (k.as_py() for k in key)
            grown = grow_branch(packed[:, :-2], packed[:, -2].astype(np.int64), packed[:, -1].astype(float),
                                int(tops.key[branch]), int(tops.depth[branch]), rules)
            return pa.table({"tree": pa.array([tree], pa.int32()), "branch": pa.array([branch], pa.int32())}
                            | {k: [v] for k, v in grown.items()})

        folder = run_folder(spark, "forest")
        tasks = min(int((tops.feature == BRANCH).sum()), 16 * spark.sparkContext.defaultParallelism)
        dealt = rows.mapInArrow(deal, "tree int, branch int, rows binary")
        if tasks:
            dealt = dealt.repartition(tasks, "tree", "branch")
        dealt.groupBy("tree", "branch").applyInArrow(grow, BRANCHES).write.parquet(f"{folder}/branches")
        for r in spark.read.parquet(f"{folder}/branches").select("tree", "gains").toLocalIterator():
            gains[r.tree] += r.gains
        gains = (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
        model = ForestModel()
        model.folder = folder
        return model._set(featuresCol=s["featuresCol"], cuts=cuts, trees=trees, gains=(gains / max(gains.sum(), 1e-300)).tolist(),
                          tops=[a.tolist() for a in (tops.feature, tops.bin, tops.child, tops.chance)])

    def _split_level(self, rows: DataFrame, cuts: list, tops: Tops, wide: np.ndarray, rules: dict) -> list:
        """Best cut of each of the ``wide`` nodes, from label counts that Spark adds up."""
        trees, seed = self.settings["numTrees"], self.settings["seed"]
        features = drawn_features(tops.key[wide], len(cuts), rules["chosen"])
        shape = (-1, rules["chosen"], rules["bins"], 2)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place = np.full(len(tops.feature), -1)
            place[wide] = np.arange(len(wide))
            total = np.zeros((len(wide), *shape[1:]))
            for part in _slices(batches, cuts):
                for tree, x, label, draws, at in _sampled(part, tops, trees, seed):
                    own = np.flatnonzero(tops.tree[wide] == tree)
                    here = place[at]
                    kept = here >= 0
                    if len(own) and kept.any():
                        total[own] += count_labels(x[kept], label[kept], draws[kept], np.searchsorted(own, here[kept]),
                                                   features[own], rules["bins"])
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(wide)), pa.int32()),
                                              "counts": pa.array([t.tobytes() for t in total], pa.binary())})

        def choose(key: tuple, group: pa.Table) -> pa.Table:
            i = key[0].as_py()
            counts = sum(np.frombuffer(c, float) for c in group.column("counts").to_pylist()).reshape(shape)
            place, cut, gain, chance = (v[0] for v in best_cuts(counts, rules["weights"], rules["least"]))
            sizes = counts[0, place].sum(axis=1)
            return pa.table({"node": [int(wide[i])], "feature": [int(features[i, place])], "bin": [int(cut)],
                             "gain": [float(gain)], "chance": [float(chance)], "left": [float(sizes[:cut + 1].sum())],
                             "right": [float(sizes[cut + 1:].sum())]})

        return rows.mapInArrow(count, "place int, counts binary").groupBy("place").applyInArrow(
            choose, "node long, feature long, bin long, gain double, chance double, left double, right double").orderBy("node").collect()


class Nodes:
    """All nodes of a forest in flat arrays; tree i starts at node i."""

    def __init__(self, tops: list, folder: str):
        system, local = file_system(folder)
        table = parquet.read_table(f"{local}/branches", filesystem=system, columns=["branch", "feature", "bin", "child", "chance"])
        parts = [[np.array(a, dtype=t)] for a, t in zip(tops, (np.uint8, np.uint8, np.int64, np.float32))]
        size = len(tops[0])
        roots = {}
        for branch, *data in zip(*(table.column(c).to_pylist() for c in table.column_names)):
            own = [np.frombuffer(d, t) for d, t in zip(data, (np.uint8, np.uint8, np.int32, np.float32))]
            own[2] = own[2] + np.int64(size)
            roots[branch] = size
            size += len(own[0])
            for kept, new in zip(parts, own):
                kept.append(new)
        self.feature, self.bin, self.child, self.chance = map(np.concatenate, parts)
        for branch, root in roots.items():
            for values in (self.feature, self.bin, self.child, self.chance):
                values[branch] = values[root]


@functools.lru_cache(maxsize=1)
def _nodes(folder: str, uid: str, tops: tuple) -> Nodes:
    """One forest per Python worker, so later batches find it loaded."""
    return Nodes(tops, folder)


class ForestModel(Model, _ForestParams, MLReadable, MLWritable):
    """A fitted forest; its branches stay in files that the workers read."""

    folder: str

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault("gains"))

    def chance(self, features: Column) -> Column:
        """Mean over all trees of the chance of label 1."""
        folder, uid, cuts, trees = self.folder, self.uid, self.getOrDefault("cuts"), self.getOrDefault("trees")
        tops = tuple(map(tuple, self.getOrDefault("tops")))

        @F.pandas_udf("double")
        def mean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                if batch.empty:
                    yield pd.Series([], dtype=float)
                    continue
                nodes = _nodes(folder, uid, tops)
                x, total = binned(np.stack(batch.to_numpy()), cuts), np.zeros(len(batch))
                for tree in range(trees):
                    total += nodes.chance[descend(nodes, x, np.full(len(x), tree))]
                yield pd.Series(total / trees)

        return mean(vector_to_array(features))

    def _transform(self, df: DataFrame) -> DataFrame:
        let_workers_import(df.sparkSession)
        p = self.chance(F.col(self.getOrDefault("featuresCol")))
        return df.withColumn("probability", p).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("probability"), F.col("probability"))))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader(cls)


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.sparkSession.read.parquet(f"{self.model.folder}/branches").write.parquet(f"{path}/branches")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        model.folder = path
        return model
