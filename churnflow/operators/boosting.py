"""Gradient-boosted trees, grown level by level from sums that Spark adds up.

The rows stay binned and spread over the cluster, together with the score that
the trees so far give them. For each level every task sums the slopes of the log
loss per node, feature and bin; only those sums reach the driver, which picks the cuts.
Rows that are few enough for one task are boosted there in the same way, since a
job for each level would take far longer than the level itself.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.operators.forest import bin_cuts, binned, drawn_features, mixed
from churnflow.session import let_workers_import, shared_root

UNIT = 2.0 ** 20  # slopes are summed as whole multiples of 1 / UNIT, so that no order of the rows changes a sum
SHRINK = 1.0  # L2 penalty on the values of the leaves
NO_CUT = 255  # no bin lies above it: all rows of the node go left
ROUNDS_KEPT = 50  # rounds after which the scores are written, to be read from there if an executor is lost
TASK_ROWS = 400_000


def place_rows(x: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], n: int | None = None) -> np.ndarray:
    """The node of each of the first ``n`` rows below the given levels, counted from the left; ``x`` has a line for each feature."""
    n, flat = x.shape[1] if n is None else n, x.reshape(-1)
    at, row = np.zeros(n, dtype=np.int64), np.arange(n)
    for feature, cut in levels:
        if len(feature) == 1:
            at = (x[feature[0], :n] > cut[0]).astype(np.int64)
        else:
            value = flat.take((feature * x.shape[1]).take(at) + row)
            at = 2 * at + (value > cut.astype(np.uint8).take(at))
    return at


def level_sums(rows: dict, levels: list, place: np.ndarray, features: np.ndarray, rules: dict, turn: int) -> list[np.ndarray]:
    """For each feature the slope, curvature and number of the drawn rows per node and bin (nodes with a negative
    place: none), and at the end the loss of the held-out rows."""
    n = rows["train"]
    where = place.take(place_rows(rows["x"], levels, n))
    drawn = where >= 0
    if rules["share"] < 1:
        drawn &= mixed(rows["row"][:n], rules["seed"] + turn) < np.uint64(rules["share"] * 2.0 ** 64)
    kept = np.flatnonzero(drawn)
    label, where = rows["label"].take(kept), where.take(kept)
    chance, weight = 1 / (1 + np.exp(-rows["score"].take(kept))), rules["weights"].take(label)
    slope, curve = np.rint((chance - label) * weight * UNIT), np.rint(chance * (1 - chance) * weight * UNIT)
    sums, nodes = [], int(place.max()) + 1
    for f in features:
        bins = rules["bins"][f]
        cell = where * bins + rows["x"][f].take(kept)
        sums.append(np.stack([np.bincount(cell, w, nodes * bins) for w in (slope, curve, None)]).reshape(3, nodes, bins))
    return [*sums, rows["loss"]]


def best_cuts(sums: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per node the place of the best feature, its last bin on the left, the gain (0: no cut) and the sums on the left."""
    nodes = np.arange(sums[0].shape[1])
    found = []
    for own in sums:
        left = np.cumsum(own, axis=2)
        right = left[:, :, -1:] - left
        gain = sum(s[0] ** 2 / (s[1] + SHRINK * UNIT) for s in (left, right)) / UNIT
        gain -= gain[:, -1:]
        gain[(left[2] < least) | (right[2] < least)] = 0
        cut = gain.argmax(axis=1)
        found.append((gain[nodes, cut], cut, left[:, nodes, cut]))
    gains, cuts, lefts = map(np.stack, zip(*found))
    best = gains.argmax(axis=0)
    gain = gains[best, nodes]
    return best, cuts[best, nodes], np.where(gain > 1e-6, gain, 0.0), lefts[best, :, nodes].T


def add_tree(rows: dict, levels: list, values: np.ndarray, weights: np.ndarray) -> dict:
    """The rows with their scores after one more tree, and the sums of loss and weight of the held-out ones."""
    score, label = rows["score"] + values[place_rows(rows["x"], levels)], rows["label"][rows["train"]:]
    lost = np.logaddexp(0, np.where(label == 1, -1, 1) * score[rows["train"]:])
    return rows | {"score": score, "loss": np.array([np.rint(v * weights[label] * UNIT).sum() for v in (lost, 1)])}


class Here:
    """Rows that one task holds by itself."""

    def __init__(self, rows: dict):
        self.rows = rows

    def ask(self, task: Callable[[dict], list]) -> list:
        return [task(self.rows)]

    def change(self, task: Callable[[dict], dict]) -> None:
        self.rows = task(self.rows)


class Spread:
    """Rows that stay in blocks on the cluster."""

    def __init__(self, blocks: RDD):
        self.blocks, self.old, self.changes, self.written = blocks.persist(StorageLevel.MEMORY_AND_DISK), None, 0, None

    def ask(self, task: Callable[[dict], list]) -> list:
        found = self.blocks.map(task).collect()
        if self.old is not None:
            self.old.unpersist()
            self.old = None
            if self.blocks.isCheckpointed():
                self._remove_written()
                self.written = self.blocks.getCheckpointFile()
        return found

    def change(self, task: Callable[[dict], dict]) -> None:
        self.old, self.blocks = self.blocks, self.blocks.map(task).persist(StorageLevel.MEMORY_AND_DISK)
        self.changes += 1
        if self.changes % ROUNDS_KEPT == 0:
            self.blocks.checkpoint()

    def close(self) -> None:
        for blocks in filter(None, (self.old, self.blocks)):
            blocks.unpersist()
        self._remove_written()

    def _remove_written(self) -> None:
        """Remove the scores that this fit wrote last."""
        if self.written:
            context = self.blocks.context
            path = context._jvm.org.apache.hadoop.fs.Path(self.written)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self.written = None


def grow_tree(held: Here | Spread, s: dict, rules: dict, turn: int) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """One tree as (feature, cut) of each level's nodes and the values of its leaves, with each feature's gains and
    the held-out loss before this tree.

    Of two nodes with one parent only the smaller is summed up; the other is what remains of the parent.
    """
    width = len(rules["bins"])
    chosen = max(1, int(np.ceil(round(s["featureShare"] * width, 9))))
    features = drawn_features(mixed(np.array([turn]), rules["seed"]), width, chosen)[0]
    levels, gains, place = [], np.zeros(width), np.zeros(1, dtype=np.int64)
    sums = open_nodes = smaller = None
    for depth in range(s["maxDepth"]):
        task = functools.partial(level_sums, levels=levels, place=place, features=features, rules=rules, turn=turn)
        *found, loss = (sum(parts) for parts in zip(*held.ask(task)))
        if depth == 0:
            sums, open_nodes = found, np.zeros(1, dtype=np.int64)
            totals = found[0].sum(axis=2)
        else:
            rest = [parent - own for parent, own in zip(sums, found)]
            sums = [np.where(smaller[None, :, None, None] == np.arange(2)[None, None, :, None], own[:, :, None], other[:, :, None])
                    .reshape(3, -1, own.shape[2]) for own, other in zip(found, rest)]
        best, cut, gain, left = best_cuts(sums, s["minInstancesPerNode"])
        split = np.flatnonzero(gain)
        feature, last = np.zeros(2 ** depth, dtype=np.int64), np.full(2 ** depth, NO_CUT)
        feature[open_nodes[split]], last[open_nodes[split]] = features[best[split]], cut[split]
        levels.append((feature, last))
        gains += np.bincount(features[best[split]], gain[split], width)
        # A node without a cut passes all its rows and sums to the left.
        below = np.zeros((3, 2 ** depth, 2))
        below[:, :, 0] = totals
        below[:, open_nodes[split], 0] = left[:, split]
        below[:, :, 1] = totals - below[:, :, 0]
        totals = below.reshape(3, -1)
        if not len(split):
            break
        smaller = (below[2, open_nodes[split], 1] < below[2, open_nodes[split], 0]).astype(np.int64)
        place = np.full(2 ** (depth + 1), -1)
        place[2 * open_nodes[split] + smaller] = np.arange(len(split))
        open_nodes = (2 * open_nodes[split][:, None] + np.arange(2)).ravel()
        sums = [own[:, split] for own in sums]
    while len(levels) < s["maxDepth"]:
        size = 2 ** len(levels)
        levels.append((np.zeros(size, dtype=np.int64), np.full(size, NO_CUT)))
        totals = np.stack([totals, np.zeros_like(totals)], axis=2).reshape(3, -1)
    return levels, -s["stepSize"] * totals[0] / (totals[1] + SHRINK * UNIT), gains, loss


def boost(held: Here | Spread, s: dict, rules: dict) -> tuple[list, np.ndarray, dict]:
    """The trees that are kept, each feature's gains in them, and how the rounds went."""
    trees, gains, losses, patience = [], [], [], s["patience"]
    while len(trees) < s["maxIter"]:
        levels, values, gain, loss = grow_tree(held, s, rules, len(trees))
        if patience is not None and trees:
            losses.append(loss[0] / loss[1])
            if len(losses) - 1 - int(np.argmin(losses)) >= patience:
                break
        trees.append((*map(np.concatenate, zip(*levels)), values))
        gains.append(gain)
        held.change(functools.partial(add_tree, levels=levels, values=values, weights=rules["weights"]))
    info = {"fitted_rounds": len(trees)}
    if patience is not None:
        if len(losses) < len(trees):
            loss = sum(held.ask(lambda rows: rows["loss"]))
            losses.append(loss[0] / loss[1])
        best = int(np.argmin(losses))
        info |= {"best_round": best + 1, "validation_log_loss": float(losses[best])}
        trees, gains = trees[:best + 1], gains[:best + 1]
    return trees, np.sum(gains, axis=0), info


class BoostedClassifier(Estimator):
    """Gradient-boosted trees for labels 0 and 1 with log loss.

    ``rowCol`` identifies rows: the draws of a round depend on it and the seed, so the same rows
    give the same trees however they are laid out. Features are drawn for each tree. Rows marked
    in ``heldOutCol`` are not learnt from: with ``patience``, the trees up to the round with the lowest loss
    on them are kept, and growing stops after so many rounds without a lower one. Labels have equal
    weight in total if ``balanced``.
    """

    def __init__(self, featuresCol: str = "features", labelCol: str = "label", rowCol: str = "id", heldOutCol: str | None = None,
                 maxIter: int = 20, maxDepth: int = 5, stepSize: float = 0.1, minInstancesPerNode: int = 1, maxBins: int = 32,
                 subsamplingRate: float = 1.0, featureShare: float = 1.0, balanced: bool = False, patience: int | None = None,
                 seed: int = 0, taskRows: int = TASK_ROWS):
        super().__init__()
        if patience is not None and heldOutCol is None:
            raise ValueError("held-out rows are needed to choose a round")
        self.settings = {"featuresCol": featuresCol, "labelCol": labelCol, "rowCol": rowCol, "heldOutCol": heldOutCol,
                         "maxIter": maxIter, "maxDepth": maxDepth, "stepSize": stepSize, "minInstancesPerNode": minInstancesPerNode,
                         "maxBins": maxBins, "subsamplingRate": subsamplingRate, "featureShare": featureShare,
                         "balanced": balanced, "patience": patience, "seed": seed, "taskRows": taskRows}

    def _fit(self, df: DataFrame) -> BoostedModel:
        s, spark = self.settings, df.sparkSession
        let_workers_import(spark)
        shared_root(spark)
        held = F.col(s["heldOutCol"]) if s["heldOutCol"] else F.lit(False)
        rows = df.select(vector_to_array(s["featuresCol"]).alias("x"), F.col(s["labelCol"]).cast("int").alias("label"),
                         F.xxhash64(s["rowCol"]).alias("row"), held.alias("held"))
        learnt = rows.where("not held")
        counted = {r["label"]: r["count"] for r in learnt.groupBy("label").count().collect()}
        n = sum(counted.values())
        if not n or set(counted) - {0, 1}:
            raise ValueError("boosted trees need rows, all with a label of 0 or 1")
        held_out = rows.where("held").count() if s["heldOutCol"] else 0
        if s["patience"] is not None and not held_out:
            raise ValueError("there are no held-out rows to choose a round by")
        cuts = bin_cuts(learnt, s["maxBins"])
        weights = np.array([n / len(counted) / counted[c] if s["balanced"] and c in counted else 1.0 for c in (0, 1)])
        share = np.clip(weights[1] * counted.get(1, 0) / sum(weights[c] * k for c, k in counted.items()), 1e-6, 1 - 1e-6)
        start = float(np.log(share / (1 - share)))
        rules = {"bins": [len(c) + 1 for c in cuts], "weights": weights, "share": s["subsamplingRate"], "seed": s["seed"]}

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """All rows of a partition as one block, the held-out ones last."""
            parts = [(binned(b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts)), cuts),
                      *(b.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))) for b in batches if b.num_rows]
            if parts:
                x, label, row, apart = map(np.concatenate, zip(*parts))
                order = np.argsort(apart, kind="stable")
                block = {"x": np.ascontiguousarray(x[order].T), "label": label[order].astype(np.int8), "row": row[order].view(np.uint64),
                         "train": int((~apart).sum()), "score": np.full(len(x), start), "loss": np.zeros(2)}
                yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block)], pa.binary())})

        few = n + held_out <= s["taskRows"]
        # Each level waits for the largest block, so all get a like share of the rows.
        dealt = rows.coalesce(1) if few else rows.repartition(rows.rdd.getNumPartitions(), "row")
        blocks = dealt.mapInArrow(pack, "block binary").rdd.map(lambda r: pickle.loads(r[0]))
        if few:
            trees, gains, info = blocks.map(lambda block: boost(Here(block), s, rules)).first()
        else:
            spread = Spread(blocks)
            try:
                trees, gains, info = boost(spread, s, rules)
            finally:
                spread.close()
        model = BoostedModel()
        model.info = info
        return model._set(featuresCol=s["featuresCol"], cuts=cuts, start=start, depth=s["maxDepth"],
                          trees=[[a.tolist() for a in tree] for tree in trees], gains=(gains / max(gains.sum(), 1e-300)).tolist())


class _BoostedParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "vector of the inputs", TypeConverters.toString)
    cuts = Param(Params._dummy(), "cuts", "ascending cuts between the bins of each feature", TypeConverters.toList)
    start = Param(Params._dummy(), "start", "score before the first tree", TypeConverters.toFloat)
    depth = Param(Params._dummy(), "depth", "levels of each tree", TypeConverters.toInt)
    trees = Param(Params._dummy(), "trees", "for each tree the feature and cut of its nodes, level by level, and its leaves", TypeConverters.toList)
    gains = Param(Params._dummy(), "gains", "share of each feature in the gains", TypeConverters.toListFloat)


class BoostedModel(Model, _BoostedParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted boosted trees."""

    @property
    def getNumTrees(self) -> int:
        return len(self.getOrDefault("trees"))

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault("gains"))

    def chance(self, features: Column) -> Column:
        """Chance of label 1."""
        cuts, start, depth = (self.getOrDefault(p) for p in ("cuts", "start", "depth"))
        trees = [([(np.array(f[2 ** d - 1:2 ** (d + 1) - 1]), np.array(c[2 ** d - 1:2 ** (d + 1) - 1])) for d in range(depth)], np.array(v))
                 for f, c, v in self.getOrDefault("trees")]

        @F.pandas_udf("double")
        def sigmoid(batch: pd.Series) -> pd.Series:
            if batch.empty:
                return pd.Series([], dtype=float)
            x, score = np.ascontiguousarray(binned(np.stack(batch.to_numpy()), cuts).T), np.full(len(batch), start)
            for levels, values in trees:
                score += values[place_rows(x, levels)]
            return pd.Series(1 / (1 + np.exp(-score)))

        return sigmoid(vector_to_array(features))

    def _transform(self, df: DataFrame) -> DataFrame:
        let_workers_import(df.sparkSession)
        p = self.chance(F.col(self.getOrDefault("featuresCol")))
        return df.withColumn("probability", p).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("probability"), F.col("probability"))))
