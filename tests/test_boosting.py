"""Boosted trees on small made-up rows: against trying all cuts, on other layouts, stopped early, and saved and loaded."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnflow.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label depends on two of three inputs, with some noise; a fifth is held out."""
    chance = np.random.default_rng(5)
    x = np.column_stack([chance.random(1500), chance.integers(0, 3, 1500), chance.random(1500)])
    label = ((x[:, 0] > 0.6) ^ (x[:, 1] == 1) ^ (chance.random(1500) < 0.05)).astype(float)
    df = spark.createDataFrame([(i, *map(float, r), float(y)) for i, (r, y) in enumerate(zip(x, label))],
                               "id long, a double, b double, c double, label double")
    return df.select("id", "label", (F.col("id") % 5 == 0).alias("apart"), array_to_vector(F.array("a", "b", "c")).alias("features"))


def test_a_tree_equals_trying_all_cuts():
    chance = np.random.default_rng(2)
    x, label, score = chance.integers(0, 6, (3, 90)).astype(np.uint8), chance.integers(0, 2, 90), chance.normal(size=90)
    rows = {"x": x, "label": label, "row": np.arange(90, dtype=np.uint64), "train": 90, "score": score, "loss": np.zeros(2)}
    rules = {"bins": [6, 6, 6], "weights": np.array([0.7, 1.9]), "share": 1.0, "seed": 1}
    settings = {"maxDepth": 3, "minInstancesPerNode": 5, "stepSize": 0.5, "featureShare": 1.0}
    p, w = 1 / (1 + np.exp(-score)), rules["weights"][label]
    slope, curve = (p - label) * w, p * (1 - p) * w

    def grown(part, depth):
        """Values of the rows after plain recursion over all cuts."""
        worth = lambda k: slope[k].sum() ** 2 / (curve[k].sum() + 1)
        tried = {(f, b): worth(part & (x[f] <= b)) + worth(part & (x[f] > b)) - worth(part) for f in range(3) for b in range(5)
                 if min((part & (x[f] <= b)).sum(), (part & (x[f] > b)).sum()) >= 5} if depth else {}
        if not tried or max(tried.values()) <= 1e-6:
            return np.where(part, -0.5 * slope[part].sum() / (curve[part].sum() + 1), 0)
        f, b = max(tried, key=tried.get)
        return grown(part & (x[f] <= b), depth - 1) + grown(part & (x[f] > b), depth - 1)

    levels, values, _, _ = boosting.grow_tree(boosting.Here(rows), settings, rules, 0)
    assert np.allclose(values[boosting.place_rows(x, levels)], grown(np.ones(90, dtype=bool), 3), atol=1e-4)


def test_same_trees_on_every_layout_and_after_loading(rows, scratch, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_KEPT", 2)
    settings = dict(heldOutCol="apart", maxIter=7, maxDepth=4, stepSize=0.5, subsamplingRate=0.8, featureShare=0.8, patience=6, balanced=True, seed=3)
    whole = boosting.BoostedClassifier(**settings).fit(rows)
    spread = boosting.BoostedClassifier(**settings, taskRows=100).fit(rows.repartition(3))
    assert whole.info == spread.info and whole.getOrDefault("trees") == spread.getOrDefault("trees")
    whole.save(f"{scratch}/boosted")
    again = boosting.BoostedModel.load(f"{scratch}/boosted")
    found = [{r.id: r.probability[1] for r in m.transform(rows).collect()} for m in (whole, again)]
    assert found[0] == found[1]
    assert np.mean([(found[0][r.id] >= 0.5) == (r.label == 1) for r in rows.collect()]) > 0.9
    assert whole.featureImportances[2] < 0.2 and np.isclose(sum(whole.featureImportances), 1)


def test_growing_stops_after_rounds_without_a_lower_loss(rows):
    model = boosting.BoostedClassifier(heldOutCol="apart", maxIter=200, maxDepth=5, stepSize=0.5, patience=4).fit(rows)
    assert model.info["fitted_rounds"] == model.info["best_round"] + 4 < 200
    assert model.getNumTrees == model.info["best_round"]
