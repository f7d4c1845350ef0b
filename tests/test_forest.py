"""The random forest on small made-up rows: against plain counting, on other layouts, and saved and loaded."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnflow.operators import forest
from churnflow.operators import models as mdl


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label depends on two of three inputs, with some noise."""
    chance = np.random.default_rng(5)
    x = np.column_stack([chance.random(1500), chance.integers(0, 3, 1500), chance.random(1500)])
    label = ((x[:, 0] > 0.6) ^ (x[:, 1] == 1) ^ (chance.random(1500) < 0.05)).astype(float)
    df = spark.createDataFrame([(i, *map(float, r), float(y)) for i, (r, y) in enumerate(zip(x, label))],
                               "id long, a double, b double, c double, label double")
    return df.select("id", "label", array_to_vector(F.array("a", "b", "c")).alias("features"))


def test_best_cut_equals_trying_all():
    chance = np.random.default_rng(2)
    x, label, draws = chance.integers(0, 6, (80, 3)), chance.integers(0, 2, 80), chance.integers(1, 4, 80).astype(float)
    weights = np.array([0.7, 1.9])

    def impurity(rows):
        sums = [weights[c] * draws[rows & (label == c)].sum() for c in (0, 1)]
        return 2 * sums[0] * sums[1] / max(sum(sums), 1e-9)

    whole = np.ones(80, dtype=bool)
    tried = {(f, b): impurity(whole) - impurity(x[:, f] <= b) - impurity(x[:, f] > b) for f in range(3) for b in range(5)
             if min(draws[x[:, f] <= b].sum(), draws[x[:, f] > b].sum()) >= 20}
    counts = forest.count_labels(x, label, draws, np.zeros(80, dtype=int), np.array([[0, 1, 2]]), 6)
    place, cut, gain, share = forest.best_cuts(counts, weights, 20)
    assert (place[0], cut[0]) == max(tried, key=tried.get) and np.isclose(gain[0], max(tried.values()))
    assert np.isclose(share[0], 1.9 * draws[label == 1].sum() / (weights[label] * draws).sum())


def test_same_forest_on_every_layout_and_after_loading(rows, scratch):
    settings = dict(rowCol="id", numTrees=6, maxDepth=9, minInstancesPerNode=5, balanced=True, seed=3)
    whole = forest.ForestClassifier(**settings).fit(rows)
    # Small branches force the upper levels to be split by counts from all tasks.
    spread = forest.ForestClassifier(**settings, branchRows=300).fit(rows.repartition(3))
    whole.save(f"{scratch}/forest")
    again = forest.ForestModel.load(f"{scratch}/forest")
    found = [{r.id: r.probability[1] for r in m.transform(rows).collect()} for m in (whole, spread, again)]
    assert found[0] == found[2] and found[0] == pytest.approx(found[1], abs=1e-6)
    right = [(found[0][r.id] >= 0.5) == (r.label == 1) for r in rows.collect()]
    assert np.mean(right) > 0.9
    assert whole.featureImportances[2] < 0.2 and np.isclose(sum(whole.featureImportances), 1)


def test_the_forest_preset_keeps_small_nodes_out_of_the_shared_counts():
    last = mdl.build_pipeline(mdl.PRESETS["random_forest"], 100).getStages()[-1]
    assert isinstance(last, forest.ForestClassifier)
    assert {k: last.settings[k] for k in ("numTrees", "maxDepth", "minInstancesPerNode", "balanced")} == {
        "numTrees": 200, "maxDepth": 20, "minInstancesPerNode": 5, "balanced": True}
