"""A model registry that remembers its champion from one evaluation to the next."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from churnflow.session import let_workers_import, run_folder
from churnflow.sources.tables import read_table

DECISIONS = ("eval_run_id string, evaluated_at timestamp, candidate_run_id string, candidate_metric double, champion_run_id string, "
             "champion_metric double, decision string, new_champion_run_id string")


def decide(metric: float | None, passed: bool, champion: str | None, champion_metric: float | None) -> str:
    """Whether a candidate replaces the champion: only past the gate and with a strictly better metric."""
    if metric is None:
        return "blocked_missing_metric"
    if not passed:
        return "blocked_by_gate"
    if champion is None:
        return "promote_no_champion"
    if champion_metric is None:
        return "promote_champion_missing_metric"
    return "promote" if metric > champion_metric else "blocked_no_improvement"


def _replay(evaluations: pa.Table, champion: str | None, champion_metric: float | None) -> pa.Table:
    rows = evaluations.sort_by([("evaluated_at", "ascending"), ("eval_run_id", "ascending")]).to_pylist()
    for row in rows:
        metric, candidate = row["candidate_metric"], row["candidate_run_id"]
        row["candidate_metric"] = metric = None if metric is None or math.isnan(metric) else metric
        if candidate == champion:
            champion_metric = metric
        row |= {"champion_run_id": champion, "champion_metric": champion_metric,
                "decision": decide(metric, row.pop("passed"), champion, champion_metric)}
        if row["decision"].startswith("promote"):
            champion, champion_metric = candidate, metric
        row |= {"new_champion_run_id": champion, "new_champion_metric": champion_metric}
    return pa.Table.from_pylist(rows, pa.schema([evaluations.schema.field(c) for c in
                                                 ("eval_run_id", "evaluated_at", "candidate_run_id", "candidate_metric")] + [
        ("champion_run_id", pa.string()), ("champion_metric", pa.float64()), ("decision", pa.string()),
        ("new_champion_run_id", pa.string()), ("new_champion_metric", pa.float64())]))
