"""Evaluation of predictions on held-out rows against a simple baseline."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from tripflow.storage.scratch import materialize_with_metrics

_METRICS = {
    "mae": lambda residual: avg(F.abs(residual)),
    "rmse": lambda residual: sqrt(avg(residual * residual)),
}


@dataclass(frozen=True)
class BacktestResult:
    """Materialized predictions with the model and baseline errors (None if there are no rows)."""

    predictions: DataFrame
    metric: str
    error: float | None
    baseline_error: float | None

    def __str__(self) -> str:
        return f"{self.metric} {self.error} against a baseline of {self.baseline_error}"


def backtest(
    df: DataFrame, actual_col: str, predicted_col: str, metric: Literal["mae", "rmse"]
) -> BacktestResult:
    """Materialize `df`, computing the errors of `predicted_col` and `baseline` in the same pass."""
    metric_fn = _METRICS[metric]
    actual = col(actual_col).cast("double")
    materialized, errors = materialize_with_metrics(
        df,
        "predictions",
        model=metric_fn(col(predicted_col) - actual),
        baseline=metric_fn(col("baseline") - actual),
    )
    return BacktestResult(
        materialized.drop("baseline"), metric, errors["model"], errors["baseline"]
    )
