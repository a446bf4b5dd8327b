"""Evaluation metrics and reporting for model jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from cartstrata.operators.ordered import ordered_scan

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """One metric for a model and a simple baseline; ``None`` if there was no data to evaluate."""

    metric: str
    model: float | None
    baseline: float | None


def report(
    job: str, metric: str, model: float | None, baseline: float | None
) -> Evaluation:
    """Log an evaluation and return it."""
    log.info(
        "%s: %s is %s for the model and %s for the baseline",
        job,
        metric,
        model,
        baseline,
    )
    return Evaluation(metric, model, baseline)


def area_under_roc(rows: DataFrame, score: str) -> float | None:
    """Compute ROC AUC against a 0/1 ``label``, or return ``None`` if either class is missing.

    Ties count as half. Only the distinct scores are sorted, and the sort is distributed.
    """
    negatives = col("misses")
    positives = col("hits")
    class_counts = [count_if(col("label") == label).cast("double") for label in (0, 1)]
    scores = rows.groupBy(score).agg(*class_counts).toDF("score", "misses", "hits")
    scores = ordered_scan(scores, [], ["score"], totals={"misses_so_far": "misses"})
    u_statistic = F.sum(positives * (col("misses_so_far") - negatives / 2))
    return scores.agg(
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).first()[0]
