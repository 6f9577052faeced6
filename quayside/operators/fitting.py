"""Fit iterative Spark ML estimators to convergence."""

from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame

from quayside.errors import JobError

# Spark ML requires an iteration limit. A fit that reaches it has failed to converge, and its model is discarded.
RUNAWAY_ITERATIONS = 100_000


def fit_to_convergence(estimator: Estimator, rows: DataFrame) -> Model:
    model = estimator.setMaxIter(RUNAWAY_ITERATIONS).fit(rows)
    iterations = (
        model.summary.numIter
        if isinstance(model, KMeansModel)
        else model.summary.totalIterations
    )
    if iterations >= RUNAWAY_ITERATIONS:
        raise JobError(
            f"{type(estimator).__name__} did not converge in {iterations} iterations."
        )
    return model
