"""Ordinary least squares regression that raises an error if there is no unique solution."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasRegParam
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trainyard.functions.numeric import is_finite
from trainyard.functions.syntax import double_literal, quote
from trainyard.models.persistence import JsonStage

_DEPENDENCE_TOLERANCE = 1e-12


class LinearModel(Model, JsonStage):
    """Adds a ``prediction`` column: the intercept plus the weighted sum of the feature columns."""

    def __init__(self, coefficients: dict[str, float], intercept: float):
        super().__init__()
        self.coefficients = coefficients
        self.intercept = intercept

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [
            f"{double_literal(c)} * {quote(name)}"
            for name, c in self.coefficients.items()
        ]
        prediction_sql = " + ".join([double_literal(self.intercept), *terms])
        return dataset.withColumn("prediction", expr(prediction_sql))

    def to_json(self) -> dict[str, Any]:
        return {"coefficients": self.coefficients, "intercept": self.intercept}

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> LinearModel:
        return cls(**state)


class LeastSquares(Estimator, HasRegParam):
    """Minimizes the mean squared error plus ``regParam`` times the sum of squared coefficients.

    The required means and covariances are computed in one aggregation. Without regularization,
    constant or collinear features have no unique solution and raise a ``ValueError``, whereas
    Spark's built-in estimator would silently pick a solution.
    """

    def __init__(self, features: Sequence[str], label: str, **params: Any):
        super().__init__()
        self.features = list(features)
        self.label = label
        self._setDefault(regParam=0.0)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> LinearModel:
        columns = [quote(name) for name in (*self.features, self.label)]
        means, flat_covariances = (
            dataset.where(" AND ".join(map(is_finite, columns)))
            .selectExpr(
                f"array({', '.join(f'avg({a})' for a in columns)})",
                f"array({', '.join(f'covar_pop({a}, {b})' for a in columns[:-1] for b in columns)})",
            )
            .first()
        )
        covariances = np.array(flat_covariances, float).reshape(-1, len(columns))
        normal_matrix = covariances[:, :-1] + self.getRegParam() * np.eye(
            len(self.features)
        )
        if not _has_unique_solution(normal_matrix):
            raise ValueError("the training rows do not determine the model")
        coefficients = np.linalg.solve(normal_matrix, covariances[:, -1])
        intercept = float(means[-1] - coefficients @ means[:-1])
        return LinearModel(dict(zip(self.features, coefficients.tolist())), intercept)


def _has_unique_solution(covariances: np.ndarray) -> bool:
    stddevs = np.sqrt(covariances.diagonal())
    if not (stddevs > 0).all():
        return False
    return (
        np.linalg.eigvalsh(covariances / np.outer(stddevs, stddevs))[0]
        > _DEPENDENCE_TOLERANCE
    )
