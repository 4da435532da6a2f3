"""Linear and logistic models that are stored as tables and applied as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit

from marklake.sources.inputs import create_local_df
from marklake.sources.tables import Table

_INTERCEPT = "(intercept)"

# Log-odds used when the training set has only one class: effectively certain, but finite.
_SATURATED_LOGIT = 20.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature. The intercept is None if no model could be fitted."""

    intercept: float | None
    weights: Mapping[str, float]

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = [col(name) * weight for name, weight in self.weights.items()]
        return sum(terms, start=lit(self.intercept).cast("double"))

    def probability(self) -> Column:
        """Return the predicted probability: the sigmoid of the linear predictor."""
        return 1 / (1 + exp(-self.value()))

    def save(self, table: Table) -> None:
        """Overwrite ``table`` with one row per model term."""
        terms = {_INTERCEPT: self.intercept, **self.weights}
        rows = [{"term": term, "weight": weight} for term, weight in terms.items()]
        table.replace(create_local_df(table.spark, rows, "term string, weight double"))

    @classmethod
    def load(cls, table: Table) -> Self:
        """Load a model written by ``save``."""
        terms = dict(sorted(table.read().collect()))
        return cls(terms.pop(_INTERCEPT), terms)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares by aggregating the normal equations in a single pass.

    If features are constant or collinear, one of the equally good solutions is returned.
    """
    terms = [lit(1.0), *(col(name).cast("double") for name in (*features, target))]
    upper_indices = np.triu_indices(len(terms))
    sums = df.agg(*(F.sum(terms[i] * terms[j]) for i, j in zip(*upper_indices))).first()
    if sums[0] is None:
        return LinearModel(None, {})
    products = np.zeros((len(terms), len(terms)))
    products[upper_indices] = products.T[upper_indices] = sums
    gram = products[:-1, :-1]
    moments = products[:-1, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    scaled_coefs, *_ = np.linalg.lstsq(
        gram / np.outer(scale, scale), moments / scale, rcond=1e-13
    )
    intercept, *weights = (scaled_coefs / scale).tolist()
    return LinearModel(intercept, dict(zip(features, weights)))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0
) -> LinearModel:
    """Fit a logistic regression on a 0/1 label.

    The L2 ``penalty`` is relative to the summed loss, so it stabilises the fit on a small or
    separable training set and becomes negligible on a large one.
    """
    row_count, positive_count = df.agg(count("*"), count_if(col(label) == 1)).first()
    if positive_count in (0, row_count):
        return LinearModel(
            _SATURATED_LOGIT * float(np.sign(2 * positive_count - row_count)), {}
        )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    model = LogisticRegression(
        labelCol=label, regParam=penalty / row_count, tol=1e-4
    ).fit(assembled)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))
