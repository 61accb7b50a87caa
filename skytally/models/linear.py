"""Linear models fitted with MLlib and scored with a plain column expression."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.numbers import total
from skytally.sources.files import Location
from skytally.sources.scratch import cached

# `regParam` is this value plus 1 / (number of examples), so regularization is strong for small
# training sets and negligible for large ones.
MIN_REG_PARAM = 0.001
# A fit's last digits depend on task completion order. Rounding makes the weights reproducible.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept, one weight per feature column, and the number of training `examples`."""

    intercept: float
    weights: Mapping[str, float]
    examples: int

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        examples: DataFrame,
        features: Sequence[str],
        label: Column,
    ) -> Self:
        """Fit `label` on the `features` columns. Return an all-zero model if `examples` is empty."""
        with cached(examples.select(*features, label.alias("label"))) as training_data:
            if not (num_examples := training_data.count()):
                return cls(0.0, dict.fromkeys(features, 0.0), examples=0)
            vector = array_to_vector(F.array(*features))
            param_map = {estimator.regParam: MIN_REG_PARAM + 1 / num_examples}
            model = estimator.fit(
                training_data.select(vector.alias("features"), "label"), param_map
            )
        intercept = model.intercept
        if math.isinf(intercept):
            # All examples have the same label. Apply add-one smoothing to get finite log odds.
            intercept = math.copysign(math.log(num_examples + 1), intercept)
        coefficients = np.round([intercept, *model.coefficients], WEIGHT_DECIMALS)
        if not np.isfinite(coefficients).all():
            raise ArithmeticError(f"the fit to {num_examples} examples is not finite")
        intercept, *weights = coefficients.tolist()
        return cls(intercept, dict(zip(features, weights)), num_examples)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (weight * F.col(feature) for feature, weight in self.weights.items())
        return total([F.lit(self.intercept), *terms])

    def save(self, file: Location) -> None:
        """Write the model to a new JSON file."""
        file.create(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, file: Location) -> Self:
        """Read a model written by `save`."""
        return cls(**json.loads(file.read_text()))
