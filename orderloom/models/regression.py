"""Logistic regression fitted with MLlib and applied as a plain column expression."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, exp, lit

from orderloom.functions.money import null_to_zero
from orderloom.operators.frames import create_local_dataframe
from orderloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# L2 regularisation strength, as an equivalent number of examples. Limits overfitting on small training sets.
PRIOR_EXAMPLES = 4


def fit_probability(
    examples: DataFrame,
    outcome: Column,
    features: Sequence[Column],
    exposure: Column | None = None,
) -> Column:
    """Fit a model on ``features`` and return an expression for the probability that ``outcome`` is true.

    One example with mean feature values is added per class (Laplace smoothing), so any input can be fitted.
    ``exposure`` is the fraction of the full label window observed for an example, and scales its odds.
    """
    feature_names = [f"x{index}" for index in range(len(features))]
    offset = lit(0) if exposure is None else F.log(exposure)
    numeric = examples.select(
        *(column.cast("double") for column in (outcome, offset, *features))
    )
    training = materialize(numeric.toDF("label", "offset", *feature_names), "training")
    count, *mean_values = training.agg(
        F.count("*"), *(null_to_zero(avg(name)) for name in training.columns)
    ).first()
    means = dict(zip(training.columns, mean_values))
    if means["label"] in (0, 1):
        log.warning(
            "%d examples do not show both outcomes, so the scores cannot tell cases apart",
            count,
        )

    smoothing = create_local_dataframe(
        examples.sparkSession,
        [means | {"label": label} for label in (0.0, 1.0)],
        training.schema,
    )
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        training.union(smoothing)
    )
    reg_param = PRIOR_EXAMPLES / (count + 2)
    model = GeneralizedLinearRegression(
        family="binomial", offsetCol="offset", regParam=reg_param, tol=1e-3
    ).fit(vectors)
    terms = (
        float(weight) * feature.cast("double")
        for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
