"""Linear and logistic regression on numeric and categorical features, fitted with Spark ML.

`TargetEncoder` encodes each category by its means of the target and of each numeric feature, so
the number of coefficients is independent of cardinality.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.models.encoding import TargetEncoder, Scale

# A fitted model that appends its predictions to a DataFrame under the given column name.
Predictor = Callable[[DataFrame, str], DataFrame]

# L2 regularization strength, expressed as a pseudo-count of rows that show no effect.
_PRIOR_ROWS = 1.0


def _constant_predictor(value: float | None) -> Predictor:
    return lambda df, output_col: df.withColumn(output_col, F.lit(value).cast("double"))


def fit_linear(
    training: DataFrame,
    target: str,
    numbers: Sequence[str],
    labels: Sequence[str],
    scales: Mapping[str, Scale],
) -> Predictor:
    """Fit a ridge regression. `scales` must cover the target and every numeric feature.

    Predictions are clipped to the target's typical range, and are null only if no training row has
    a target.
    """
    target_scale = scales[target]
    if target_scale.low == target_scale.high:
        return _constant_predictor(
            target_scale.median if target_scale.value_count else None
        )
    reg_param = _PRIOR_ROWS / target_scale.value_count
    estimator = LinearRegression(
        solver="normal", standardization=False, regParam=reg_param
    )
    numeric_features = [scales[name].encode(F.col(name)) for name in numbers]
    examples = training.dropna(subset=target)
    outcome = target_scale.encode(F.col(target))
    return _fit(
        estimator,
        examples,
        outcome,
        outcome,
        numeric_features,
        labels,
        target_scale.decode,
    )


def fit_logistic(
    training: DataFrame,
    target: str,
    numbers: Sequence[str],
    labels: Sequence[str],
    scales: Mapping[str, Scale],
) -> Predictor:
    """Fit a logistic regression on a boolean target, which must be non-null in every training row.

    Predictions are the probability of true, and are null only if the training set is empty.
    """
    outcome = F.col(target).cast("double")
    (positive_rate,) = training.agg(F.avg(outcome)).first()
    if positive_rate in (None, 0, 1):
        return _constant_predictor(positive_rate)
    estimator = LogisticRegression(
        standardization=False, regParam=_PRIOR_ROWS / training.count()
    )
    numeric_features = [scales[name].encode(F.col(name)) for name in numbers]
    # With this scaling, a category's mean approximates its effect on the log-odds.
    encoding_target = (outcome - positive_rate) / (positive_rate * (1 - positive_rate))
    return _fit(
        estimator,
        training,
        outcome,
        encoding_target,
        numeric_features,
        labels,
        _sigmoid,
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    outcome: Column,
    encoding_target: Column,
    numeric_features: Sequence[Column],
    labels: Sequence[str],
    inverse_transform: Callable[[Column], Column],
) -> Predictor:
    encoder = TargetEncoder(examples, labels, [encoding_target, *numeric_features])
    terms = [
        *[F.coalesce(value, F.lit(0.0)) for value in numeric_features],
        *map(F.col, encoder.columns),
    ]
    features = array_to_vector(F.array(*terms)).alias("features")
    model = estimator.fit(
        encoder.add_to_own(examples).select(features, outcome.alias("label"))
    )
    weights = model.coefficients.toArray().tolist()
    score = sum(
        (weight * term for weight, term in zip(weights, terms)), F.lit(model.intercept)
    )
    return lambda df, output_col: encoder.add_to(df).select(
        *df.columns, inverse_transform(score).alias(output_col)
    )
