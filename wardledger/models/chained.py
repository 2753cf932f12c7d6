"""Numeric imputation by chained equations: missing values are predicted from all other columns.

Every regression of one column on the rest is derived from a single Gram matrix of the encoded
columns, so a sweep over all numeric columns costs one pass over the data. The contribution of the
complete rows never changes, so only the first pass reads them; later passes read incomplete rows.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.models.encoding import TargetEncoder, Scale
from wardledger.sources.scratch import materialize
from wardledger.sources.shipping import ship_library

# Imputation raises an error if it has not converged after this many sweeps.
MAX_SWEEPS = 100
# Convergence tolerance on the relative change in the incomplete rows' Gram matrix.
_SETTLED_CHANGE = 0.01
# Ridge penalty, expressed as a number of pseudo-observations with zero effect.
_PRIOR_ROWS = 5.0


def with_numeric_estimates(
    rows: DataFrame, scales: Mapping[str, Scale], categorical_cols: Sequence[str]
) -> DataFrame:
    """Add `<column>_guess` per column in `scales`: the imputed value where missing, else null.

    Imputed values are clipped to the scale's range, and all-null columns are not imputed.
    `categorical_cols` are additional predictors. `rows` is read several times, so materialize it.
    """
    ship_library(rows.sparkSession)
    values = [scale.encode(F.col(name)) for name, scale in scales.items()]
    encoder = TargetEncoder(rows, categorical_cols, values)
    features = F.array(*values, *encoder.columns, F.lit(1.0)).alias("_state")
    encoded_df = encoder.add_to_own(rows).select(*rows.columns, features)
    has_missing = F.array_contains(F.array(*map(F.isnull, scales)), True)
    incomplete_df = materialize(encoded_df.where(has_missing))

    size = len(values) + len(encoder.columns) + 1
    complete_gram = _compute_gram_matrix(
        encoded_df.where(~has_missing), size, sweeps=[]
    )
    imputed_gram = _compute_gram_matrix(incomplete_df, size, sweeps=[])
    sweeps = []
    while len(sweeps) < MAX_SWEEPS:
        sweeps.append(
            _fit_regression_weights(complete_gram + imputed_gram, len(values))
        )
        prev_gram = imputed_gram
        imputed_gram = _compute_gram_matrix(incomplete_df, size, sweeps)
        numeric = slice(len(values))
        if (
            abs(imputed_gram - prev_gram)[numeric].sum()
            <= _SETTLED_CHANGE * abs(prev_gram)[numeric].sum()
        ):
            break
    else:
        raise RuntimeError(
            f"The fills of {list(scales)} didn't settle in {MAX_SWEEPS} sweeps"
        )

    @F.arrow_udf("array<double>")
    def impute(vectors: pa.Array) -> pa.Array:
        matrix = _impute_batch(vectors, size, sweeps)
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * size, matrix.ravel()
        )

    estimates = {
        f"{name}_guess": F.when(
            F.isnull(name) & F.lit(scale.value_count > 0),
            scale.decode(F.col("_state")[i]),
        )
        for i, (name, scale) in enumerate(scales.items())
    }
    imputed_df = (
        incomplete_df.withColumn("_state", impute("_state"))
        .withColumns(estimates)
        .drop("_state")
    )
    return rows.where(~has_missing).unionByName(imputed_df, allowMissingColumns=True)


def _impute_batch(
    vectors: pa.Array, size: int, sweeps: Sequence[np.ndarray]
) -> np.ndarray:
    """Impute missing values in a batch of feature vectors column by column, once per sweep."""
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    is_missing = np.isnan(matrix)
    matrix = np.nan_to_num(matrix)
    for weights in sweeps:
        for i, column_weights in enumerate(weights):
            matrix[is_missing[:, i], i] = matrix[is_missing[:, i]] @ column_weights
    return matrix


def _compute_gram_matrix(
    rows: DataFrame, size: int, sweeps: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the features after imputing missing values with `sweeps`."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (_impute_batch(batch["_state"], size, sweeps) for batch in batches)
        gram = sum((matrix.T @ matrix for matrix in matrices), np.zeros((size, size)))
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partials_df = rows.select("_state").mapInArrow(
        compute_partial_gram, "cell long, part double"
    )
    gram = np.zeros((size, size))
    for cell, total in partials_df.groupBy("cell").sum("part").collect():
        gram.flat[cell] = total
    return gram


def _fit_regression_weights(gram: np.ndarray, numbers: int) -> np.ndarray:
    """Fit ridge weights that predict each of the first `numbers` features from all the others."""
    penalized = gram + _PRIOR_ROWS * np.eye(len(gram))
    # `np.linalg.inv` can deadlock in OpenBLAS once the process has forked, as it does for Spark.
    precision = np.linalg.pinv(penalized, rcond=0, hermitian=True)
    return (np.eye(len(precision)) - precision / np.diag(precision)[:, None])[:numbers]
