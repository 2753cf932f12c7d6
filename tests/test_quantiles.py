import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, connect_duckdb
from wardledger.operators.outliers import trim_until_stable
from wardledger.operators.quantiles import SortedColumns, group_quantiles
from wardledger.queries.cleaning import iterated_iqr_trim

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
_RNG = np.random.default_rng(0)
DISTRIBUTIONS = {
    "single": np.array([7.0]),
    "four": np.array([1.0, 2.0, 4.0, 10.0]),
    "signed": np.append(_RNG.normal(0, 100, 299), [0.0, -0.0]),
    "narrow": 1e9 + _RNG.random(300) * 100,
    "tied": np.append(np.full(200, 1100.0), 1100 + _RNG.normal(0, 1, 100)),
    "vast": 10.0 ** _RNG.uniform(-300, 300, 301),
}


def make_distributions_df(table):
    """Build a DataFrame with one column per distribution, padded with nulls and NaN."""
    columns = [
        [*values, *[None, math.nan] * 200][:350] for values in DISTRIBUTIONS.values()
    ]
    return table(", ".join(f"{name} double" for name in DISTRIBUTIONS), *zip(*columns))


@pytest.fixture(params=["few passes", "many passes"])
def any_depth(request):
    if request.param == "many passes":
        request.getfixturevalue("as_if_large")


def test_column_quantiles_match_numpy(table, any_depth):
    actual = SortedColumns(make_distributions_df(table), list(DISTRIBUTIONS)).quantiles(
        PROBABILITIES
    )
    for name, values in DISTRIBUTIONS.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, PROBABILITIES), rtol=1e-13
        )


def test_quantiles_can_treat_missing_values_as_median(table):
    columns = SortedColumns(make_distributions_df(table), list(DISTRIBUTIONS))
    actual = columns.quantiles(PROBABILITIES, gaps_as_median=True)
    for name, values in DISTRIBUTIONS.items():
        imputed = np.append(values, np.full(350 - len(values), np.median(values)))
        np.testing.assert_allclose(
            actual[name], np.quantile(imputed, PROBABILITIES), rtol=1e-13
        )


def test_quantiles_handle_infinities_and_all_null_columns(table):
    df = table("x double, y int", *[(x, None) for x in (-math.inf, 1.0, 3.0, math.inf)])
    assert SortedColumns(df, ["x", "y"]).quantiles([0.25, 0.5, 1.0]) == {
        "x": [-math.inf, 2.0, math.inf],
        "y": [None, None, None],
    }


def test_group_quantiles_match_numpy(table, any_depth):
    groups = {**DISTRIBUTIONS, None: np.array([5.0, 6.0])}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities_by_name = {f"p{index}": p for index, p in enumerate(PROBABILITIES)}
    df = table("g string, x double", *rows, ("bare", None))
    actual = group_quantiles(df, "g", F.col("x"), probabilities_by_name)
    expected = [
        (name, *np.quantile(values, PROBABILITIES)) for name, values in groups.items()
    ]
    assert_rows(actual, expected)


def reference_trim_outliers(amounts: list) -> list[tuple]:
    values, passes = sorted(map(Fraction, amounts)), []

    def quantile(p: Fraction) -> Fraction:
        pos = p * (len(values) - 1)
        return values[math.floor(pos)] + (
            values[math.ceil(pos)] - values[math.floor(pos)]
        ) * (pos % 1)

    while values and (not passes or passes[-1][-1]):
        q1 = quantile(Fraction(1, 4))
        q3 = quantile(Fraction(3, 4))
        lower, upper = q1 - (q3 - q1) * 3 / 2, q3 + (q3 - q1) * 3 / 2
        inliers = [value for value in values if lower <= value <= upper]
        num_removed = len(values) - len(inliers)
        passes.append(
            (len(passes) + 1, len(values), float(lower), float(upper), num_removed)
        )
        values = inliers
    return passes


@pytest.mark.parametrize("data_dir", ["medium", "awkward", "empty"], indirect=True)
def test_iterated_trim_matches_exact_arithmetic(spark, data_dir):
    totals = (
        connect_duckdb(data_dir).execute("SELECT total_amount FROM billing").fetchall()
    )
    expected = reference_trim_outliers(
        [total for (total,) in totals if total is not None]
    )
    assert_rows(iterated_iqr_trim(spark, data_dir), expected, ordered=True)


@pytest.mark.parametrize(
    "values",
    [
        [0, 0, 0, 0, 1],
        [2**power for power in range(40)],
        [-9, 0, 4, 4, 4, 4, 5, 50, 60],
    ],
)
def test_trimmed_values_are_excluded_from_later_passes(table, values):
    df = table("x long", *[(value,) for value in values])
    assert_rows(
        trim_until_stable(df, F.col("x")), reference_trim_outliers(values), ordered=True
    )
