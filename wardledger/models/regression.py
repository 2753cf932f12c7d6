"""Ordinary least squares regression of bill amounts on patient age and length of stay."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardledger.analytics.cases import join_patient_attributes
from wardledger.functions.dates import stay_days
from wardledger.schemas import AMOUNT_COLUMNS
from wardledger.sources.tables import create_local_dataframe

_SCHEMA = (
    "target string, bill_count long, intercept double, age_coefficient double, "
    "stay_coefficient double, r_squared double"
)


def cost_regression(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Fit one regression per amount column, using bills with a non-null amount, age and stay.

    Sums of products are computed exactly in one pass, so degenerate cases are detected without a
    tolerance. A fit with no unique solution gives nulls; a constant amount has a null `r_squared`.
    """
    bills = join_patient_attributes(billing, patients, "age", stay_days().alias("stay"))
    grouped_df = (
        bills.dropna(subset=["age", "stay"])
        .groupBy("age", "stay")
        .agg(*[_amount_sums(F.col(name)).alias(name) for name in AMOUNT_COLUMNS])
    )
    sums_by_target = grouped_df.agg(
        *[_product_sums(F.col(name)) for name in AMOUNT_COLUMNS]
    ).first()
    fits = [
        (name, sums.n or 0, *_solve_normal_equations(sums))
        for name, sums in zip(AMOUNT_COLUMNS, sums_by_target)
    ]
    return create_local_dataframe(patients.sparkSession, fits, _SCHEMA)


def _amount_sums(amount: Column) -> Column:
    return F.struct(
        F.count(amount).alias("n"),
        F.sum(amount).alias("y"),
        F.sum(amount * amount).alias("y_y"),
    )


def _product_sums(group_sums: Column) -> Column:
    features = {name: F.col(name).cast("decimal(10,0)") for name in ("age", "stay")}
    terms = {name: group_sums[name] for name in ("n", "y", "y_y")}
    for name, value in features.items():
        terms |= {name: group_sums["n"] * value, f"{name}_y": group_sums["y"] * value}
    for a, b in combinations_with_replacement(features, 2):
        terms[f"{a}_{b}"] = group_sums["n"] * features[a] * features[b]
    return F.struct(*[F.sum(term).alias(name) for name, term in terms.items()])


def _solve_normal_equations(sums: Row) -> tuple[float | None, ...]:
    """Return the intercept, age and stay coefficients, and R-squared from the normal equations."""
    if not sums.n:
        return (None,) * 4
    totals = {name: Fraction(value) for name, value in sums.asDict().items()}

    def scatter(a: str, b: str) -> Fraction:
        return totals[f"{a}_{b}"] - totals[a] * totals[b] / totals["n"]

    age_age = scatter("age", "age")
    stay_stay = scatter("stay", "stay")
    age_stay = scatter("age", "stay")
    age_y = scatter("age", "y")
    stay_y = scatter("stay", "y")
    y_y = scatter("y", "y")
    determinant = age_age * stay_stay - age_stay**2
    if not determinant:
        return (None,) * 4
    age_coef = (age_y * stay_stay - stay_y * age_stay) / determinant
    stay_coef = (stay_y * age_age - age_y * age_stay) / determinant
    intercept = (
        totals["y"] - age_coef * totals["age"] - stay_coef * totals["stay"]
    ) / totals["n"]
    r_squared = float((age_coef * age_y + stay_coef * stay_y) / y_y) if y_y else None
    return float(intercept), float(age_coef), float(stay_coef), r_squared
