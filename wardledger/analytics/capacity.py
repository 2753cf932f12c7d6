"""Bed occupancy, length of stay and case mix per ward. Null wards form a separate group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.analytics.reports import TOP_DIAGNOSES_LIMIT
from wardledger.functions.dates import admission_month, stay_days
from wardledger.functions.money import percentage
from wardledger.operators.joins import join_on
from wardledger.operators.outliers import with_group_fences


def compute_ward_daily_census(patients: DataFrame) -> DataFrame:
    """Count occupied beds per ward and night, excluding the discharge date.

    Stays aren't exploded into nights. Each emits one admission and one discharge event, and
    occupancy is a running sum over at most one row per ward and day.
    """
    bed_events = F.array(
        F.struct(F.unix_date("admission_date").alias("day"), F.lit(1).alias("beds")),
        F.struct(F.unix_date("discharge_date").alias("day"), F.lit(-1).alias("beds")),
    )
    daily_changes = (
        patients.where(F.col("discharge_date") > F.col("admission_date"))
        .select("ward", F.inline(bed_events))
        .groupBy("ward", "day")
        .agg(
            F.sum("beds").alias("net"), F.count_if(F.col("beds") > 0).alias("arrivals")
        )
    )
    window = Window.partitionBy("ward").orderBy("day")
    occupancy_intervals = daily_changes.withColumns(
        {
            "occupied_beds": F.sum("net").over(window),
            "next_day": F.lead("day").over(window),
        }
    )
    admissions = F.when(F.col("night") == F.col("day"), F.col("arrivals")).otherwise(0)
    return (
        occupancy_intervals.where(F.col("occupied_beds") > 0)
        .withColumn("night", F.explode(F.sequence("day", F.col("next_day") - 1)))
        .select(
            "ward",
            F.date_from_unix_date("night").alias("census_date"),
            "occupied_beds",
            admissions.alias("admissions_count"),
        )
    )


def find_long_stays_by_ward(patients: DataFrame) -> DataFrame:
    """Return stays above their ward's upper IQR fence, for investigating discharge delays."""
    stay_length = F.col("stay_days")
    upper_fence = F.col("upper_fence")
    stays = patients.select("patient_id", "ward", stay_days().alias("stay_days"))
    return (
        with_group_fences(stays, "ward", stay_length)
        .where(stay_length > upper_fence)
        .select(
            *stays.columns,
            upper_fence,
            (stay_length - upper_fence).alias("excess_days"),
        )
    )


def rank_diagnoses_by_ward_month(
    patients: DataFrame, limit: int = TOP_DIAGNOSES_LIMIT
) -> DataFrame:
    """Return the top diagnoses per ward and month, with their share of the group's patients."""
    group_keys = ["ward", "admission_month"]
    counts = patients.groupBy("ward", admission_month(), "diagnosis").agg(
        F.count("*").alias("diagnosis_count")
    )
    # Compute totals outside the window so Spark can apply the per-group limit before the shuffle.
    totals = counts.groupBy(*group_keys).agg(F.sum("diagnosis_count").alias("patients"))
    window = Window.partitionBy(*group_keys).orderBy(
        F.desc("diagnosis_count"), F.asc_nulls_last("diagnosis")
    )
    top_n = counts.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= limit
    )
    return join_on(top_n, totals, group_keys, "inner", match_nulls=True).select(
        *group_keys,
        "place",
        "diagnosis",
        "diagnosis_count",
        percentage(F.col("diagnosis_count"), F.col("patients")).alias("percentage"),
    )
