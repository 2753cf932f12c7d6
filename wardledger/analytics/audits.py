"""Data quality audits of how cleaning changes raw extracts and which issues remain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.dates import parse_date
from wardledger.functions.missing import UNKNOWN
from wardledger.functions.text import loose_form
from wardledger.operators.cleaning import (
    normalize_and_deduplicate,
    get_fences,
    get_medians,
)
from wardledger.operators.components import connected_components
from wardledger.operators.duplicates import COPIES_REMOVED
from wardledger.operators.imputation import fill_numbers
from wardledger.operators.joins import distinct_keys, shuffled_lookup_join
from wardledger.operators.missing import normalize_missing
from wardledger.operators.outliers import clamp_columns, column_quartiles
from wardledger.schemas import (
    AMOUNT_COLUMNS,
    BILL_CATEGORICAL_COLUMNS,
    CLAIMED,
    DATE_COLUMNS,
)
from wardledger.sources.scratch import materialize

# The smallest difference that reaches one cent when rounded to six decimal places.
_AMOUNT_MISMATCH_THRESHOLD = 0.0099995


def summarize_orphan_causes(
    raw_patients: DataFrame, raw_billing: DataFrame
) -> DataFrame:
    """Summarize why bills have no matching patient after cleaning, with the amount per cause.

    'patient_undated' means that cleaning drops the patient, and 'id_mistyped' that the ID differs
    from a retained one only in case or leading and trailing spaces.
    """
    patient_id = F.col("patient_id")
    has_date = F.coalesce(
        *[parse_date(F.col(name)) for name in DATE_COLUMNS]
    ).isNotNull()
    patients = normalize_missing(raw_patients).select(
        "patient_id", has_date.alias("kept")
    )
    bills = normalize_missing(raw_billing).distinct()
    totals_by_id = (
        bills.select("patient_id", "total_amount", F.lit(True).alias("is_bill"))
        .unionByName(patients, allowMissingColumns=True)
        .groupBy("patient_id")
        .agg(
            F.bool_or("kept").alias("kept"),
            F.count("is_bill").alias("bills"),
            F.sum("total_amount").alias("amount"),
        )
    )
    # Each window partition has one row per ID variant, regardless of the number of bills.
    normalized_id_window = Window.partitionBy(loose_form(patient_id))
    cause = (
        F.when(patient_id.isNull(), "missing_id")
        .when(F.col("kept"), "matched")
        .when(~F.col("kept"), "patient_undated")
        .when(F.bool_or("kept").over(normalized_id_window), "id_mistyped")
        .otherwise("no_such_patient")
    )
    return (
        totals_by_id.withColumn("cause", cause)
        .where(F.col("bills") > 0)
        .groupBy("cause")
        .agg(
            F.sum("bills").alias("bill_count"),
            F.count("patient_id").alias("id_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def find_amount_mismatches(raw_billing: DataFrame) -> DataFrame:
    """Return cleaned bills whose total differs from the sum of their costs by a cent or more.

    Cleaning imputes and caps each amount independently. `was_filled` and `was_capped` flag the
    bills it modified; if both are false, the mismatch was already in the extract.
    """
    bills = normalize_and_deduplicate(raw_billing, keep=["bill_id", *AMOUNT_COLUMNS])
    quartiles = column_quartiles(bills, AMOUNT_COLUMNS, gaps_as_median=True)
    imputed = fill_numbers(bills, get_medians(quartiles), tally="fills").rows
    cleaned = clamp_columns(imputed, get_fences(quartiles), tally="caps").rows
    difference = (
        F.col("total_amount") - F.col("treatment_cost") - F.col("medication_cost")
    )
    return cleaned.where(F.abs(difference) >= _AMOUNT_MISMATCH_THRESHOLD).select(
        F.coalesce("bill_id", F.lit(UNKNOWN)).alias("bill_id"),
        *AMOUNT_COLUMNS,
        F.round(difference, 6).alias("gap"),
        (F.col("fills") > 0).alias("was_filled"),
        (F.col("caps") > 0).alias("was_capped"),
    )


def measure_cleaning_impact_on_revenue(raw_billing: DataFrame) -> DataFrame:
    """Return claimed revenue per provider in the raw extract and after each cleaning step."""
    bills = normalize_and_deduplicate(
        raw_billing, keep=["total_amount", *BILL_CATEGORICAL_COLUMNS]
    )
    quartiles = column_quartiles(bills, ["total_amount"], gaps_as_median=True)[
        "total_amount"
    ]
    total = F.col("total_amount")
    occurrences = F.col(COPIES_REMOVED) + 1
    imputed_total = F.coalesce(total, F.lit(quartiles.median))
    return (
        bills.where(F.col("payment_status") == CLAIMED)
        .groupBy(
            F.coalesce("insurance_provider", F.lit(UNKNOWN)).alias("insurance_provider")
        )
        .agg(
            F.sum(occurrences).alias("raw_bills"),
            F.count("*").alias("cleaned_bills"),
            F.sum(total * occurrences).alias("raw_revenue"),
            F.sum(total).alias("deduplicated_revenue"),
            F.sum(imputed_total).alias("filled_revenue"),
            F.sum(quartiles.fences.clamp(imputed_total)).alias("capped_revenue"),
        )
    )


def group_duplicate_registrations(raw_patients: DataFrame) -> DataFrame:
    """Group patient IDs registered for the same stay, which exact deduplication misses.

    Two IDs are linked if they share a name, ignoring case and surrounding spaces, and either the
    admission or the discharge date. `group_id` is the smallest ID in each connected component,
    and `group_size` is the number of IDs in it.
    """
    patients = normalize_missing(raw_patients).where(F.col("patient_id").isNotNull())
    members = connected_components(_build_same_stay_edges(patients))
    sizes = members.groupBy("root").agg((F.count("*") + 1).alias("size"))
    roots = sizes.select(F.col("root").alias("node"), "root", "size")
    components = shuffled_lookup_join(members, sizes, "root").unionByName(roots)
    return (
        distinct_keys(patients, "patient_id")
        .join(components.hint("merge"), F.col("patient_id") == F.col("node"), "left")
        .select(
            "patient_id",
            F.coalesce("root", "patient_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def _build_same_stay_edges(patients: DataFrame) -> DataFrame:
    """Link each ID to the smallest ID with the same name and date, avoiding an all-pairs join."""
    dates = F.array(*[parse_date(F.col(name)) for name in DATE_COLUMNS])
    match_keys = ["name", "event", "day"]
    events = materialize(
        patients.where(F.trim("name") != "")
        .select(
            "patient_id", loose_form(F.col("name")).alias("name"), dates.alias("days")
        )
        .select("patient_id", "name", F.posexplode_outer("days").alias("event", "day"))
        .where(F.col("day").isNotNull())
    )
    duplicate_groups = (
        events.groupBy(*match_keys)
        .agg(
            F.min("patient_id").alias("first_id"), F.max("patient_id").alias("last_id")
        )
        .where(F.col("first_id") != F.col("last_id"))
    )
    return shuffled_lookup_join(events, duplicate_groups, match_keys).select(
        "patient_id", "first_id"
    )
