"""Check the physical plan properties that determine how queries scale to very large tables."""

import re

import pytest

from wardledger.queries import capacity, cleaning, finance, insights, integrity, reports


@pytest.fixture
def plan_of(spark, small_dir, settings, capsys):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.maxMetadataStringLength", 1000)

    def explain(query) -> str:
        query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.top_diagnoses,
        reports.payment_status_breakdown,
        reports.high_risk_patients,
        insights.stay_enrichment,
        insights.correlation_matrix,
        insights.dominant_share,
        finance.cap_costs_by_diagnosis,
        cleaning.clean_patients,
        cleaning.impute_mode,
        integrity.orphan_rows,
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(plan_of, query):
    assert not re.search("Broadcast|Cartesian|Python", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        reports.avg_cost_by_diagnosis,
        reports.patients_without_billing,
        insights.correlation_by_ward,
        finance.patient_accounts,
        finance.revenue_rollup,
    ],
)
def test_bills_are_aggregated_before_single_shuffle(plan_of, query):
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(patient_id.*\n(.*)", plan_of(query)
    )
    assert sorted("Aggregate" in node for node in shuffle_inputs) == [False, True]


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(reports.high_risk_patients)
    assert "GreaterThan(age,60)" in plan and "EqualTo(payment_status,Pending)" in plan
    assert "treatment_cost" not in plan and "admission_date" not in plan


@pytest.mark.parametrize(
    "query", [reports.payment_status_breakdown, insights.admission_trend_by_diagnosis]
)
def test_shared_counts_reuse_exchange(spark, small_dir, capsys, query):
    result_df = query(spark, small_dir)
    result_df.collect()
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_top_diagnoses_use_partial_window_group_limit(plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(capacity.top_diagnoses_by_ward_month)
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.impute_median,
        cleaning.cap_outliers,
        cleaning.standardize_dates,
        integrity.conform_billing,
    ],
)
def test_cleaning_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)
