"""Check that each query with reference SQL returns the same columns, types and rows as DuckDB."""

import importlib
import pkgutil

import pytest

import wardledger.queries
from tests.comparing import assert_matches_sql
from wardledger.queries import reports


def _discover_queries_with_sql() -> dict:
    queries = {}
    for module_info in pkgutil.iter_modules(
        wardledger.queries.__path__, "wardledger.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            sql = members.get(f"{name.upper()}_SQL")
            if sql and not name.startswith("_"):
                queries[name] = (query, sql)
    return queries


QUERIES = _discover_queries_with_sql()

SORTED_REPORTS = [
    reports.avg_cost_by_diagnosis,
    reports.monthly_admission_trends,
    reports.top_diagnoses,
    reports.payment_status_breakdown,
    reports.avg_stay_duration_by_ward,
    reports.high_risk_patients,
    reports.revenue_by_insurance_provider,
]

# Queries that use a different code path for large tables or skewed keys.
SIZE_DEPENDENT_QUERIES = [
    "append_delivery",
    "cap_costs_by_diagnosis",
    "cascade_delete",
    "clean_billing",
    "foreign_key_enforce",
    "high_risk_patients",
    "impute_age_by_diagnosis",
    "merge_billing_changes",
    "orphan_rows",
    "payment_status_history",
    "primary_key_check",
    "stay_enrichment",
    "stream_high_risk_alerts",
    "stream_hold_orphans",
    "stream_stuck_pending",
    "stream_unbilled_discharges",
]


def check(spark, name: str, data_dir: str) -> None:
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir, query in SORTED_REPORTS)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
def test_query_matches_sql(spark, name, data_dir):
    check(spark, name, data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_hot_keys_salted(spark, name, awkward_dir, as_if_large):
    check(spark, name, awkward_dir)
