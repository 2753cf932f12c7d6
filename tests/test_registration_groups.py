import random
import string
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_rows, connect_duckdb
from wardledger.analytics import audits
from wardledger.operators.components import connected_components
from wardledger.queries.audits import repeat_registration_groups
from wardledger.queries.shared_sql import DATE, NULL_HANDLING_CTES, expand_template
from wardledger.schemas import DATE_COLUMNS


def reference_connected_components(edges: list[tuple]) -> dict:
    components = {}
    for edge in edges:
        merged = set(edge).union(*[components.get(node, ()) for node in edge])
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_connected_components_handles_long_chains_hubs_and_cycles(table):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *[(node, node + 1) for node in range(300)],
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2500, node) for node in range(2000, 2600)],
        *[(rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)],
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert_rows(
        connected_components(table("a int, b int", *edges, (None, 1))), expected
    )


def test_connected_components_handles_hub_with_salted_edges(table, as_if_large):
    edges = [(50, node) for node in range(100)]
    expected = [(node, 0) for node in range(1, 100)]
    assert_rows(connected_components(table("a int, b int", *edges)), expected)


def test_grouping_never_broadcasts_ids(table, monkeypatch, capsys):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    # Synthetic registrations, each sharing one date with the next.
    chain = [
        (f"P{i}", "Ada", f"2024-01-1{i // 2}", f"2024-02-1{(i + 1) // 2}")
        for i in range(4)
    ]
    schema = (
        "patient_id string, name string, admission_date string, discharge_date string"
    )
    groups_df = audits.group_duplicate_registrations(table(schema, *chain))
    assert sorted(groups_df.collect()) == [(f"P{i}", "P0", 4) for i in range(4)]
    groups_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


@pytest.mark.parametrize("data_dir", ["medium", "awkward", "empty"], indirect=True)
def test_groups_match_pairwise_comparison(spark, data_dir):
    edges = connect_duckdb(data_dir).execute(
        f"""
        WITH {NULL_HANDLING_CTES}, stays AS (
            SELECT patient_id, {expand_template(DATE + " AS @", DATE_COLUMNS)},
                nullif(translate(trim(name, ' '), ?, ?), '') AS name
            FROM raw_cases WHERE patient_id IS NOT NULL
        )
        SELECT a.patient_id, b.patient_id FROM stays AS a JOIN stays AS b USING (name)
        WHERE a.admission_date = b.admission_date OR a.discharge_date = b.discharge_date
        UNION SELECT patient_id, patient_id FROM stays
        """,
        [string.ascii_uppercase, string.ascii_lowercase],
    )
    roots = reference_connected_components(edges.fetchall())
    sizes = Counter(roots.values())
    expected = [(patient_id, root, sizes[root]) for patient_id, root in roots.items()]
    assert_rows(repeat_registration_groups(spark, data_dir), expected)
