"""The documents and the credential in this module are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, replace_random_words, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = prose(1, 30)


@pytest.fixture
def data_dir(table, tmp_path, tokenizer_dir):
    """Return a factory that writes (ID, text) documents and a benchmark to a data directory."""

    def write_inputs(*rows: tuple) -> str:
        doc_rows = [
            (n, text, "aa" if n else None, None, text and len(text) or 0)
            for n, text in rows
        ]
        table(DOCUMENTS_SCHEMA, *doc_rows).coalesce(2).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table("item_id long, text string", (1, BENCHMARK_TEXT)).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_pipeline_applies_all_stages(spark, data_dir):
    clean_texts = {n: prose(n, 120) for n in range(100, 160)}
    secret_template = prose(2, 100) + " password: {} end"
    input_dir = data_dir(
        *clean_texts.items(),
        (100, clean_texts[100]),
        (200, None),
        (201, "12345 !!!"),
        (202, clean_texts[101]),
        (203, replace_random_words(clean_texts[102], 1, 1)),
        (
            204,
            f"{prose(3, 50)} {replace_random_words(BENCHMARK_TEXT, 1, 5)} {prose(4, 50)}",
        ),
        (205, secret_template.format("made-up-1234")),
    )
    actual = corpus_pipeline.run(spark, input_dir).orderBy("doc_id").collect()
    expected = [*clean_texts.items(), (205, secret_template.format("[REDACTED]"))]
    assert [(row.doc_id, row.text) for row in actual] == expected
    assert all(row.n_tokens == len(row.ids) > 0 for row in actual)


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES[:-1])
def test_stage_preserves_schema_on_edge_case_rows(spark, data_dir, name, stage):
    input_dir = data_dir(*EDGE_CASE_ROWS)
    extra_cols = {
        "row": F.create_map(F.lit(1), F.lit(2)),
        "a.b": F.lit(1),
        "kept": F.lit(False),
    }
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet").withColumns(
        extra_cols
    )
    result_df = stage(spark, docs_df, input_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert 9 in {row.doc_id for row in result_df.collect()}


def test_empty_input_yields_empty_output(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir()).isEmpty()
