"""Tests for reading and writing CSV files. All names and malformed lines are synthetic."""

import random
import re
from datetime import date
from itertools import product

import pytest

from tests.comparing import assert_rows
from wardledger.sources import text_files
from wardledger.sources.csv_files import read_csv, scan_csv, write_csv


@pytest.fixture(params=["one task", "many tasks"])
def any_split(request, settings):
    """Return a function that sets the input split size in bytes (a no-op for "one task")."""
    if request.param == "one task":
        return lambda size: None
    return lambda size: settings("spark.sql.files.maxPartitionBytes", size)


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes texts byte for byte to `0.csv`, `1.csv` and so on."""

    def write_files(*texts: str) -> str:
        for i, text in enumerate(texts):
            (tmp_path / f"{i}.csv").write_bytes(text.encode())
        return str(tmp_path)

    return write_files


def test_round_trip_preserves_arbitrary_text(spark, table, tmp_path, any_split):
    alphabet = ["a", " ", ",", '"', "\\", "\n", "\r", "#", "\t", "\0", "\N{BOM}", "😀"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [
        (text, i, text) for i, text in enumerate([*texts, "NA", "x" * 50_000, None])
    ]
    df = table("first string, number int, last string", *rows)
    write_csv(df, str(tmp_path))
    any_split(2000)
    assert_rows(read_csv(spark, str(tmp_path), df.schema, null_tokens=()), rows)


def test_writes_header_iso_dates_and_doubled_quotes(table, tmp_path):
    write_csv(table("old int", (1,)), str(tmp_path))
    df = table("name string, day date", ('Voss, "Dee"', date(2024, 3, 5)), (None, None))
    write_csv(df.coalesce(1), str(tmp_path))
    [file] = tmp_path.glob("*.csv")
    assert file.read_text() == 'name,day\n"Voss, ""Dee""",2024-03-05\n,\n'


def test_reads_spreadsheet_export_with_null_tokens(spark, table, folder_of, any_split):
    any_split(16)
    input_dir = folder_of(
        '\N{BOM}name,age\r\nNone,N/A\r\n"x""y",69.0\r\n\r\n"two\nlines",69\r\n'
    )
    df = read_csv(spark, input_dir, table("name string, age double").schema)
    assert_rows(df, [(None, None), ('x"y', 69.0), ("two\nlines", 69.0)])


def test_line_endings_blank_lines_and_short_rows(spark, folder_of, any_split):
    any_split(7)
    files = {
        "id,ward\nP1,North\r\nP2,South\n": [("P1", "North"), ("P2", "South")],
        "id,ward\r\nP3,North\nP4,South\r\n": [("P3", "North"), ("P4", "South")],
        "id,ward\n \n\nP5": [(" ", None), ("P5", None)],
        'id,ward\r\nP6,"a\r\nb"\r\n': [("P6", "a\r\nb")],
        "": [],
    }
    assert_rows(read_csv(spark, folder_of(*files)), sum(files.values(), []))


def test_parallel_read_handles_multiline_fields_and_unescaped_quotes(
    spark, folder_of, settings
):
    settings("spark.sql.files.maxPartitionBytes", 200)
    cases = {'5" pipe': '5" pipe', '"Voss\nAda"': "Voss\nAda", '6" pipe': '6" pipe'}
    cases['"' + 'a""\n\n' * 99 + '"'] = 'a"\n\n' * 99
    fields = ["Eli Ek"] * 30 + list(cases) + ["Eli Ek"] * 30
    lines = ["id,name", *[f"{i},{field}" for i, field in enumerate(fields)]]
    input_dir = folder_of("\r\n".join(lines))
    assert text_files.read_blocks(spark, input_dir).rdd.getNumPartitions() > 5
    assert_rows(
        read_csv(spark, input_dir),
        enumerate(cases.get(field, field) for field in fields),
    )


def test_columns_are_resolved_from_each_file_header(spark, table, folder_of, any_split):
    any_split(12)
    input_dir = folder_of(
        "name,age\na,1\n", 'age,name\n2,"two\nlines"\n3\n', 'x,"name",age\n,d,4\n'
    )
    df = read_csv(spark, input_dir, table("name string, age int").schema)
    assert_rows(df, [("a", 1), ("two\nlines", 2), (None, 3), ("d", 4)])


def parse_records_sequentially(lines: list[str], limit: int) -> dict[int, str]:
    """Return record text keyed by starting line number, parsed sequentially as a reference."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|)'
    is_complete = re.compile(rf"{field_pattern}(?:,{field_pattern})*").fullmatch
    records, start = {}, 0
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:end]) for end in range(start + 1, start + limit)
        )
        valid_candidates = (
            text for text in candidates if len(text) < limit and is_complete(text)
        )
        records[start + 1] = next(valid_candidates, lines[start])
        start += records[start + 1].count("\n") + 1
    return {line_no: text for line_no, text in records.items() if text}


@pytest.mark.parametrize("limit", [12, 100])
def test_random_quoting_matches_sequential_parser(
    spark, table, folder_of, any_split, settings, monkeypatch, limit
):
    any_split(40)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    monkeypatch.setattr(text_files, "MAX_RECORD_BYTES", limit)
    fragments = ["x", "x", "x", '"x', 'x"', 'x","x', '"x"', '",x,"', 'x""', ""]
    lines = ["n", *random.Random(limit).choices([*fragments, '",x'], k=600)]
    result = scan_csv(spark, folder_of("\n".join(lines)), table("n int").schema)
    expected = list(parse_records_sequentially(lines, limit).items())[1:]
    assert_rows(result.malformed.select("line_no", "text"), expected)
    assert result.malformed_count == len(expected)


def test_malformed_lines_are_isolated_with_line_numbers(
    spark, table, folder_of, any_split
):
    any_split(200)
    malformed = {2: '"open', 77: "P77,sixty", 150: ",,"}
    lines = {n: malformed.get(n, f"P{n},60" if n % 9 else "") for n in range(2, 151)}
    input_dir = folder_of("\n".join(["id,age", *lines.values()]))
    result = scan_csv(spark, input_dir, table("id string, age int").schema)
    assert_rows(result.malformed.select("line_no", "text"), malformed.items())
    assert_rows(
        result.rows, [(f"P{n}", 60) for n in lines if n % 9 and n not in malformed]
    )


def test_schema_inference_ignores_null_tokens(spark, folder_of):
    df = read_csv(spark, folder_of("beds,fee.net,code,bare\n1,2,3,\nN/A,1e3,3a,NA\n"))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "double"]
    assert_rows(df, [(1, 2.0, "3", None), (None, 1000.0, "3a", None)])


@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (["name,age\nx,sixty\n"], "line 2 .* Column age expects double, found: sixty"),
        (["name,age\nx,1,extra\n"], "MALFORMED"),
        (['name,age\n"two\nlines",1,extra\n'], "MALFORMED"),
        (["name,years\n1,2\n"], "CSV header does not conform"),
        (
            ["name,age\na longer file,2\n", "name,age,age\n"],
            "CSV header does not conform",
        ),
    ],
)
def test_malformed_csv_raises(spark, table, folder_of, texts, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_csv(spark, folder_of(*texts), table("name string, age double").schema)
