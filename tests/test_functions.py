import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from wardledger.functions.csv_fields import split_fields, unquote
from wardledger.functions.dates import parse_date, parse_date_as
from wardledger.functions.money import rounded_ratio, to_money
from wardledger.functions.statistics import Fences
from wardledger.functions.text import loose_form


def assert_maps(table, input_type: str, function, cases: dict) -> None:
    input_df = table(f"x {input_type}", *[(value,) for value in cases])
    assert_rows(input_df.select("x", function(F.col("x"))), cases.items(), ordered=True)


def test_parse_date_accepts_exactly_three_formats(table):
    valid_dates = ["2024-03-05", "03/05/2024", "05-Mar-24", "05-MAR-24", "05-mar-24"]
    invalid_dates = [
        *[
            "2023-02-29",
            "13/01/2024",
            "2024-3-5",
            " 2024-03-05",
            "2024-03-05\n",
            "0000-01-01",
        ],
        *[
            "2024-03-05 08:00:00",
            "05-March-24",
            "05-Mrz-24",
            "20240305",
            "Unknown",
            "",
            None,
        ],
    ]
    cases = dict.fromkeys(valid_dates, date(2024, 3, 5)) | dict.fromkeys(invalid_dates)
    assert_maps(table, "string", parse_date, cases)


def test_two_digit_years_pivot_at_69(table):
    cases = {
        "31-Dec-68": date(2068, 12, 31),
        "01-Jan-69": date(1969, 1, 1),
        "29-Feb-00": date(2000, 2, 29),
    }
    assert_maps(table, "string", parse_date, cases)


def test_parse_date_accepts_day_skipped_in_session_time_zone(table, settings):
    settings("spark.sql.session.timeZone", "Pacific/Apia")
    cases = dict.fromkeys(["2011-12-30", "12/30/2011", "30-Dec-11"], date(2011, 12, 30))
    assert_maps(table, "string", parse_date, cases)


def test_parse_date_as_supports_custom_patterns(table):
    cases = {"05.03.2024": date(2024, 3, 5), "05x03x2024": None, "2024-03-05": None}
    assert_maps(table, "string", lambda text: parse_date_as(text, "dd.MM.yyyy"), cases)
    with pytest.raises(ValueError, match="one year, one month and one day"):
        parse_date_as(F.col("x"), "yyyy-MM")


def test_to_money_matches_decimal_rounding(table):
    def round_to_cents(amount: float) -> Decimal:
        denoised = Decimal(repr(amount)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        return denoised.quantize(Decimal("0.01"), ROUND_HALF_UP)

    rng = random.Random(0)
    half_cents = [rng.randrange(-(10**9), 10**9) / 100 + 0.005 for _ in range(2000)]
    amounts = [1.005, -20.675, 1.0049996, 1.0049994, 99999999.994, -0.001, *half_cents]
    null_cases = dict.fromkeys([99999999.995, -1e8, 1e300, math.inf, math.nan, None])
    assert_maps(
        table,
        "double",
        to_money,
        {amount: round_to_cents(amount) for amount in amounts} | null_cases,
    )


def test_ratios_are_rounded_once_with_ties_away_from_zero(table):
    cases = [
        (Decimal("0.01"), 2, Decimal("0.01")),
        (Decimal("-0.01"), 2, Decimal("-0.01")),
        (Decimal("4999999999.99"), 10**12, Decimal("0.00")),
        (Decimal("1.00"), 0, None),
        (None, 3, None),
    ]
    input_df = table("amount decimal(20,2), n long, expected decimal(20,2)", *cases)
    ratio = rounded_ratio(F.col("amount"), F.col("n"))
    assert_rows(input_df.select("amount", "n", ratio), cases, ordered=True)


def test_clamp_caps_only_values_outside_fences(table):
    cases = {
        -4.0: -3.875,
        -3.875: -3.875,
        2.0: 2.0,
        11.125: 11.125,
        12.0: 11.125,
        None: None,
    }
    assert_maps(table, "double", Fences.around(1.75, 5.5).clamp, cases)


def test_loose_form_uppercases_only_ascii_and_trims_only_spaces(table):
    assert_maps(table, "string", loose_form, {" aé ": "Aé", "\ta": "\tA", "ß": "ß"})


def reference_split_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "closed" and char != '"':
            return None
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            state = "quoted" if state == "closed" else "bare"
            fields[-1] += char
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser(table):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\\', repeat=length)
    ]
    lines += ['"' + 'a""' * 100_000 + '",b', "a\n,b\n", '"a"\n']
    cases = {line: reference_split_fields(line) for line in lines}
    assert_maps(
        table, "string", lambda line: F.transform(split_fields(line), unquote), cases
    )
