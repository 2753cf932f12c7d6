"""Small edge-case tables, skewed so that one key accounts for a third of the rows.

All names, IDs and malformed lines are synthetic test data.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardledger.sources.tables import TABLE_SCHEMAS

SKEWED_PATIENT_ID = "P1"

NAMES = [
    *[
        "Ada Voss",
        " ada voss ",
        "ADA VOSS",
        "Éla Ek",
        "éla ek",
        "Voss, Ada",
        'Ada "Dee" Voss',
    ],
    *[
        "back\\slash",
        "two\nlines",
        "two\r\nlines",
        "",
        " ",
        "NA",
        "ヴェラ",
        "😀" * 255,
        None,
    ],
]
DIAGNOSES = ["Flu", "Flu", "Flu", "flu", "Flu ", "Gout", "Unknown", "", "￮", "😀", None]
WARDS = ["North", "North", "North", "South", "south", "Unknown", "", None]
GENDERS = ["Female", "Male", "male", None]
STATUSES = [
    *["Pending", "Insurance Claimed"] * 3,
    *["Paid", "pending", "Pending ", "Unknown", "", None],
]
PROVIDERS = ["Acme", "Acme", "Acme, Ltd", "acme", "Unknown", "None", "", None]
NULL_LIKE_VALUES = [None, "", "None", "N/A", "#N/A N/A", "-1.#QNAN", "none", " ", "NA "]
EDGE_CASE_DATES = [
    *[
        "2024-02-30",
        "2023-02-29",
        "2024-02-29",
        "13/01/2024",
        "2024-3-5",
        " 2024-03-05",
    ],
    *[
        "2024-03-05\n",
        "2024-03-05 08:40:00",
        "05-MAR-24",
        "05-mar-69",
        "31-Dec-68",
        "29-Feb-00",
    ],
    *[
        "05-Mrz-24",
        "05-March-24",
        "٢٠٢٤-٠٣-٠٥",
        "0000-01-01",
        "1582-10-10",
        "2011-12-30",
        "45310",
    ],
]
EDGE_CASE_AGES = [
    None,
    math.nan,
    -1.0,
    -0.5,
    52.5,
    60.4,
    60.5,
    2147483647.4,
    2147483647.5,
    3.2e9,
]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    0.0,
    1.005,
    -20.675,
    0.1 + 0.2,
    99999999.994,
    99999999.996,
    -1e9,
]
EDGE_CASE_CSV_FIELDS = [
    *[
        "",
        '""',
        "NA",
        '"NA"',
        '"a,b"',
        '"a""b"',
        '""""',
        'a"b',
        'a""b',
        '"a"b',
        '"open',
        ' "a"',
    ],
    *[
        "a\\",
        '"a\\"',
        "1e3",
        "1.",
        ".5",
        "+7",
        "-7.50",
        '"69"',
        " 69",
        "sixty",
        "٦٩",
        "Infinity",
    ],
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write a Parquet file atomically so that a streaming reader never sees a partial file."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    temp_path = path.with_name(f".{path.name}")
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to `folder` and return its path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    gen = _RowGenerator(seed)
    existing_ids = [f"P{i}" for i in range(1, 61)] + ["P1 ", "p1", "", "Unknown"]
    return {
        "patients": [gen.patient(patient_id) for patient_id in existing_ids],
        "billing": [gen.bill(f"B{i}", gen.patient_id(55)) for i in range(240)],
        "raw_patients": gen.with_copies([gen.raw_patient() for _ in range(150)]),
        "raw_billing": gen.with_copies([gen.dirty_bill() for _ in range(240)]),
        "staged_patients": gen.with_copies([gen.staged_patient() for _ in range(90)]),
        "staged_billing": gen.with_copies(
            [gen.dirty_bill(math.inf) for _ in range(240)]
        ),
        "csv_lines": gen.lines("patients", "tt9ttttt")
        + gen.lines("billing", "tt999tt"),
        "patient_changes": gen.messages(
            [gen.patient(gen.patient_id(110) or "P2") for _ in range(150)]
        ),
        "billing_changes": gen.messages(
            [gen.bill(gen.changed_bill_id(), gen.patient_id(120)) for _ in range(300)]
        ),
        "deletion_requests": [
            (request_id, gen.patient_id(90), datetime(2026, 1, 1))
            for request_id in range(25)
        ],
    }


class _RowGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        self.shuffle(with_duplicates)
        return with_duplicates

    def patient_id(self, max_id: int) -> str | None:
        base_id = self.mostly(
            f"P{self.randint(2, max_id)}", [None, "P1 ", "p1", "", "Unknown"], 0.1
        )
        return self.mostly(base_id, [SKEWED_PATIENT_ID], 1 / 3)

    def changed_bill_id(self) -> str:
        return self.mostly(f"B{self.randint(200, 270)}", ["B7"], 1 / 3)

    def patient(self, patient_id: str | None) -> tuple:
        admission_date = date(2024, 11, 20) + timedelta(days=self.randrange(0, 400, 9))
        stay_days = self.mostly(self.randint(1, 9), [0, -3, 45, 400])
        return (
            patient_id,
            self.choice(NAMES),
            self.mostly(self.randint(55, 66), [None, 0, 117]),
            self.choice(GENDERS),
            self.choice(DIAGNOSES),
            self.mostly(admission_date, [None], 0.08),
            self.mostly(admission_date + timedelta(days=stay_days), [None]),
            self.choice(WARDS),
        )

    def bill(self, bill_id: str | None, patient_id: str | None) -> tuple:
        edge_case_cents = [0, -5000, 110_000, 9_000_000]
        cents = [
            self.mostly(self.randint(1, 300_000), edge_case_cents) for _ in range(2)
        ]
        amounts = [
            self.mostly(Decimal(x) / 100, [None], 0.08) for x in (*cents, sum(cents))
        ]
        return (
            bill_id,
            patient_id,
            *amounts,
            self.choice(STATUSES),
            self.choice(PROVIDERS),
        )

    def staged_patient(self) -> tuple:
        patient_id = self.mostly(
            f"P{self.randint(1, 140)}", [*NULL_LIKE_VALUES, "P" * 50, "P" * 51]
        )
        _, name, age, *other_fields = self.patient(patient_id)
        age = self.mostly(float(age or 0), [*EDGE_CASE_AGES, -math.inf], 0.25)
        return patient_id, self.mostly(name, ["é" * 256], 0.05), age, *other_fields

    def raw_patient(self) -> tuple:
        patient_id, name, age, gender, diagnosis, *dates, ward = self.patient(
            self.patient_id(200)
        )
        formats = ["%Y-%m-%d", "%m/%d/%Y", "%d-%b-%y"]
        date_strings = [day and day.strftime(self.choice(formats)) for day in dates]
        return (
            self.mostly(patient_id, NULL_LIKE_VALUES),
            name,
            self.mostly(float(age or 0), EDGE_CASE_AGES, 0.4),
            self.mostly(gender, NULL_LIKE_VALUES),
            self.mostly(diagnosis, NULL_LIKE_VALUES),
            *[
                self.mostly(text, EDGE_CASE_DATES + NULL_LIKE_VALUES, 0.4)
                for text in date_strings
            ],
            ward,
        )

    def dirty_bill(self, *extra_amounts: float) -> tuple:
        bill_id = self.mostly(
            f"B{self.randint(100, 900)}", [*NULL_LIKE_VALUES, "B" * 51], 0.08
        )
        patient_id = self.mostly(
            self.patient_id(150), [*NULL_LIKE_VALUES, f" p{self.randint(1, 9)} "]
        )
        _, _, *amounts, status, provider = self.bill(bill_id, patient_id)
        edge_case_amounts = [*EDGE_CASE_AMOUNTS, *extra_amounts]
        float_amounts = [
            self.mostly(float(amount or 0), edge_case_amounts) for amount in amounts
        ]
        return bill_id, patient_id, *float_amounts, status, provider

    def messages(self, records: list[tuple]) -> list[tuple]:
        """Build change events on week boundaries or a microsecond off, to test ties and cutoffs."""
        epsilon = timedelta(microseconds=1)
        # 02:30 on 8 March 2026 falls in the DST gap of the test session's time zone.
        start_time = datetime(2026, 1, 4, 2, 30)
        events = []
        for change_id, record in enumerate(records):
            week_start = start_time + timedelta(weeks=self.randrange(20))
            event_time = week_start + self.choice([0, 0, 1, -1]) * epsilon
            delay = (
                timedelta(days=self.choice([0, 0, 2, 2, 14]))
                + self.choice([0, 1]) * epsilon
            )
            events.append((change_id, event_time, event_time + delay, *record))
        return self.with_copies(events)

    def lines(self, dataset: str, column_types: str) -> list[tuple]:
        """Generate CSV lines. `column_types` marks each column as text ('t') or numeric ('9')."""

        def generate_line(edge_case_rate: float, numeric_value: str) -> str:
            defaults = [
                numeric_value if type_code == "9" else "x" for type_code in column_types
            ]
            fields = [
                self.mostly(field, EDGE_CASE_CSV_FIELDS, edge_case_rate)
                for field in defaults
            ]
            n_fields = self.mostly(
                len(column_types), [0, 1, 3, len(column_types) + 1], edge_case_rate
            )
            return ",".join([*fields, ""][:n_fields])

        file_specs = {
            "whole": (0, "69", 5),
            "point": (0, "69.0", 5),
            "odd": (0.2, "7", 200),
            "header_only": (0, "", 1),
        }
        return [
            (
                f"{dataset}_{name}.csv",
                line_no,
                dataset,
                generate_line(edge_case_rate, numeric_value),
            )
            for name, (edge_case_rate, numeric_value, n_lines) in file_specs.items()
            for line_no in range(1, n_lines + 1)
        ]
