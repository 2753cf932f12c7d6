"""DuckDB SQL fragments shared by multiple queries.

Constants ending in `_CTES` hold common table expressions for use in a WITH clause.
"""

from wardledger.schemas import AMOUNT_COLUMNS, BILLING, DATE_COLUMNS, PATIENTS

PATIENT_STRING_COLUMNS = tuple(name for name in PATIENTS.columns if name != "age")
BILL_STRING_COLUMNS = tuple(
    name for name in BILLING.columns if name not in AMOUNT_COLUMNS
)

PATIENT_COLUMNS_SQL = ", ".join(PATIENTS.columns)
BILL_COLUMNS_SQL = ", ".join(BILLING.columns)


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for the template's `@` placeholder and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union_all_sql(template: str, names) -> str:
    return expand_template(template, names, "\nUNION ALL\n")


def rounded_division_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """Build a SQL expression for exact division, rounded half away from zero."""
    dividend = f"CAST(abs({numerator}) * 100 AS HUGEINT)"
    divisor = f"nullif({denominator}, 0) * 100"
    scaled_quotient = f"({dividend} * {2 * 10**places} + {divisor}) // (2 * {divisor})"
    return f"(sign({numerator}) * ({scaled_quotient}) / {10**places})"


def latest(relation: str, key: str) -> str:
    """Build a subquery that selects the latest change message for each key."""
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1
    )"""


# The null markers are hardcoded so that comparing query results also checks the library's list.
NORMALIZE_NULLS_TEMPLATE = """CASE WHEN @ NOT IN (
    '', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
    '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
) THEN @ END"""
# DuckDB's `isnan` relies on Parquet min/max statistics, which exclude NaN.
_NOT_NAN_TEMPLATE = "@::VARCHAR NOT LIKE '%nan'"
NAN_TO_NULL_TEMPLATE = f"CASE WHEN {_NOT_NAN_TEMPLATE} THEN @ END"
AMOUNTS_AS_DOUBLE_SQL = expand_template("@::DOUBLE AS @", AMOUNT_COLUMNS)
ADMISSION_MONTH_SQL = "date_trunc('month', admission_date)::DATE"

ISO_DATE_TEMPLATE = r"""CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') AND @ NOT LIKE '0000%'
    THEN try_strptime(@, '%Y-%m-%d')::DATE END"""
US_DATE_TEMPLATE = r"""CASE WHEN regexp_full_match(@, '\d\d/\d\d/\d{4}') AND @ NOT LIKE '%0000'
    THEN try_strptime(@, '%m/%d/%Y')::DATE END"""
SHORT_DATE_TEMPLATE = r"""CASE WHEN regexp_full_match(@, '\d\d-[A-Za-z]{3}-\d\d')
    THEN try_strptime(@, '%d-%b-%y')::DATE END"""
DATE = f"coalesce({ISO_DATE_TEMPLATE}, {US_DATE_TEMPLATE}, {SHORT_DATE_TEMPLATE})"

Q1 = "quantile_cont(@, 0.25)"
Q3 = "quantile_cont(@, 0.75)"
LOWER_FENCE = f"{Q1} - 1.5 * ({Q3} - {Q1})"
UPPER_FENCE = f"{Q3} + 1.5 * ({Q3} - {Q1})"
AMOUNT_FENCES_SQL = expand_template(
    f"{LOWER_FENCE} AS @_low, {UPPER_FENCE} AS @_high", AMOUNT_COLUMNS
)
IS_OUTLIER_TEMPLATE = "coalesce(@ < @_low OR @ > @_high, false)"
CLAMP_TEMPLATE = "CASE WHEN @ < @_low THEN @_low WHEN @ > @_high THEN @_high ELSE @ END"

_NORMALIZE_BILL_NULLS_SQL = f"{expand_template(NORMALIZE_NULLS_TEMPLATE + ' AS @', BILL_STRING_COLUMNS)}, {expand_template(NAN_TO_NULL_TEMPLATE + ' AS @', AMOUNT_COLUMNS)}"
_NORMALIZE_AGE_NULLS_SQL = expand_template(NAN_TO_NULL_TEMPLATE + " AS @", ["age"])

NULL_HANDLING_CTES = f"""
raw_cases AS (
    SELECT * REPLACE ({expand_template(NORMALIZE_NULLS_TEMPLATE + " AS @", PATIENT_STRING_COLUMNS)}, {_NORMALIZE_AGE_NULLS_SQL}) FROM raw_patients
),
raw_bills AS (SELECT * REPLACE ({_NORMALIZE_BILL_NULLS_SQL}) FROM raw_billing)
"""

CLEANING_CTES = f"""{NULL_HANDLING_CTES},
distinct_cases AS (SELECT DISTINCT * FROM raw_cases),
filled_cases AS (
    SELECT * REPLACE (
        coalesce(age, median(age) OVER ()) AS age,
        {expand_template("coalesce(@, 'Unknown') AS @", PATIENT_STRING_COLUMNS)}
    ) FROM distinct_cases
),
cleaned_cases AS (
    SELECT * FROM (SELECT * REPLACE ({expand_template(DATE + " AS @", DATE_COLUMNS)}) FROM filled_cases)
    WHERE admission_date IS NOT NULL OR discharge_date IS NOT NULL
),
distinct_bills AS (SELECT *, count(*) AS occurrences FROM raw_bills GROUP BY ALL),
filled_bills AS (
    SELECT * REPLACE (
        {expand_template("coalesce(@, median(@) OVER ()) AS @", AMOUNT_COLUMNS)},
        {expand_template("coalesce(@, 'Unknown') AS @", BILL_STRING_COLUMNS)}
    ), {expand_template("@ AS @_given", AMOUNT_COLUMNS)} FROM distinct_bills
),
fenced_bills AS (SELECT * FROM filled_bills, (SELECT {AMOUNT_FENCES_SQL} FROM filled_bills)),
cleaned_bills AS (
    SELECT {BILL_COLUMNS_SQL}
    FROM (SELECT * REPLACE ({expand_template(CLAMP_TEMPLATE + " AS @", AMOUNT_COLUMNS)}) FROM fenced_bills)
)
"""

_CAST_AGE_SQL = "TRY_CAST(round(age) AS INTEGER)"
_CAST_AMOUNT_TEMPLATE = (
    "TRY_CAST(round(TRY_CAST(@ AS DECIMAL(38, 6)), 2) AS DECIMAL(10, 2))"
)


def conform_patients_sql(relation: str) -> str:
    return f"""(
        SELECT * REPLACE ({_CAST_AGE_SQL} AS age), nullif(concat_ws(',',
            CASE WHEN length(patient_id) > 50 THEN 'patient_id' END,
            CASE WHEN length(name) > 255 THEN 'name' END,
            CASE WHEN {expand_template(_NOT_NAN_TEMPLATE, ["age"])} AND {_CAST_AGE_SQL} IS NULL THEN 'age' END,
            CASE WHEN length(gender) > 50 THEN 'gender' END,
            CASE WHEN length(diagnosis) > 255 THEN 'diagnosis' END,
            CASE WHEN length(ward) > 100 THEN 'ward' END
        ), '') AS violations FROM {relation}
    )"""


def conform_bills_sql(relation: str) -> str:
    return f"""(
        SELECT * REPLACE ({expand_template(_CAST_AMOUNT_TEMPLATE + " AS @", AMOUNT_COLUMNS)}), nullif(concat_ws(',',
            CASE WHEN length(bill_id) > 50 THEN 'bill_id' END,
            CASE WHEN length(patient_id) > 50 THEN 'patient_id' END,
            {expand_template(f"CASE WHEN {_NOT_NAN_TEMPLATE} AND {_CAST_AMOUNT_TEMPLATE} IS NULL THEN '@' END", AMOUNT_COLUMNS)},
            CASE WHEN length(payment_status) > 100 THEN 'payment_status' END,
            CASE WHEN length(insurance_provider) > 255 THEN 'insurance_provider' END
        ), '') AS violations FROM {relation}
    )"""


def row_outcome_sql(key: str) -> str:
    return f"""CASE
        WHEN violations IS NOT NULL THEN 'bad_value'
        WHEN {key} IS NULL THEN 'null_key'
        WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'repeated_key'
        ELSE 'loaded' END"""


LOADING_CTES = f"""
delivered_patients AS (
    SELECT * REPLACE ({expand_template(NORMALIZE_NULLS_TEMPLATE + " AS @", PATIENTS.text_limits)}, {_NORMALIZE_AGE_NULLS_SQL}) FROM staged_patients
),
delivered_bills AS (SELECT * REPLACE ({_NORMALIZE_BILL_NULLS_SQL}) FROM staged_billing),
judged_patients AS (
    SELECT *, {row_outcome_sql("patient_id")} AS outcome FROM {conform_patients_sql("delivered_patients")}
),
loaded_patients AS (SELECT {PATIENT_COLUMNS_SQL} FROM judged_patients WHERE outcome = 'loaded'),
judged_bills AS (
    SELECT * REPLACE (CASE
        WHEN outcome = 'loaded' AND patient_id IS NOT NULL
            AND patient_id NOT IN (SELECT patient_id FROM loaded_patients) THEN 'orphan'
        ELSE outcome END AS outcome)
    FROM (SELECT *, {row_outcome_sql("bill_id")} AS outcome FROM {conform_bills_sql("delivered_bills")})
),
loaded_bills AS (SELECT {BILL_COLUMNS_SQL} FROM judged_bills WHERE outcome = 'loaded')
"""

IS_NUMERIC_TEMPLATE = r"regexp_full_match(@, '[+-]?[0-9]+(\.[0-9]+)?')"
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
_UNQUOTE_FIELD_SQL = (
    """CASE WHEN f LIKE '"%' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END"""
)


def split_lines_sql(dataset: str, columns) -> str:
    """Build a subquery that parses a dataset's CSV lines into string columns and a `readable` flag."""
    projection = ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(columns, 1)
    )
    return f"""(
        SELECT * REPLACE ({expand_template(NORMALIZE_NULLS_TEMPLATE + " AS @", columns)}) FROM (
            SELECT file_name, line_no,
                [{_UNQUOTE_FIELD_SQL} FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},')] AS fields,
                regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},){{1,{len(columns)}}}') AS readable,
                {projection}
            FROM csv_lines WHERE dataset = '{dataset}' AND line_no <> 1 AND line <> ''
        )
    )"""
