"""Definitions of the two stored tables, with their raw, staged and change message schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY_TYPE = DecimalType(10, 2)
MONEY_SUM_TYPE = DecimalType(28, 2)

AMOUNT_COLUMNS = ("treatment_cost", "medication_cost", "total_amount")
DATE_COLUMNS = ("admission_date", "discharge_date")
PATIENT_CATEGORICAL_COLUMNS = ("gender", "diagnosis", "ward")
BILL_CATEGORICAL_COLUMNS = ("payment_status", "insurance_provider")

PAID = "Paid"
PENDING = "Pending"
CLAIMED = "Insurance Claimed"

# Change messages for the same key are applied in this order, regardless of arrival order.
MESSAGE_ORDER_COLUMNS = ("changed_at", "change_id")


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A stored table's schema, primary key and maximum string lengths in code points."""

    name: str
    key: str
    schema: StructType
    text_limits: Mapping[str, int]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """All columns except the primary key."""
        return [name for name in self.columns if name != self.key]

    @property
    def staged_schema(self) -> StructType:
        """Schema of cleaned rows before loading: all numeric columns are doubles."""
        return _replace_field_types(self.schema, NumericType, DoubleType())

    @property
    def raw_schema(self) -> StructType:
        """Schema of raw extracts: numeric columns are doubles and dates are strings."""
        return _replace_field_types(self.staged_schema, DateType, StringType())

    @property
    def message_schema(self) -> StructType:
        """Schema of change messages, each containing the full after-image of one row."""
        envelope = build_schema(
            change_id=LongType(),
            changed_at=TimestampNTZType(),
            posted_at=TimestampNTZType(),
        )
        return StructType(envelope.fields + self.schema.fields)


def _replace_field_types(
    schema: StructType, old_type: type[DataType], new_type: DataType
) -> StructType:
    return StructType(
        [
            (
                StructField(field.name, new_type)
                if isinstance(field.dataType, old_type)
                else field
            )
            for field in schema
        ]
    )


PATIENTS = Table(
    name="patients",
    key="patient_id",
    schema=build_schema(
        patient_id=StringType(),
        name=StringType(),
        age=IntegerType(),
        gender=StringType(),
        diagnosis=StringType(),
        admission_date=DateType(),
        discharge_date=DateType(),
        ward=StringType(),
    ),
    text_limits={
        "patient_id": 50,
        "name": 255,
        "gender": 50,
        "diagnosis": 255,
        "ward": 100,
    },
)

BILLING = Table(
    name="billing",
    key="bill_id",
    schema=build_schema(
        bill_id=StringType(),
        patient_id=StringType(),
        treatment_cost=MONEY_TYPE,
        medication_cost=MONEY_TYPE,
        total_amount=MONEY_TYPE,
        payment_status=StringType(),
        insurance_provider=StringType(),
    ),
    text_limits={
        "bill_id": 50,
        "patient_id": 50,
        "payment_status": 100,
        "insurance_provider": 255,
    },
)

# Listed in load order: `billing.patient_id` is a nullable foreign key to `patients`.
TABLES = (PATIENTS, BILLING)
