"""Schema definitions and validation for the source tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_MONEY = DecimalType(12, 2)
_RATE = DecimalType(7, 5)
_TEXT, _FLAG = StringType(), BooleanType()
_DATE, _TIME = DateType(), TimestampNTZType()

# Item attributes, in the feature order expected by the conversion model.
NUMERIC_ATTRIBUTES = {
    "amount": _MONEY,
    "apr": _RATE,
    "finance_charge": _MONEY,
    "monthly_payment": _MONEY,
    "effective_yield": _RATE,
    "estimated_loss": _RATE,
    "rating": _INT,
    "total_workflows": _INT,
    "stated_income": _MONEY,
    "verified_income": _MONEY,
}
ATTRIBUTES = {
    **NUMERIC_ATTRIBUTES,
    "is_fraud": _FLAG,
    "is_pending": _FLAG,
    "was_ever_pending": _FLAG,
    "is_prior_borrower": _FLAG,
    "first_touch_met": _FLAG,
    "has_legal_name": _FLAG,
    "is_outbound_sale": _FLAG,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "work_items": _schema(
        item_id=_BIGINT,
        desk_id=_BIGINT,
        approval_date=_DATE,
        is_active=_FLAG,
        is_manual=_FLAG,
        check_complete=_FLAG,
        check_flag=_FLAG,
        checked_at=_TIME,
        doc_status=_TEXT,
        **ATTRIBUTES,
    ),
    "item_steps": _schema(
        item_id=_BIGINT, step_code=_TEXT, opened_at=_TIME, note=_TEXT
    ),
    "item_closures": _schema(item_id=_BIGINT, closed_date=_DATE),
    "contact_attempts": _schema(item_id=_BIGINT, attempts=_BIGINT, loaded_at=_TIME),
    "inbound_calls": _schema(
        call_id=_BIGINT, desk_id=_BIGINT, call_date=_DATE, queue=_TEXT, loaded_at=_TIME
    ),
    "decisions": _schema(
        decision_id=_BIGINT,
        desk_id=_BIGINT,
        item_id=_BIGINT,
        submit_date=_DATE,
        submission_type=_TEXT,
        loaded_at=_TIME,
    ),
    "reviews": _schema(
        item_id=_BIGINT,
        desk_id=_BIGINT,
        review_ts=_TIME,
        reviewer=_TEXT,
        loaded_at=_TIME,
    ),
    "training_rows": _schema(
        item_id=_BIGINT, step_code=_TEXT, **ATTRIBUTES, label=_FLAG
    ),
    "monthly_plan": _schema(
        batch_id=_BIGINT,
        desk_id=_BIGINT,
        month_start=_DATE,
        metric=_TEXT,
        segment=_TEXT,
        plan_value=_DOUBLE,
        is_current=_FLAG,
        loaded_at=_TIME,
    ),
    "published_forecasts": _schema(
        batch_id=_BIGINT,
        desk_id=_BIGINT,
        published_date=_DATE,
        forecast_date=_DATE,
        volume=_DOUBLE,
        calls=_DOUBLE,
        decisions=_DOUBLE,
    ),
    "model_runs": _schema(
        model_id=_BIGINT,
        forecast_id=_BIGINT,
        model_type=_TEXT,
        model_name=_TEXT,
        description=_TEXT,
        created_date=_DATE,
        scoring_start=_DATE,
        scoring_end=_DATE,
        scoring_rows=_BIGINT,
        scoring_sql=_TEXT,
    ),
    "series_lines": _schema(series_id=_BIGINT, line_no=_INT, line=_TEXT),
    "series_points": _schema(series_id=_BIGINT, ts=_DATE, y=_DOUBLE, loaded_at=_TIME),
}

# Tables populated by daily operations, mapped to their date or timestamp column, if any.
OPERATIONAL_TABLES = {
    "work_items": "approval_date",
    "item_steps": "opened_at",
    "contact_attempts": None,
    "inbound_calls": "call_date",
    "decisions": "submit_date",
    "reviews": "review_ts",
    "training_rows": None,
    "monthly_plan": "month_start",
}

# Additional source types accepted for each declared type.
_COMPATIBLE_TYPES = {
    _BIGINT: (IntegerType, ShortType, ByteType),
    _INT: (ShortType, ByteType),
    _DOUBLE: (FloatType,),
    _TIME: (TimestampType,),
}


class SchemaError(ValueError):
    """Raised when a source table's declared column is missing or has an incompatible type."""


def get_schema(table: str, exclude: Collection[str] = ()) -> StructType:
    """Return the declared schema of ``table``, omitting the columns in ``exclude``."""
    return StructType([field for field in SCHEMAS[table] if field.name not in exclude])


def validate_schema(
    table: str, actual_schema: StructType, exclude: Collection[str] = ()
) -> None:
    """Raise a ``SchemaError`` listing any missing or mistyped columns of ``table``."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in get_schema(table, exclude):
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}.")


def conform_to_schema(
    table: str, df: DataFrame, exclude: Collection[str] = ()
) -> DataFrame:
    """Validate the schema of ``df``, then select and cast the declared columns of ``table``."""
    validate_schema(table, df.schema, exclude)
    fields = get_schema(table, exclude)
    return df.select(*(df[f.name].cast(f.dataType).alias(f.name) for f in fields))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits = expected.precision - expected.scale
        return (
            actual.scale <= expected.scale
            and actual.precision - actual.scale <= integer_digits
        )
    return actual == expected or isinstance(actual, _COMPATIBLE_TYPES.get(expected, ()))
