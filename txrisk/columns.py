"""Names, types and roles of the transaction columns."""

from collections.abc import Iterable

ROW_ID = "row_id"
LABEL = "isMoneyLaundering"

# Column names and types of the transaction feed, in source file order.
SOURCE_TYPES = {
    "step": "int",
    "type": "string",
    "amount": "double",
    "category": "string",
    "nameOrig": "string",
    "nameDest": "string",
    "oldbalanceOrg": "double",
    "newbalanceOrig": "double",
    "isFraud": "tinyint",
    "isMoneyLaundering": "tinyint",
    "laundering_typology": "string",
    "metadata": "string",
    "fraud_probability": "double",
    "hour": "tinyint",
    "day_of_week": "tinyint",
    "day_of_month": "tinyint",
    "month": "tinyint",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)

# Free-text column that accounts for most of the feed's size; only the metadata audit reads it.
METADATA = "metadata"
AUDITED_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != METADATA)

# Columns excluded from model features: they leak the label, identify an account, or are only a
# sequence counter.
LEAKAGE_COLUMNS = ("isFraud", "laundering_typology", "metadata", "fraud_probability")
IDENTIFIER_COLUMNS = ("nameOrig", "nameDest")
SEQUENCE_COLUMN = "step"
EXCLUDED_COLUMNS = (*LEAKAGE_COLUMNS, *IDENTIFIER_COLUMNS, SEQUENCE_COLUMN)

INPUT_COLUMNS = tuple(
    name for name in SOURCE_COLUMNS if name not in (LABEL, *EXCLUDED_COLUMNS)
)
CATEGORICAL_FEATURES = ("type", "category")

# Placeholder level for missing categorical values in both training and reports.
MISSING_LEVEL = "nan"

SPLITS = ("train", "validation", "test")


def source_schema(columns: Iterable[str] = SOURCE_COLUMNS) -> str:
    """Return the DDL schema of the given source columns."""
    return ", ".join(f"{name} {SOURCE_TYPES[name]}" for name in columns)


RAW_SCHEMA = f"{ROW_ID} bigint, {source_schema()}"
CLEANED_SCHEMA = f"{ROW_ID} bigint, {source_schema((*INPUT_COLUMNS, LABEL))}"
SCORED_SCHEMA = f"{ROW_ID} bigint, {source_schema(INPUT_COLUMNS)}, true_label tinyint, risk_score double"
DELIVERY_SCHEMA = "file_id bigint, line_no bigint, line_text string"
