"""Field names, allowed values and table schemas for the transaction feed."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight transaction fields, in canonical order.
FIELDS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "channel",
    "amount",
    "currency",
    "status",
    "transaction_timestamp",
)

# Allowed values. Matching is case- and whitespace-sensitive.
STATUSES = ("COMPLETED", "PENDING", "FAILED", "REVERSED")
CHANNELS = ("ATM", "ONLINE", "BRANCH", "MOBILE", "POS")
TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT")
CURRENCIES = ("EUR",)

# A transaction is high-value if its absolute amount is strictly above this threshold.
HIGH_VALUE_THRESHOLD = 10_000

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TEXT_FIELDS = dict.fromkeys(FIELDS, StringType())
TYPED_FIELDS = TEXT_FIELDS | {
    "amount": DoubleType(),
    "transaction_timestamp": TimestampNTZType(),
}
BOOKED_FIELDS = TYPED_FIELDS | {"amount": MONEY}
REJECTED_FIELDS = TEXT_FIELDS | {"amount": MONEY, "reject_reason": StringType()}
DERIVED_FIELDS = {
    "transaction_date": DateType(),
    "transaction_hour": IntegerType(),
    "day_of_week": StringType(),
    "is_weekend": BooleanType(),
    "is_high_value": BooleanType(),
}
# Source file and line number of each record.
LINEAGE_FIELDS = {"file_name": StringType(), "line_no": LongType()}

# The raw feed. `arrival_seq` is unique and increases in arrival order.
FEED_SCHEMA = build_schema(arrival_seq=LongType(), feed_date=DateType(), **TEXT_FIELDS)
# Delivered files, one row per line. `line_seq` is unique across files and increases in arrival order.
LINES_SCHEMA = build_schema(
    line_seq=LongType(), file_name=StringType(), line_text=StringType()
)
# Accepted records (one row per transaction id) and rejected records from previous loads.
BOOKED_SCHEMA = build_schema(**BOOKED_FIELDS)
QUARANTINED_SCHEMA = build_schema(**REJECTED_FIELDS, feed_date=DateType())
# User-defined checks on feed columns.
COLUMN_CHECKS_SCHEMA = build_schema(
    check_id=LongType(),
    column_name=StringType(),
    check_kind=StringType(),
    accepted=ArrayType(StringType()),
)
# The sender's control totals per batch. For each date and batch, the highest `control_id` takes precedence.
DELIVERY_CONTROLS_SCHEMA = build_schema(
    control_id=LongType(),
    feed_date=DateType(),
    batch_no=LongType(),
    row_count=LongType(),
    amount_total=MONEY,
)

# Table names and the declared schemas of the two warehouse tables.
CLEAN_TABLE = "transactions_clean"
REJECTED_TABLE = "transactions_rejected"
MALFORMED_TABLE = "malformed_lines"
WAREHOUSE_TABLES = {
    CLEAN_TABLE: build_schema(**BOOKED_FIELDS, **DERIVED_FIELDS),
    REJECTED_TABLE: build_schema(**REJECTED_FIELDS),
}
