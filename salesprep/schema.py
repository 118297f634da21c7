"""Column names and schemas for raw and typed sales data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

MONEY_TYPE = DecimalType(10, 2)
REVENUE_TYPE = DecimalType(20, 2)
MENU_PRICE_TYPE = DecimalType(10, 1)

# Column types of the published sales table, in schema order.
SALE_TYPES: dict[str, DataType] = {
    "transaction_id": VarcharType(20),
    "item": VarcharType(20),
    "quantity": IntegerType(),
    "price_per_unit": MONEY_TYPE,
    "total_spent": MONEY_TYPE,
    "payment_method": VarcharType(20),
    "location": VarcharType(20),
    "transaction_date": DateType(),
}

KEY = "transaction_id"
SALE_COLUMNS = tuple(SALE_TYPES)
VALUE_COLUMNS = tuple(name for name in SALE_COLUMNS if name != KEY)
LABEL_COLUMNS = ("item", "payment_method", "location")
AMOUNT_COLUMNS = ("quantity", "price_per_unit", "total_spent")
ORDER_COLUMNS = ("item", *AMOUNT_COLUMNS)
MAX_LENGTHS = {
    name: dtype.length
    for name, dtype in SALE_TYPES.items()
    if isinstance(dtype, VarcharType)
}


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, StringType() if isinstance(dtype, VarcharType) else dtype)
            for name, dtype in column_types.items()
        ]
    )


_TEXT_TYPES = dict.fromkeys(SALE_COLUMNS, StringType())

RAW_SCHEMA = _build_schema(**_TEXT_TYPES)
SALES_SCHEMA = _build_schema(**SALE_TYPES)
FEED_SCHEMA = _build_schema(
    delivery_id=LongType(),
    sent_at=TimestampNTZType(),
    arrived_at=TimestampNTZType(),
    **_TEXT_TYPES
)
LINE_ARCHIVE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
LATER_ARCHIVE_SCHEMA = _build_schema(
    file_name=StringType(),
    load_no=LongType(),
    line_no=LongType(),
    line_text=StringType(),
)
FLAGS_SCHEMA = _build_schema(transaction_id=StringType(), reason=StringType())
MENU_SCHEMA = _build_schema(
    item=StringType(), price_per_unit=MENU_PRICE_TYPE, category=StringType()
)
