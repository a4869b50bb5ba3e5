"""Table schemas, join keys and grouping keys."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
# Tills and feeds record wall-clock time, so all timestamps are timezone-naive.
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


RESTAURANT_COLUMN = "restaurant_franchise_id"
RESTAURANT_DAY_KEY = (RESTAURANT_COLUMN, "date")
LOCATION_KEY = ("lat", "lng")
LOCATION_DAY_KEY = ("date", "lat", "lng")
STATION_DAY_KEY = ("wthr_date", "lat", "lng")

# Maps each order size, from smallest to largest, to its count column in the order statistics.
SIZE_COLUMNS = {
    "Erroneous": "erroneous_orders",
    "Tiny": "tiny_orders",
    "Small": "small_orders",
    "Medium": "medium_orders",
    "Large": "large_orders",
}

RECEIPTS = build_schema(
    id=LONG,
    date_time=TIMESTAMP_NTZ,
    franchise_id=STRING,
    franchise_name=STRING,
    restaurant_franchise_id=STRING,
    country=STRING,
    city=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
    receipt_id=STRING,
    total_cost=DOUBLE,
    discount=DOUBLE,
    items_count=INT,
)
WEATHER = build_schema(wthr_date=INT, lat=DOUBLE, lng=DOUBLE, avg_tmpr_c=DOUBLE)
RECEIPT_CORRECTIONS = build_schema(
    build_schema(change_id=LONG, changed_at=TIMESTAMP_NTZ, voided=BOOLEAN), RECEIPTS
)
WEATHER_REVISIONS = build_schema(
    build_schema(revision_id=LONG, issued_at=TIMESTAMP_NTZ), WEATHER
)
FILE_LINES = build_schema(file_name=STRING, line_no=INT, line=STRING)
TEXT_LINES = build_schema(
    line_id=LONG, received_at=TIMESTAMP_NTZ, sent_at=TIMESTAMP_NTZ, line=STRING
)
RECEIVED_LINES = select_fields(TEXT_LINES, "received_at", "line")
DOCUMENTS = build_schema(doc_id=LONG, text=STRING)

ENRICHED = build_schema(
    RECEIPTS,
    date=DATE,
    wthr_date=INT,
    avg_tmpr_c=DOUBLE,
    real_total_cost=DOUBLE,
    order_size=STRING,
    **dict.fromkeys(SIZE_COLUMNS, LONG),
    most_popular_order_type=STRING,
)
ORDER_STATS = build_schema(
    restaurant_franchise_id=STRING,
    date=DATE,
    **dict.fromkeys(SIZE_COLUMNS.values(), LONG),
    most_popular_order_type=STRING,
)
PROMOTIONS = build_schema(
    id=STRING,
    franchise_id=STRING,
    franchise_name=STRING,
    restaurant_franchise_id=STRING,
    country=STRING,
    city=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
    date=DATE,
    avg_tmpr_c=DOUBLE,
    **dict.fromkeys(SIZE_COLUMNS.values(), INT),
    most_popular_order_type=STRING,
    receipt_id=STRING,
    total_cost=DOUBLE,
    discount=DOUBLE,
    real_total_cost=DOUBLE,
    items_count=INT,
    order_size=STRING,
    promo_cold_drinks=BOOLEAN,
)
