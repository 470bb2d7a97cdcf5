"""Declared schemas of every input table. Reads always pass one of these, never infer."""

from pyspark.sql.types import (
    ArrayType, DecimalType, FloatType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(18, 2)


def _fields(*spec):
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in spec])


S, L, I, T = StringType(), LongType(), IntegerType(), TimestampNTZType()

RAW_CUSTOMERS = _fields(
    ("id", L, False), ("first_name", S, True), ("last_name", S, True), ("email", S, True),
    ("phone", S, True), ("address", S, True), ("city", S, True), ("state", S, True),
    ("zip_code", S, True), ("country", S, True), ("created_at", T, True), ("updated_at", T, True),
)

RAW_PRODUCTS = _fields(
    ("id", L, False), ("name", S, True), ("category", S, True), ("subcategory", S, True),
    ("brand", S, True), ("price", MONEY, True), ("cost", MONEY, True),
    ("stock_quantity", I, True), ("created_at", T, True), ("updated_at", T, True),
)

RAW_ORDERS = _fields(
    ("id", L, False), ("customer_id", L, True), ("order_date", T, True), ("status", S, True),
    ("total_amount", MONEY, True), ("shipping_address", S, True), ("shipping_city", S, True),
    ("shipping_state", S, True), ("shipping_zip_code", S, True), ("shipping_country", S, True),
    ("created_at", T, True), ("updated_at", T, True),
)

RAW_ORDER_ITEMS = _fields(
    ("id", L, False), ("order_id", L, True), ("product_id", L, True), ("quantity", I, True),
    ("unit_price", MONEY, True), ("discount_amount", MONEY, True), ("line_total", MONEY, True),
    ("created_at", T, True),
)

CUSTOMER_EXTRACTS = StructType(RAW_CUSTOMERS.fields + [StructField("extracted_at", T, True)])
PRODUCT_EXTRACTS = StructType(RAW_PRODUCTS.fields + [StructField("extracted_at", T, True)])

STEM_SLOTS = 7

TRACK_PAYLOAD = _fields(
    ("key", S, True), ("tempo", I, True), ("found_stems", I, True), ("genre", S, True),
    ("mood", S, True), ("energy", S, True), ("folder", S, True), ("audio_filename", S, True),
    ("source", S, True),
    *[(f"stem_{i}_{part}", S, True) for i in range(1, STEM_SLOTS + 1) for part in ("type", "filename")],
)

TRACK_POINTS = _fields(
    ("id", L, False),
    ("payload", TRACK_PAYLOAD, True),
    ("vector", _fields(("audio", ArrayType(FloatType(), True), True)), True),
)

STEM_FAMILY_MAP = _fields(("stem_type", S, True), ("stem_family", S, True))

# The compatibility grid: one row per replaced family, one column per replacing family.
MATRIX_FAMILIES = ["Keys", "Chords", "Pad", "Lead", "Guitar", "Bass", "Drums"]
FAMILY_MATRIX = _fields(("family", S, True), *[(name, S, True) for name in MATRIX_FAMILIES])

TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "customer_extracts": CUSTOMER_EXTRACTS,
    "product_extracts": PRODUCT_EXTRACTS,
    "track_points": TRACK_POINTS,
    "stem_family_map": STEM_FAMILY_MAP,
    "family_matrix": FAMILY_MATRIX,
}
