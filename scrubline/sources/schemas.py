"""Declared schemas of the input tables. Raw values remain strings until a job casts them."""

from pyspark.sql.types import (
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


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


def _ids(*names: str) -> list[StructField]:
    return _fields(LongType(), *names)


TRANSACTION_COLUMNS = [
    "transaction_id",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
]

POSTING_TEXT_COLUMNS = [
    "job_title",
    "salary_estimate",
    "job_description",
    "company_name",
    "location",
    "headquarters",
    "size",
    "founded",
    "type_of_ownership",
    "industry",
    "sector",
    "revenue",
    "competitors",
]

_ORDER_FIELDS = (
    _string_fields("item")
    + _fields(DoubleType(), "item_price", "quantity", "total_spent")
    + _string_fields("payment_method", "location")
    + _fields(DateType(), "transaction_date")
)
ORDER_COLUMNS = [field.name for field in _ORDER_FIELDS]

SCHEMAS = {
    "cafe_transactions": StructType(_string_fields(*TRANSACTION_COLUMNS)),
    "cafe_redelivery": StructType(
        _ids("record_id") + _string_fields("till", *TRANSACTION_COLUMNS)
    ),
    "cafe_csv_lines": StructType(
        _ids("line_id")
        + _string_fields("file_name")
        + _fields(IntegerType(), "line_no")
        + _string_fields("line")
    ),
    "cafe_ledger": StructType(_ids("id") + _ORDER_FIELDS),
    "cafe_corrections": StructType(
        _ids("change_id", "order_id")
        + _string_fields("change_type")
        + _fields(TimestampNTZType(), "changed_at")
        + _ORDER_FIELDS
    ),
    "job_postings": StructType(
        _ids("posting_id")
        + _fields(TimestampNTZType(), "scraped_at")
        + _string_fields(*POSTING_TEXT_COLUMNS)
    ),
    "posting_reviews": StructType(
        _ids("review_id", "posting_id") + _string_fields("reviewed_role")
    ),
    "menu_prices": StructType(
        _ids("price_id")
        + _string_fields("item")
        + _fields(DateType(), "valid_from")
        + _fields(DoubleType(), "price")
    ),
    "label_mappings": StructType(
        _ids("mapping_id") + _string_fields("field_name", "from_label", "to_label")
    ),
    "skill_terms": StructType(_ids("term_id") + _string_fields("term", "skill")),
    "keyword_rules": StructType(
        _ids("rule_id")
        + _fields(IntegerType(), "priority")
        + _string_fields("field_name", "keyword", "tag")
    ),
}
