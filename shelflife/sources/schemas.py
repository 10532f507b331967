"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "sku_raw": _build_schema(
        sku_id=_TEXT,
        seller_type=_INT,
        brand_id=_TEXT,
        attribute1=_TEXT,
        attribute2=_TEXT,
        activate_date=_TEXT,
        deactivate_date=_TEXT,
    ),
    "order_raw": _build_schema(
        order_id=_TEXT,
        user_id=_TEXT,
        sku_id=_TEXT,
        order_time=_TEXT,
        seller_type=_INT,
        quantity=_INT,
        final_unit_price=_DOUBLE,
        buyer_note=_TEXT,
        load_date=_DATE,
    ),
    "click_raw": _build_schema(
        sku_id=_TEXT,
        user_id=_TEXT,
        request_time=_TEXT,
        channel=_TEXT,
        referrer=_TEXT,
        load_date=_DATE,
    ),
    "csv_lines": _build_schema(
        line_id=_LONG, feed=_TEXT, file_name=_TEXT, line_no=_INT, line_text=_TEXT
    ),
    "past_scores": _build_schema(
        case_id=_LONG,
        workflow=_TEXT,
        config=_TEXT,
        fold=_INT,
        truth=_TEXT,
        p_exited=_DOUBLE,
    ),
}
