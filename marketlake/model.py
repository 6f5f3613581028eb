"""The warehouse model: the nine stored tables, their keys, references and rules.

Raw extracts arrive as one table each.  The orders extract is called
``purchases``; all other extracts share the name of the table they load.
"""

from __future__ import annotations

from dataclasses import dataclass

#: Columns that readers add to raw rows: the position in file order, and values that their type can't hold.
SEQ, UNREADABLE = "_seq", "_unreadable"
PROBLEM_TYPE = "array<struct<column:string,value:string>>"

# Values that mean "missing" in text columns.  A value equal to one of these
# exactly (case-sensitive, untrimmed) is treated as NULL.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Width a postal prefix is padded to with leading zeros.
PREFIX_WIDTH = 5

# Earth radius in kilometres for great-circle distances.
EARTH_RADIUS_KM = 6371.0

PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Load order: every parent before its children.
TABLES = (
    "categories", "sellers", "customers", "geolocation", "products",
    "orders", "order_items", "payments", "reviews",
)

# Name of each table's raw extract.
RAW_NAME = {t: t for t in TABLES} | {"orders": "purchases"}

# Stored column names and Spark SQL types, in stored order.
SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "categories": (
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ),
    "sellers": (
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    "customers": (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    "geolocation": (
        ("geolocation_zip_code_prefix", "string"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ),
    "products": (("product_id", "string"), ("product_category_name", "string"))
    + tuple((m, "int") for m in PRODUCT_MEASURES),
    "orders": (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_approved_at", "timestamp_ntz"),
        ("order_delivered_carrier_date", "timestamp_ntz"),
        ("order_delivered_customer_date", "timestamp_ntz"),
        ("order_estimated_delivery_date", "timestamp_ntz"),
    ),
    "order_items": (
        ("order_id", "string"),
        ("order_item_id", "smallint"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "timestamp_ntz"),
        ("price", "decimal(10,2)"),
        ("freight_value", "decimal(10,2)"),
    ),
    "payments": (
        ("order_id", "string"),
        ("payment_sequential", "smallint"),
        ("payment_type", "string"),
        ("payment_installments", "smallint"),
        ("payment_value", "smallint"),
    ),
    "reviews": (
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "smallint"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "timestamp_ntz"),
        ("review_answer_timestamp", "timestamp_ntz"),
    ),
}

# Column types of the raw extracts as they arrive (before cleaning).
RAW_SCHEMAS: dict[str, str] = {
    "categories": "product_category_name string, product_category_name_english string",
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                 "customer_city string, customer_state string",
    "geolocation": "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
                   "geolocation_city string, geolocation_state string",
    "products": "product_id string, product_category_name string, "
                + ", ".join(f"{m} double" for m in PRODUCT_MEASURES),
    "orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
              "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
              "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    "order_items": "order_id string, order_item_id int, product_id string, seller_id string, "
                   "shipping_limit_date timestamp_ntz, price double, freight_value double",
    "payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, "
                "payment_value double",
    "reviews": "review_id string, order_id string, review_score int, review_comment_title string, "
               "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz",
}

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("product_category_name",),
    "sellers": ("seller_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id",),
}

# Maximum text length in characters per column.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "categories": {"product_category_name": 64, "product_category_name_english": 64},
    "sellers": {"seller_city": 64, "seller_state": 2},
    "customers": {"customer_city": 64, "customer_state": 2},
    "geolocation": {"geolocation_city": 64, "geolocation_state": 2},
    "orders": {"order_status": 16},
    "payments": {"payment_type": 16},
    "reviews": {"review_comment_title": 256},
}

PREFIX_COLUMN = {
    "sellers": "seller_zip_code_prefix",
    "customers": "customer_zip_code_prefix",
    "geolocation": "geolocation_zip_code_prefix",
}


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: child.column refers to parent's primary key."""

    child: str
    column: str
    parent: str
    on_delete: str  # "cascade" or "restrict"

    @property
    def parent_column(self) -> str:
        return PRIMARY_KEYS[self.parent][0]


REFERENCES = (
    Reference("orders", "customer_id", "customers", "restrict"),
    Reference("order_items", "order_id", "orders", "cascade"),
    Reference("order_items", "product_id", "products", "restrict"),
    Reference("order_items", "seller_id", "sellers", "restrict"),
    Reference("payments", "order_id", "orders", "cascade"),
    Reference("reviews", "order_id", "orders", "cascade"),
    Reference("products", "product_category_name", "categories", "restrict"),
)


@dataclass(frozen=True)
class ValueRule:
    """A row-level check; ``low``/``high`` bound the value inclusively, NULL passes."""

    table: str
    column: str
    kind: str
    low: float | None = None
    high: float | None = None


NON_NEGATIVE_RULES = tuple(ValueRule("products", m, "non_negative", 0) for m in PRODUCT_MEASURES) + (
    ValueRule("order_items", "price", "non_negative", 0),
    ValueRule("order_items", "freight_value", "non_negative", 0),
    ValueRule("payments", "payment_installments", "non_negative", 0),
    ValueRule("payments", "payment_value", "non_negative", 0),
)

RANGE_RULES = (ValueRule("reviews", "review_score", "range", 1, 5),)

# Tables published to BI readers; reviews and categories stay private.
BI_TABLES = ("customers", "sellers", "geolocation", "products", "orders", "order_items", "payments")


def column_names(table: str) -> list[str]:
    return [c for c, _ in SCHEMAS[table]]


def ddl(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[table])
