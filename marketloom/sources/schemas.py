"""Schemas of the marketplace's raw datasets and the warehouse tables derived from them.

The source enforces no constraints: any column may be null, any key may be duplicated and any
foreign key may be orphaned. Schemas are open, so columns that are not listed here pass through.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Dataset:
    """A raw dataset: its name, its declared columns and its unenforced primary key."""

    name: str
    key: tuple[str, ...]
    types: Mapping[str, str] = field(compare=False)

    @property
    def ddl(self) -> str:
        """The declared columns as a DDL schema string."""
        return _to_ddl(self.types)


@dataclass(frozen=True)
class Table:
    """A warehouse table: its source dataset, its CSV export name and its derived columns."""

    name: str
    dataset: Dataset
    csv_name: str
    derived: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def types(self) -> dict[str, str]:
        """The data type of each declared column, raw or derived."""
        return {**self.dataset.types, **self.derived}

    @property
    def ddl(self) -> str:
        """The declared columns as a DDL schema string."""
        return _to_ddl(self.types)


def _to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in types.items())


STRING = "string"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(18,2)"

ORDERS = Dataset(
    "shop_orders",
    ("order_id",),
    {
        "order_id": STRING,
        "customer_id": STRING,
        "order_status": STRING,
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
)
ORDER_ITEMS = Dataset(
    "shop_order_items",
    ("order_id", "order_item_id"),
    {
        "order_id": STRING,
        "order_item_id": "bigint",
        "product_id": STRING,
        "seller_id": STRING,
        "shipping_limit_date": TIMESTAMP,
        "price": MONEY,
        "freight_value": MONEY,
    },
)
PAYMENTS = Dataset(
    "shop_payments",
    ("order_id", "payment_sequential"),
    {
        "order_id": STRING,
        "payment_sequential": "int",
        "payment_type": STRING,
        "payment_installments": "int",
        "payment_value": MONEY,
    },
)
REVIEWS = Dataset(
    "shop_reviews",
    ("review_id",),
    {
        "review_id": STRING,
        "order_id": STRING,
        "review_score": "int",
        "review_comment_title": STRING,
        "review_comment_message": STRING,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
)
CUSTOMERS = Dataset(
    "shop_customers",
    ("customer_id",),
    {
        "customer_id": STRING,
        "customer_unique_id": STRING,
        "customer_zip_code_prefix": STRING,
        "customer_city": STRING,
        "customer_state": STRING,
    },
)
SELLERS = Dataset(
    "shop_sellers",
    ("seller_id",),
    {
        "seller_id": STRING,
        "seller_zip_code_prefix": STRING,
        "seller_city": STRING,
        "seller_state": STRING,
    },
)
PRODUCTS = Dataset(
    "shop_products",
    ("product_id",),
    {
        "product_id": STRING,
        "product_category_name": STRING,
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
)
CATEGORIES = Dataset(
    "shop_categories",
    ("product_category_name",),
    {"product_category_name": STRING, "product_category_name_english": STRING},
)
GEOLOCATION = Dataset(
    "shop_geolocation",
    ("geolocation_zip_code_prefix",),
    {
        "geolocation_zip_code_prefix": STRING,
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": STRING,
        "geolocation_state": STRING,
    },
)
ORDER_UPDATES = Dataset(
    "shop_order_updates",
    ("update_id",),
    {
        "update_id": "bigint",
        "received_at": TIMESTAMP,
        "changed_at": TIMESTAMP,
        "action": STRING,
        **ORDERS.types,
    },
)
ORDER_FILES = Dataset(
    "shop_order_files",
    ("file_name", "line_no"),
    {"file_name": STRING, "line_no": "bigint", "line_text": STRING},
)

# The nine datasets that make up one extract.
EXTRACT_DATASETS = (
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    CATEGORIES,
    GEOLOCATION,
)

CUSTOMERS_DIM = Table("customers_dim", CUSTOMERS, "customers_clean")
SELLERS_DIM = Table("sellers_dim", SELLERS, "sellers_clean")
PRODUCTS_DIM = Table(
    "products_dim",
    PRODUCTS,
    "products_clean",
    {"product_category_name_english": STRING},
)
GEOLOCATION_DIM = Table("geolocation_dim", GEOLOCATION, "geolocation_clean")
ORDERS_FACT = Table(
    "orders_fact",
    ORDERS,
    "orders_clean",
    {
        "delivery_time_days": "bigint",
        "approved_flag": "int",
        "delivered_flag": "int",
        "late_delivery_flag": "int",
    },
)
ORDER_ITEMS_FACT = Table("order_items_fact", ORDER_ITEMS, "order_items_clean")
PAYMENTS_FACT = Table("payments_fact", PAYMENTS, "payments_clean")
REVIEWS_FACT = Table("reviews_fact", REVIEWS, "reviews_clean")

WAREHOUSE_TABLES = (
    CUSTOMERS_DIM,
    SELLERS_DIM,
    PRODUCTS_DIM,
    GEOLOCATION_DIM,
    ORDERS_FACT,
    ORDER_ITEMS_FACT,
    PAYMENTS_FACT,
    REVIEWS_FACT,
)

# The view of orders_fact with each order's total payment.
ORDERS_VIEW = "orders_transformed"
QUERYABLE_NAMES = (*(table.name for table in WAREHOUSE_TABLES), ORDERS_VIEW)
