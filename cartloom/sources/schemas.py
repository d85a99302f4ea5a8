"""Schema definitions for all source tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A source table definition: column names and SQL types, key columns and optional columns."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        """The columns that must be present in the source data."""
        return [name for name in self.columns if name not in self.optional]


ORDERS = Table(
    "basket_orders",
    {
        "order_id": "bigint",
        "user_id": "bigint",
        "eval_set": "string",
        "order_number": "int",
        "order_dow": "int",
        "order_hour_of_day": "int",
        "days_since_prior_order": "float",
    },
    key=("order_id",),
    optional=("order_number", "days_since_prior_order"),
)

_LINE_COLUMNS = {
    "order_id": "bigint",
    "product_id": "bigint",
    "add_to_cart_order": "int",
    "reordered": "int",
}
LINE_KEY = ("order_id", "product_id")
PRIOR_LINES = Table(
    "order_products_prior", _LINE_COLUMNS, LINE_KEY, ("add_to_cart_order",)
)
TRAIN_LINES = Table(
    "order_products_train", _LINE_COLUMNS, LINE_KEY, ("add_to_cart_order",)
)

PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "aisle_id": "bigint",
        "department_id": "bigint",
    },
    key=("product_id",),
)
AISLES = Table("aisles", {"aisle_id": "bigint", "aisle": "string"}, key=("aisle_id",))
DEPARTMENTS = Table(
    "departments",
    {"department_id": "bigint", "department": "string"},
    key=("department_id",),
)

LIVE_LINES = Table(
    "live_order_lines",
    {
        "line_id": "bigint",
        "order_id": "bigint",
        "user_id": "bigint",
        "product_id": "bigint",
        "add_to_cart_order": "int",
        "reordered": "int",
        "order_dow": "int",
        "order_hour_of_day": "int",
        "days_since_prior_order": "float",
        "ordered_at": "timestamp_ntz",
    },
    key=("line_id",),
    optional=("add_to_cart_order", "days_since_prior_order"),
)
INVOICE_LINES = Table(
    "invoice_lines",
    {
        "invoice_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "double",
        "revenue": "double",
    },
    optional=("quantity",),
)
SERVED_LISTS = Table(
    "served_lists",
    {"user_id": "bigint", "model": "string", "pos": "int", "product_id": "bigint"},
    key=("user_id", "model", "pos"),
)
ORDER_FILE_LINES = Table(
    "order_file_lines",
    {"file_name": "string", "line_no": "bigint", "line": "string"},
    key=("file_name", "line_no"),
)
MODEL_FILES = Table(
    "model_files",
    {
        "path": "string",
        "deployment": "string",
        "artifact": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
    key=("path",),
)
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>"}, key=("vec_id",)
)

HISTORY_TABLES = (ORDERS, PRIOR_LINES, PRODUCTS, AISLES, DEPARTMENTS)
DELIVERED_TABLES = (*HISTORY_TABLES, TRAIN_LINES)

# eval_set values for the order history and the holdout set (each user's last order).
HISTORY = "prior"
HELD_OUT = "train"
LINES_OF_SPLIT = {HISTORY: PRIOR_LINES, HELD_OUT: TRAIN_LINES}
