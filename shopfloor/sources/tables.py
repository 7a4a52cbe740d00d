"""Declared schemas of the retail and time-clock tables, and their readers.

Every reader takes the folder that holds the tables as an argument and reads
``<folder>/<table>.parquet`` with the declared schema, so a file whose columns
drift fails loudly instead of being silently re-typed.  Only the columns a job
selects are read: parquet column pruning and filter pushdown do the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "brands": "brand_id bigint, brand_name string",
    "stores": (
        "store_id bigint, store_name string, phone string, email string, street string, "
        "city string, state string, zip_code string"
    ),
    "staffs": (
        "staff_id bigint, first_name string, last_name string, email string, phone string, "
        "active boolean, store_id bigint, manager_id bigint"
    ),
    "products": (
        "product_id bigint, product_name string, brand_id bigint, category_id int, "
        "model_year int, list_price decimal(10,2)"
    ),
    "holidays": "holiday_date date, holiday_name string",
    "customers": (
        "customer_id bigint, first_name string, last_name string, phone string, email string, "
        "street string, city string, state string, zip_code string"
    ),
    "store_orders": (
        "order_id bigint, customer_id bigint, order_status int, order_date date, "
        "required_date date, shipped_date date, store_id bigint, staff_id bigint, "
        "ingested_at timestamp"
    ),
    "order_lines": (
        "order_id bigint, item_id int, product_id bigint, quantity int, "
        "list_price decimal(10,2), discount decimal(4,2)"
    ),
    "clock_entries": "entry_date date, entry_time string, person_id string",
}

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_date", "required_date",
    "shipped_date", "store_id", "staff_id",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).store_orders``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
