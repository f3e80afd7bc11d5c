"""Declared schema of the shop's tables.

Everything the engine knows about the tables lives here once: column types, required
columns, defaults, allowed values, unique keys, foreign keys and delete rules.  Readers,
integrity checks, cascades and the product merge are all driven from this metadata, so a
new column or rule is added in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column lists in DDL form, in the order the tables are stored.
_DDL = {
    "products": (
        "id string, type string, name string, qr string, price_sell double, price_buy double, "
        "stock_qty double, min_qty double, main_image_url string, description string, "
        "usage_for string, recipe_text string, created_at timestamp, updated_at timestamp, "
        "deleted boolean, deleted_at timestamp"
    ),
    "product_variants": (
        "id string, product_id string, size string, price_sell double, price_buy double, "
        "stock_qty double"
    ),
    "product_images": (
        "id string, product_id string, url string, storage_path string, is_main boolean"
    ),
    "product_mix_links": (
        "id string, mix_product_id string, linked_product_id string, created_at timestamp"
    ),
    "purchases": (
        "id string, invoice_ref string, invoice_image_url string, edited boolean, "
        "updated_at timestamp, created_at timestamp"
    ),
    "purchase_items": (
        "id string, purchase_id string, product_id string, variant_id string, qty double, "
        "unit_price_buy double, remaining_qty double, created_at timestamp"
    ),
    "customers": (
        "id string, name string, phone string, address string, building_code string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "cash_ledger": (
        "id string, type string, amount double, note string, source_type string, "
        "source_id string, state int, customer_id string, created_at timestamp, "
        "updated_at timestamp, edited boolean, deleted boolean, prev_amount double, "
        "prev_note string, deleted_at timestamp, currency_code string, rate_to_usd double, "
        "amount_currency double, usd_amount double"
    ),
    "invoices": (
        "id string, created_at timestamp, updated_at timestamp, total_amount double, "
        "note string, title string, is_archived boolean, edited boolean, prev_snapshot string, "
        "deleted boolean, deleted_at timestamp, customer_id string, currency_code string, "
        "rate_to_usd double, client_key string, server_updated_at timestamp"
    ),
    "invoice_items": (
        "id string, invoice_id string, product_id string, variant_id string, qty double, "
        "unit_price double, subtotal double, created_at timestamp, product_name string"
    ),
    "stock_movements": (
        "id string, created_at timestamp, product_id string, qty double, type string, "
        "note string, invoice_id string, purchase_id string"
    ),
    "offers": (
        "id string, product_id string, variant_id string, qty double, discount_type string, "
        "discount_value double, start_at timestamp, end_at timestamp, active boolean, "
        "deleted boolean, created_at timestamp, updated_at timestamp"
    ),
    "debts": (
        "id string, title string, description string, total_amount double, "
        "paid_amount double, currency string, billing_period_start timestamp, "
        "billing_period_end timestamp, due_date timestamp, is_recurring boolean, "
        "document_image_url string, recurrence_frequency string, created_at timestamp, "
        "updated_at timestamp"
    ),
    "debt_payments": (
        "id string, debt_id string, amount double, payment_date timestamp, notes string, "
        "created_at timestamp, updated_at timestamp, currency_code string, "
        "rate_to_usd double, usd_amount double, amount_in_debt double, document_url string, "
        "document_storage_path string"
    ),
    "debt_documents": "debt_id string, url string, created_at timestamp",
    "notifications": (
        "id string, product_id string, type string, message string, created_at timestamp, "
        "read boolean"
    ),
    "currency_rates": "code string, rate double, updated_at timestamp",
    "store_info": (
        "id string, name string, phone string, address string, logo_url string, "
        "currency_rates string, backup_path string, created_at timestamp"
    ),
}

# Columns declared NOT NULL, per table.
REQUIRED = {
    "products": ["id", "type", "name", "created_at", "updated_at", "deleted"],
    "product_variants": ["id", "product_id", "size"],
    "product_images": ["id", "product_id", "is_main"],
    "product_mix_links": ["id", "mix_product_id", "linked_product_id", "created_at"],
    "purchases": ["id", "edited", "created_at"],
    "purchase_items": ["id", "purchase_id", "product_id", "qty", "unit_price_buy", "created_at"],
    "customers": ["id", "name", "created_at", "updated_at"],
    "cash_ledger": ["id", "type", "amount", "created_at"],
    "invoices": [
        "id", "created_at", "total_amount", "is_archived", "edited", "deleted",
        "server_updated_at",
    ],
    "invoice_items": ["id", "invoice_id", "product_id", "qty", "unit_price", "created_at"],
    "stock_movements": ["id", "created_at", "product_id", "qty", "type"],
    "offers": [
        "id", "product_id", "qty", "discount_type", "discount_value", "start_at", "end_at",
        "active", "deleted", "created_at",
    ],
    "debts": [
        "id", "title", "total_amount", "paid_amount", "currency", "is_recurring", "created_at",
    ],
    "debt_payments": ["id", "debt_id", "amount", "payment_date", "created_at"],
    "notifications": ["id", "type", "message", "created_at", "read"],
    "currency_rates": ["code", "rate", "updated_at"],
    "store_info": ["id", "created_at"],
    "debt_documents": [],
}

# Column defaults.  "now" is the single run time of a write, "uuid" a new key; anything
# else is a literal.
DEFAULTS = {
    "products": {"id": "uuid", "created_at": "now", "updated_at": "now", "deleted": False},
    "product_variants": {"id": "uuid"},
    "product_images": {"id": "uuid", "is_main": False},
    "product_mix_links": {"id": "uuid", "created_at": "now"},
    "purchases": {"id": "uuid", "edited": False, "created_at": "now"},
    "purchase_items": {"id": "uuid", "created_at": "now"},
    "customers": {"id": "uuid", "created_at": "now", "updated_at": "now"},
    "cash_ledger": {"id": "uuid", "created_at": "now", "edited": False, "deleted": False},
    "invoices": {
        "id": "uuid", "created_at": "now", "is_archived": False, "edited": False,
        "deleted": False, "server_updated_at": "now",
    },
    "invoice_items": {"id": "uuid", "created_at": "now"},
    "stock_movements": {"id": "uuid", "created_at": "now"},
    "offers": {"id": "uuid", "active": True, "deleted": False, "created_at": "now"},
    "debts": {
        "id": "uuid", "paid_amount": 0.0, "currency": "USD", "is_recurring": False,
        "created_at": "now",
    },
    "debt_payments": {"id": "uuid", "payment_date": "now", "created_at": "now"},
    "notifications": {"id": "uuid", "created_at": "now", "read": False},
    "currency_rates": {"updated_at": "now"},
    "store_info": {"id": "uuid", "created_at": "now"},
    "debt_documents": {},
}

# Allowed values of the four checked text columns: (table, column) -> values.
DOMAINS = {
    ("products", "type"): ("sizes", "weight", "piece", "mix"),
    ("cash_ledger", "type"): ("income", "withdrawal", "purchase", "sale"),
    ("stock_movements", "type"): ("sale", "return"),
    ("offers", "discount_type"): ("percent", "fixed"),
}

# Unique columns besides each table's key column.
EXTRA_UNIQUE = {"products": ["qr"], "invoices": ["client_key"]}

# Foreign keys checked by the integrity report: (child, column, parent).
FOREIGN_KEYS = [
    ("product_variants", "product_id", "products"),
    ("offers", "product_id", "products"),
    ("purchase_items", "product_id", "products"),
    ("invoice_items", "product_id", "products"),
    ("stock_movements", "product_id", "products"),
    ("offers", "variant_id", "product_variants"),
    ("purchase_items", "variant_id", "product_variants"),
    ("invoice_items", "variant_id", "product_variants"),
    ("invoice_items", "invoice_id", "invoices"),
    ("stock_movements", "invoice_id", "invoices"),
    ("invoices", "customer_id", "customers"),
    ("cash_ledger", "customer_id", "customers"),
    ("debt_payments", "debt_id", "debts"),
]

# What deleting a parent does to each referencing column: (child, column, parent, action).
DELETE_RULES = [
    ("product_variants", "product_id", "products", "cascade"),
    ("product_images", "product_id", "products", "cascade"),
    ("product_mix_links", "mix_product_id", "products", "cascade"),
    ("product_mix_links", "linked_product_id", "products", "cascade"),
    ("purchase_items", "purchase_id", "purchases", "cascade"),
    ("purchase_items", "product_id", "products", "cascade"),
    ("purchase_items", "variant_id", "product_variants", "set_null"),
    ("cash_ledger", "customer_id", "customers", "set_null"),
    ("invoices", "customer_id", "customers", "set_null"),
    ("invoice_items", "invoice_id", "invoices", "cascade"),
    ("invoice_items", "product_id", "products", "cascade"),
    ("invoice_items", "variant_id", "product_variants", "set_null"),
    ("stock_movements", "product_id", "products", "cascade"),
    ("stock_movements", "invoice_id", "invoices", "set_null"),
    ("stock_movements", "purchase_id", "purchases", "set_null"),
    ("offers", "product_id", "products", "cascade"),
    ("offers", "variant_id", "product_variants", "set_null"),
    ("debt_payments", "debt_id", "debts", "cascade"),
    ("notifications", "product_id", "products", "cascade"),
]

# Columns that hold a product id, repointed when duplicate products merge.
PRODUCT_REFERENCES = [
    ("product_variants", "product_id"),
    ("product_images", "product_id"),
    ("product_mix_links", "mix_product_id"),
    ("product_mix_links", "linked_product_id"),
    ("purchase_items", "product_id"),
    ("invoice_items", "product_id"),
    ("stock_movements", "product_id"),
    ("offers", "product_id"),
    ("notifications", "product_id"),
]

# The columns whose exact repeat marks a duplicate product.
PRODUCT_DEDUP_KEY = ["name", "stock_qty", "price_sell", "price_buy"]

# The shop's main tables, as exported and backed up.
STORE_TABLES = [
    "products", "product_variants", "customers", "offers", "purchase_items", "invoices",
    "invoice_items", "stock_movements", "cash_ledger", "debts", "debt_payments",
    "currency_rates",
]


_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "timestamp": T.TimestampType(),
          "boolean": T.BooleanType(), "int": T.IntegerType()}


def columns(name: str) -> list[tuple[str, str]]:
    """``(column, type name)`` pairs of a table, in stored order."""
    return [tuple(part.split()) for part in _DDL[name].split(",")]


def table_schema(name: str) -> T.StructType:
    """The declared Spark schema of a table."""
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in columns(name)])


def key_column(name: str) -> str:
    """The table's first column, its primary key."""
    return columns(name)[0][0]
