"""Column layouts, headers and fixed vocabularies shared by all jobs."""

from __future__ import annotations

# Whole-field values that a till export uses for "no value" (case-sensitive,
# untrimmed). An empty or null field is missing as well.
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
]

# The seven positional fields of a raw sales line, in file order.
RAW_FIELDS = [
    "order_time", "branch_name", "customer_name", "order_products",
    "total_price", "payment_method", "card_number",
]
PERSONAL_FIELDS = ["customer_name", "card_number"]
BUSINESS_FIELDS = [f for f in RAW_FIELDS if f not in PERSONAL_FIELDS]

RAW_SALES_DDL = ", ".join(f"{f} string" for f in RAW_FIELDS)

# Staged dataset names (file tags) and the warehouse table each one feeds.
DATA_TYPES = ["products", "baskets", "transactions"]
TARGET_OF = {"products": "products", "baskets": "basket", "transactions": "transactions"}

# Column order of each staged CSV file and warehouse table.
STAGED_COLUMNS = {
    "products": ["product_id", "product_name", "product_price"],
    "baskets": ["order_id", "product_id", "quantity"],
    "transactions": ["branch_name", "order_id", "order_time", "total_price", "payment_method"],
}
STAGED_HEADER = {k: ",".join(v) for k, v in STAGED_COLUMNS.items()}

# Key columns a warehouse load matches on: a staged row is appended only if
# no held row has the same values in these columns.
MATCH_KEY = {
    "products": ["product_id"],
    "baskets": ["order_id", "product_id", "quantity"],
    "transactions": ["order_id"],
}

# Warehouse text columns are VARCHAR(50): at most 50 UTF-8 bytes.
MAX_TEXT_BYTES = 50

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(18,2)"

# Default bucket that staged datasets are written to.
STAGED_BUCKET = "tilldrop-staged-eu"
