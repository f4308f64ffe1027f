"""Schema definitions for the flat sale record, the source feeds, and the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# The 50 string fields of a sale record, in standard CSV header order.
SALE_FIELDS = (
    "id",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
)
CUSTOMER_FIELDS = (
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
)
SELLER_FIELDS = (
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
)
PRODUCT_FIELDS = (
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
)
STORE_FIELDS = (
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
)
SUPPLIER_FIELDS = (
    "supplier_email",
    "supplier_name",
    "supplier_contact",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)
RECORD_FIELDS = (
    SALE_FIELDS
    + CUSTOMER_FIELDS
    + SELLER_FIELDS
    + PRODUCT_FIELDS
    + STORE_FIELDS
    + SUPPLIER_FIELDS
)

# Numeric metadata fields that the publisher adds to every message.
PUBLISHER_FIELDS = ("stream_file_index", "stream_sale_id")
MESSAGE_FIELDS = RECORD_FIELDS + PUBLISHER_FIELDS

# A record's feed position, most significant field first; the highest position is the latest.
# Fields that a feed lacks are null and sort first, so broker messages take precedence over file
# records, which take precedence over rows imported from existing tables. `sequence` is set only when
# a load orders records by something other than arrival time.
ARRIVAL_ORDER = {
    "appended_at": "timestamp_ntz",
    "topic_partition": "int",
    "msg_offset": "bigint",
}
PUBLISH_ORDER = {"file_name": "string", "row_num": "bigint"}
POSITION_COLUMNS = {"sequence": "bigint"} | ARRIVAL_ORDER | PUBLISH_ORDER
POSITION_TYPE = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in POSITION_COLUMNS.items())
    + ">"
)
MESSAGE_KEY = ("topic_partition", "msg_offset")

# Version column used to resolve duplicate keys. It is stored but not exposed to readers.
VERSION = "row_version"

AMOUNT_TYPE = "decimal(14,2)"
REVENUE_TYPE = "decimal(24,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: columns (name to Spark SQL type), primary key, and deduplication policy."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    version_type: str = "bigint"
    first_wins: bool = False

    @property
    def required(self) -> tuple[str, ...]:
        """The non-nullable columns."""
        return self.key + self.not_null

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key columns, in schema order."""
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


@dataclass(frozen=True, eq=False)
class StarTable(Table):
    """A star schema table with a single-column key, versioned by the source record's feed position."""

    version_type: str = POSITION_TYPE
    field_prefix: str = ""

    @property
    def key_column(self) -> str:
        """The primary key column. A dimension's foreign key in `fact_sales` has the same name."""
        return self.key[0]

    def flat_name(self, column: str) -> str:
        """Return the column's name in a denormalized sale record."""
        return column if column in self.key else self.field_prefix + column


def _columns(*names: str, **types: str) -> dict[str, str]:
    """Map column names to types in order, defaulting to string unless overridden in `types`."""
    return {name: types.get(name, "string") for name in names}


DIM_DATE = StarTable(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "year_num": "smallint",
        "month_num": "smallint",
        "day_num": "smallint",
    },
    key=("date_key",),
    not_null=("full_date", "year_num", "month_num", "day_num"),
    first_wins=True,
)
DIM_CUSTOMER = StarTable(
    "dim_customer",
    _columns(
        "customer_id",
        *(field.removeprefix("customer_") for field in CUSTOMER_FIELDS),
        customer_id="bigint",
        age="int",
    ),
    key=("customer_id",),
    field_prefix="customer_",
)
DIM_SELLER = StarTable(
    "dim_seller",
    _columns(
        "seller_id",
        *(field.removeprefix("seller_") for field in SELLER_FIELDS),
        seller_id="bigint",
    ),
    key=("seller_id",),
    field_prefix="seller_",
)
DIM_PRODUCT = StarTable(
    "dim_product",
    _columns(
        "product_id",
        *PRODUCT_FIELDS,
        product_id="bigint",
        product_price="double",
        product_quantity="int",
        product_weight="double",
        product_rating="double",
        product_reviews="bigint",
    ),
    key=("product_id",),
)
DIM_STORE = StarTable(
    "dim_store", _columns("store_key", *STORE_FIELDS), key=("store_key",)
)
DIM_SUPPLIER = StarTable(
    "dim_supplier", _columns(*SUPPLIER_FIELDS), key=("supplier_email",)
)
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER)

_FOREIGN_KEYS = {
    dimension.key_column: dimension.columns[dimension.key_column]
    for dimension in DIMENSIONS
}
FACT_SALES = StarTable(
    "fact_sales",
    {
        "sale_id": "bigint",
        **_FOREIGN_KEYS,
        "sale_quantity": "int",
        "sale_total_price": AMOUNT_TYPE,
    },
    key=("sale_id",),
    not_null=tuple(_FOREIGN_KEYS),
)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)

# Dimensions referenced by numeric ID, mapped to the record field that holds the ID.
MEMBER_ID_FIELDS = {
    DIM_CUSTOMER: "sale_customer_id",
    DIM_SELLER: "sale_seller_id",
    DIM_PRODUCT: "sale_product_id",
}

# Fields parsed as numbers during a load, grouped by type.
NUMERIC_FIELDS = {
    "int": (
        *MEMBER_ID_FIELDS.values(),
        "sale_quantity",
        "customer_age",
        "product_quantity",
    ),
    "bigint": ("product_reviews",),
    "double": ("product_price", "product_weight", "product_rating", "sale_total_price"),
}

# Quarantine table for rejected records, committed together with the star schema tables.
REJECTED_SALES = Table(
    "rejected_sales",
    {"feed_position": POSITION_TYPE, "reason": "string", "payload": "string"},
    key=("feed_position",),
    first_wins=True,
)

CSV_FILES = Table(
    "csv_files",
    {"file_name": "string", "modified_at": "timestamp_ntz", "content": "string"},
    key=("file_name",),
)
SALE_RECORDS = Table(
    "sale_records", PUBLISH_ORDER | _columns(*RECORD_FIELDS), key=tuple(PUBLISH_ORDER)
)
SALE_MESSAGES = Table(
    "sale_messages", ARRIVAL_ORDER | {"payload": "string"}, key=MESSAGE_KEY
)
