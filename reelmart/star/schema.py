"""Schemas, primary keys and foreign keys for the eleven warehouse tables."""

from typing import NamedTuple

from reelmart.functions.measures import MONEY
from reelmart.storage.tables import Table

KEY = "bigint"
INT = "int"
TEXT = "string"
DATE = "date"

NOT_RETURNED_KEY = -1
NOT_RETURNED_NAME = "Not Yet Returned"
ACTIVE, INACTIVE = "Active", "Inactive"

ADDRESS_COLUMNS = dict.fromkeys(
    ["address", "address2", "district", "city", "country", "postal_code", "phone"], TEXT
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": INT,
        "full_date": DATE,
        "day_of_week": INT,
        "day_name": TEXT,
        "day_of_month": INT,
        "month_number": INT,
        "month_name": TEXT,
        "quarter": INT,
        "year": INT,
        "is_weekend": INT,
    },
    "Calendar days keyed as yyyyMMdd, plus the member -1 for a return that has not happened.",
)
DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": KEY,
        "customer_id": KEY,
        "full_name": TEXT,
        "email": TEXT,
        "active_status": TEXT,
        **ADDRESS_COLUMNS,
        "customer_since": DATE,
    },
    "Customer accounts with their current address. Changes overwrite, and no history is kept.",
)
DIM_FILM = Table(
    "dim_film",
    {
        "film_key": KEY,
        "film_id": KEY,
        "title": TEXT,
        "description": TEXT,
        "release_year": INT,
        "language": TEXT,
        "original_language": TEXT,
        "rental_rate": MONEY,
        "rental_duration_days": INT,
        "length_minutes": INT,
        "replacement_cost": MONEY,
        "rating": TEXT,
        "special_features": TEXT,
    },
    "Films with their spoken and original language, prices and days allowed.",
)
DIM_CATEGORY = Table(
    "dim_category",
    {"category_key": KEY, "category_id": KEY, "category_name": TEXT},
    "The categories that films are filed under.",
)
DIM_ACTOR = Table(
    "dim_actor",
    {"actor_key": KEY, "actor_id": KEY, "full_name": TEXT},
    "The actors cast in films.",
)
BRIDGE_FILM_CATEGORY = Table(
    "bridge_film_category",
    {"film_key": KEY, "category_key": KEY},
    "Which film is filed under which category. A rental counts in full for each.",
)
BRIDGE_FILM_ACTOR = Table(
    "bridge_film_actor",
    {"film_key": KEY, "actor_key": KEY},
    "Which actor plays in which film. A rental counts in full for each.",
)
DIM_STORE = Table(
    "dim_store",
    {"store_key": KEY, "store_id": KEY, "manager_full_name": TEXT, **ADDRESS_COLUMNS},
    "Stores with their manager and address.",
)
DIM_STAFF = Table(
    "dim_staff",
    {
        "staff_key": KEY,
        "staff_id": KEY,
        "full_name": TEXT,
        "email": TEXT,
        "active_status": TEXT,
        "store_id": KEY,
    },
    "Employees with the source id of their home store.",
)
FACT_RENTAL = Table(
    "fact_rental",
    {
        "rental_id": KEY,
        "date_key_rental": INT,
        "date_key_return": INT,
        "customer_key": KEY,
        "film_key": KEY,
        "store_key": KEY,
        "staff_key": KEY,
        "actual_duration_days": INT,
        "expected_duration_days": INT,
        "days_overdue": INT,
        "is_late_return": INT,
        "is_returned": INT,
        "rental_count": INT,
    },
    "One row per loan of a copy, with the days it was kept and whether it came back late.",
    ranged_by="rental_id",
    defaults={"rental_count": 1},
)
FACT_PAYMENT = Table(
    "fact_payment",
    {
        "payment_id": KEY,
        "date_key": INT,
        "customer_key": KEY,
        "staff_key": KEY,
        "store_key": KEY,
        "film_key": KEY,
        "rental_id": KEY,
        "payment_amount": MONEY,
        "payment_count": INT,
    },
    "One row per charge, fee or refund.",
    dated_by="date_key",
    defaults={"payment_count": 1},
)

# In load order: each table comes after the tables it references.
TABLES = {
    table.name: table
    for table in (
        DIM_DATE,
        DIM_CUSTOMER,
        DIM_FILM,
        DIM_CATEGORY,
        DIM_ACTOR,
        BRIDGE_FILM_CATEGORY,
        BRIDGE_FILM_ACTOR,
        DIM_STORE,
        DIM_STAFF,
        FACT_RENTAL,
        FACT_PAYMENT,
    )
}
DIMENSIONS = tuple(name for name in TABLES if name.startswith("dim_"))
BRIDGES = tuple(name for name in TABLES if name.startswith("bridge_"))
FACTS = tuple(name for name in TABLES if name.startswith("fact_"))

# Dimensions used for surrogate key lookups when loading facts. Date keys are computed instead.
FACT_DIMENSIONS = ("dim_customer", "dim_film", "dim_store", "dim_staff")


class ForeignKey(NamedTuple):
    """A foreign key from a table column to its parent dimension."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("bridge_film_category", "film_key", "dim_film"),
    ForeignKey("bridge_film_category", "category_key", "dim_category"),
    ForeignKey("bridge_film_actor", "film_key", "dim_film"),
    ForeignKey("bridge_film_actor", "actor_key", "dim_actor"),
    ForeignKey("fact_rental", "date_key_rental", "dim_date"),
    ForeignKey("fact_rental", "date_key_return", "dim_date"),
    ForeignKey("fact_rental", "customer_key", "dim_customer"),
    ForeignKey("fact_rental", "film_key", "dim_film"),
    ForeignKey("fact_rental", "store_key", "dim_store"),
    ForeignKey("fact_rental", "staff_key", "dim_staff"),
    ForeignKey("fact_payment", "date_key", "dim_date"),
    ForeignKey("fact_payment", "customer_key", "dim_customer"),
    ForeignKey("fact_payment", "staff_key", "dim_staff"),
    ForeignKey("fact_payment", "store_key", "dim_store"),
)


def subject(name: str) -> str:
    """Return a table's entity name, which is also its source table name, e.g. ``film`` for ``dim_film``."""
    return name.partition("_")[2]


def surrogate_key(dimension: str) -> str:
    """Return the name of the dimension's surrogate key column."""
    return f"{subject(dimension)}_key"


def natural_id(dimension: str) -> str:
    """Return the name of the dimension's natural key column, which holds the source database ID."""
    return f"{subject(dimension)}_id"


def primary_key(name: str) -> list[str]:
    """Return the primary key columns of a warehouse table."""
    columns = list(TABLES[name].columns)
    return columns if name in BRIDGES else columns[:1]
