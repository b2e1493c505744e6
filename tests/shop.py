"""Test extracts small enough to verify by hand. All names, emails and addresses are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmart.sources.corrections import CORRECTIONS
from reelmart.sources.extracts import EXTRACTS

ARROW_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "decimal(12,2)": (pa.decimal128(12, 2), Decimal),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
}
MISSING_ID = 999
LARGE_ID = 2**62


def make_rental(
    rental_id,
    out="2024-05-24 10:00",
    back="2024-05-27 10:00",
    copy=1,
    customer=1,
    staff=1,
    seen="2024-05-30",
):
    return (rental_id, out, copy, customer, back, staff, seen)


def make_payment(
    payment_id,
    amount="2.00",
    rental=1,
    customer=1,
    staff=1,
    paid="2024-05-24 10:00",
    seen="2024-05-30",
):
    return (payment_id, customer, staff, rental, amount, paid, seen)


def customer(
    customer_id,
    first="ana",
    last="lee",
    email=None,
    address=1,
    active=1,
    seen="2024-01-01",
):
    return (customer_id, first, last, email, address, active, "2023-12-31 23:30", seen)


def make_film(
    film_id,
    title="harbour lights",
    language=30,
    original=None,
    days=3,
    rate="2.00",
    cost="20.00",
    rating="PG",
):
    return (
        film_id,
        title,
        None,
        2001,
        language,
        original,
        days,
        rate,
        90,
        cost,
        rating,
        None,
    )


def make_member_change(change_id, kind, **values):
    return tuple(
        map(
            {"change_id": change_id, "kind": kind, **values}.get,
            CORRECTIONS["member_changes"].columns,
        )
    )


# One customer has three rentals and two payments at store 1, enough to expose join fan-out between the fact tables.
CLEAN_DATASET = {
    "rentals": [
        make_rental(1),
        make_rental(2, back="2024-05-30 11:00"),
        make_rental(3, back=None),
    ],
    "payments": [make_payment(1), make_payment(2, "4.00", rental=2)],
    "rental_customers": [customer(1, email="ana@example.org")],
    "addresses": [(1, " 1 Quay St ", None, "Docks", "1000", "555-0100", 20)],
    "films": [make_film(1), make_film(2, "never rented")],
    "inventory": [(1, 1, 1), (2, 2, 2)],
    "actors": [(5, "MARY-ANN", "O'BRIEN")],
    "film_actors": [(1, 5), (2, 5)],
    "film_categories": [(1, 40), (1, 41)],
    "stores": [(1, 1, 1), (2, 2, 1)],
    "staff": [
        (1, "sam", "ito", None, 1, 1),
        (2, "kim", "roy", "kim@example.org", 2, 0),
    ],
    "lookups": [
        (10, "country", "Freedonia", None),
        (20, "city", " Port Ash", 10),
        (30, "language", "Esperanto ", None),
        (40, "category", "Drama", None),
        (41, "category", " Noir", None),
    ],
}

# Deliberately dirty rows appended to the clean dataset, one for each type of data quality issue.
_DIRTY_ROWS = {
    "rentals": [
        make_rental(1),
        make_rental(1, back=None, seen="2024-05-24"),
        make_rental(4, "2024-05-24 23:00", "2024-05-28 01:00"),
        make_rental(5, back="2024-05-24 09:00"),
        make_rental(6, back="2024-05-22 10:00"),
        make_rental(7, out=None),
        make_rental(8, out=None, back=None),
        make_rental(9),
        make_rental(9, copy=MISSING_ID, seen="2024-08-01"),
        make_rental(10, customer=MISSING_ID),
        make_rental(10, customer=2, seen="2024-08-01"),
        make_rental(11),
        make_rental(11, back=None, copy=2, seen="2024-08-02"),
        make_rental(12, copy=None, customer=None, staff=None),
        make_rental(13, copy=3),
        make_rental(14, copy=4),
        make_rental(15, copy=5, customer=3, staff=3),
        make_rental(16, copy=6),
        make_rental(
            LARGE_ID,
            "2024-11-02 12:00",
            "2024-11-06 11:30",
            customer=-4,
            seen="2024-11-07",
        ),
    ],
    "payments": [
        make_payment(1),
        make_payment(3, "0.00", staff=2),
        make_payment(4, "-1.50", customer=MISSING_ID, staff=None),
        make_payment(4, "-1.50", customer=MISSING_ID, staff=None),
        make_payment(5, rental=None, staff=2, seen="2024-06-15"),
        make_payment(6, "1000.00", paid=None, seen="2024-07-01"),
        make_payment(7, rental=13, seen="2024-08-01"),
        make_payment(8, rental=14, staff=2),
        make_payment(9, rental=MISSING_ID, staff=MISSING_ID),
        make_payment(10, rental=15, customer=3, staff=3),
        make_payment(
            LARGE_ID,
            rental=LARGE_ID,
            customer=-4,
            paid="2024-03-10 02:30",
            seen="2024-11-07",
        ),
    ],
    "rental_customers": [
        customer(1, email="ana@example.org"),
        customer(2, "\xa0jean-LUC\t", "McDONALD 3rd", "old@example.org", address=2),
        customer(
            2,
            "\xa0jean-LUC\t",
            "McDONALD 3rd",
            "ÁNA@example.org",
            address=2,
            seen="2024-09-01",
        ),
        customer(3, None, "", "ana@example.org ", address=None, active=2),
        customer(-4, "жанна", "x" * 120, "", seen="2024-10-01"),
    ],
    "addresses": [
        (2, None, 'Flat "B"\nrear', None, None, None, 21),
        (3, "", None, "", None, "", 30),
    ],
    "films": [
        make_film(
            3,
            " ada's 2ND act\t",
            language=20,
            original=30,
            days=0,
            rate="0.00",
            rating=None,
        ),
        make_film(4, rate="-1.00", cost="1000.00", rating="pg"),
        make_film(5, rating="PG "),
    ],
    "inventory": [(3, 1, MISSING_ID), (4, MISSING_ID, None), (5, 3, 3), (6, 4, 1)],
    "actors": [(2, "\tana maria", None), (9, "\tana maria", "ÉLAN")],
    "film_actors": [(1, 5), (1, 2), (1, MISSING_ID), (MISSING_ID, 5), (3, 9)],
    "film_categories": [(1, 40), (1, 42), (3, 41), (1, 30)],
    "stores": [(3, MISSING_ID, 3), (4, 1, MISSING_ID)],
    "staff": [
        (3, None, "nobody", " pad@example.org ", MISSING_ID, None),
        (4, "idle", "hands", "", None, 1),
    ],
    "lookups": [
        (21, "city", "Nowhere", MISSING_ID),
        (42, "category", "Drama", 10),
        (50, "genre", "Other", None),
    ],
}
DIRTY_DATASET = {name: rows + _DIRTY_ROWS[name] for name, rows in CLEAN_DATASET.items()}
EMPTY_DATASET = dict.fromkeys(CLEAN_DATASET, ())


def write_extract(path: Path, extract_name: str, rows) -> None:
    """Write rows to a single Parquet file using the named extract's schema."""
    arrays = {}
    for position, (column, data_type) in enumerate(
        (EXTRACTS | CORRECTIONS)[extract_name].columns.items()
    ):
        arrow_type, convert = ARROW_TYPES[data_type]
        values = (row[position] for row in rows)
        arrays[column] = pa.array(
            [None if value is None else convert(value) for value in values], arrow_type
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write(output_dir: Path, **overrides) -> str:
    """Write the clean dataset and empty correction tables, applying per-table overrides, and return the directory."""
    for name, rows in (
        CLEAN_DATASET | dict.fromkeys(CORRECTIONS, ()) | overrides
    ).items():
        write_extract(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
