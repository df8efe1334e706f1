"""Keys of the star schema, as built-in column expressions (no Python in the hot path)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staging columns that identify a store and a supplier, in key order.
STORE_ATTRIBUTES = (
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
)
SUPPLIER_ATTRIBUTES = (
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)


def date_key(d: Column | str) -> Column:
    """Calendar key year*10000 + month*100 + day as int; NULL for a NULL date."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_of_key(k: Column | str) -> Column:
    k = F.col(k) if isinstance(k, str) else k
    return F.floor(k / 10000).cast("int")


def month_of_key(k: Column | str) -> Column:
    k = F.col(k) if isinstance(k, str) else k
    return F.pmod(F.floor(k / 100), F.lit(100)).cast("int")


def tuple_key(columns: Sequence[str | Column]) -> Column:
    """Signed 64-bit key of an ordered attribute tuple that tells NULL positions apart.

    xxhash64 skips NULL inputs, so ('a', NULL, 'b') and ('a', 'b', NULL) would share a key.
    Hashing one is-NULL flag per attribute after the values makes the key depend on where
    the NULLs stand. Equal tuples always get equal keys; the key is never NULL.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def null_blind_key(columns: Sequence[str | Column]) -> Column:
    """The legacy surrogate key: xxhash64 (seed 42) over the non-NULL values in order.

    NULL positions are ignored, so tuples differing only in where a NULL stands collide.
    Kept to reproduce and audit marts built with it.
    """
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in columns])


def store_key(null_safe: bool = True) -> Column:
    return tuple_key(STORE_ATTRIBUTES) if null_safe else null_blind_key(STORE_ATTRIBUTES)


def supplier_key(null_safe: bool = True) -> Column:
    return tuple_key(SUPPLIER_ATTRIBUTES) if null_safe else null_blind_key(SUPPLIER_ATTRIBUTES)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space, a NULL part left out; '' when both are NULL."""
    return F.concat_ws(" ", first, last)
