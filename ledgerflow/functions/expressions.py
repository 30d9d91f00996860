"""Column expressions shared by the banking jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import MONEY, VOLUME

MICROS_PER_DAY = 86_400_000_000

# Exactly twelve ASCII digits: the valid form of a citizen ID.
ID_NUMBER_PATTERN = r"\A[0-9]{12}\z"

# Dotted IPv4 address: four decimal parts 0 to 255.
IPV4_PATTERN = r"\A((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\z"

# IPv6 address in its full or compressed forms, optionally ending in a dotted IPv4 part.
IPV6_PATTERN = (
    r"\A("
    r"([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|([0-9A-Fa-f]{1,4}:){1,7}:"
    r"|([0-9A-Fa-f]{1,4}:){1,6}:[0-9A-Fa-f]{1,4}"
    r"|([0-9A-Fa-f]{1,4}:){1,5}(:[0-9A-Fa-f]{1,4}){1,2}"
    r"|([0-9A-Fa-f]{1,4}:){1,4}(:[0-9A-Fa-f]{1,4}){1,3}"
    r"|([0-9A-Fa-f]{1,4}:){1,3}(:[0-9A-Fa-f]{1,4}){1,4}"
    r"|([0-9A-Fa-f]{1,4}:){1,2}(:[0-9A-Fa-f]{1,4}){1,5}"
    r"|[0-9A-Fa-f]{1,4}:(:[0-9A-Fa-f]{1,4}){1,6}"
    r"|:((:[0-9A-Fa-f]{1,4}){1,7}|:)"
    r"|([0-9A-Fa-f]{1,4}:){6}" + IPV4_PATTERN[2:-2] +
    r"|::([fF]{4}(:0{1,4})?:)?" + IPV4_PATTERN[2:-2] +
    r"|([0-9A-Fa-f]{1,4}:){1,4}:" + IPV4_PATTERN[2:-2] +
    r")\z"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def money(value: Decimal | int | str) -> Column:
    """A VND literal typed as the tables' money column."""
    return F.lit(Decimal(str(value))).cast(MONEY)


def as_volume(c: str | Column) -> Column:
    return col(c).cast(VOLUME)


def kind(target_id: str | Column = "target_id", amount: str | Column = "amount") -> Column:
    """Payment kind: a transfer has a target, else a negative amount is a withdrawal."""
    return (
        F.when(col(target_id).isNotNull(), F.lit("transfer"))
        .when(col(amount) < 0, F.lit("withdrawal"))
        .otherwise(F.lit("deposit"))
    )


def cents(amount: str | Column) -> Column:
    """Money as an exact count of hundredths (bigint)."""
    return (col(amount) * F.lit(100)).cast("bigint")


def from_cents(c: str | Column, dtype=MONEY) -> Column:
    return (col(c).cast("decimal(20,0)") / F.lit(100)).cast(dtype)


def band_index(volume: str | Column, band: Decimal) -> Column:
    """Index of the ``band``-wide band holding ``volume``, truncated toward zero.

    Computed from the exact decimal remainder, so 29,999,999.99 is in band 2,
    never rounded up into band 3.
    """
    v = col(volume).cast("decimal(38,2)")
    b = F.lit(Decimal(str(band))).cast("decimal(38,2)")
    return ((v - v % b) / b).cast("bigint")


def stable_id(namespace: str, *keys: str | Column, attempt: int | Column = 0) -> Column:
    """A 64-bit id derived from a namespace and keys, the same on every rerun."""
    return F.xxhash64(F.lit(namespace), *[col(k) for k in keys], F.lit(attempt) if isinstance(attempt, int) else attempt)


def valid_id_number(c: str | Column, pattern: str = ID_NUMBER_PATTERN) -> Column:
    """True when the citizen ID matches ``pattern``; a null ID is invalid."""
    return F.coalesce(col(c), F.lit("")).rlike(pattern)


def valid_ip(c: str | Column) -> Column:
    """True for a valid IPv4 or IPv6 address; null and empty strings are invalid."""
    value = F.coalesce(col(c), F.lit(""))
    return value.rlike(IPV4_PATTERN) | value.rlike(IPV6_PATTERN)
