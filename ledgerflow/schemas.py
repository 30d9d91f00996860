"""Declared schemas of the seven banking tables.

Keys are 64-bit integers, money is ``decimal(18,2)`` VND and timestamps are
instants (UTC).  Reads always apply these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
VOLUME = DecimalType(28, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


HOLDERS = _schema(
    ("customer_id", LongType()),
    ("full_name", StringType()),
    ("birth_date", DateType()),
    ("id_number", StringType()),
    ("contact", StringType()),
    ("created_at", TimestampType()),
)

ACCOUNTS = _schema(
    ("account_id", LongType()),
    ("customer_id", LongType()),
    ("account_type", StringType()),
    ("status", StringType()),
    ("balance", MONEY),
    ("opened_at", TimestampType()),
)

DEVICES = _schema(
    ("device_id", LongType()),
    ("customer_id", LongType()),
    ("device_type", StringType()),
    ("ip_address", StringType()),
    ("active", BooleanType()),
    ("first_seen", TimestampType()),
)

PAYMENTS = _schema(
    ("tx_id", LongType()),
    ("account_id", LongType()),
    ("device_id", LongType()),
    ("target_id", LongType()),
    ("amount", MONEY),
    ("method", StringType()),
    ("status", StringType()),
    ("tx_time", TimestampType()),
)

AUTH_LOG = _schema(
    ("auth_id", LongType()),
    ("tx_id", LongType()),
    ("auth_type", StringType()),
    ("success_flag", BooleanType()),
    ("auth_time", TimestampType()),
)

RISK_TAG = _schema(
    ("risk_id", LongType()),
    ("tx_id", LongType()),
    ("tag_reason", StringType()),
    ("severity", ShortType()),
    ("flagged_at", TimestampType()),
)

AUTH_RESPONSES = _schema(
    ("tx_id", LongType()),
    ("auth_ok", BooleanType()),
    ("strong_method", StringType()),
    ("responded_at", TimestampType()),
)

TABLES: dict[str, StructType] = {
    "holders": HOLDERS,
    "accounts": ACCOUNTS,
    "devices": DEVICES,
    "payments": PAYMENTS,
    "auth_log": AUTH_LOG,
    "risk_tag": RISK_TAG,
    "auth_responses": AUTH_RESPONSES,
}

# Primary key of each table.
KEYS: dict[str, str] = {
    "holders": "customer_id",
    "accounts": "account_id",
    "devices": "device_id",
    "payments": "tx_id",
    "auth_log": "auth_id",
    "risk_tag": "risk_id",
    "auth_responses": "tx_id",
}

# Columns the table definitions declare NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "holders": ("customer_id", "full_name", "birth_date", "id_number", "contact", "created_at"),
    "accounts": ("account_id", "customer_id", "account_type", "status", "balance", "opened_at"),
    "devices": ("device_id", "customer_id", "device_type", "ip_address", "active", "first_seen"),
    "payments": ("tx_id", "account_id", "amount", "method", "status", "tx_time"),
    "auth_log": ("auth_id", "tx_id", "auth_type", "auth_time"),
    "risk_tag": ("risk_id", "tx_id", "tag_reason", "severity", "flagged_at"),
    "auth_responses": ("tx_id", "auth_ok", "strong_method", "responded_at"),
}

# VARCHAR(n) limits of the table definitions, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "accounts": {"account_type": 20, "status": 10},
    "devices": {"device_type": 30},
    "payments": {"method": 20, "status": 10},
    "auth_log": {"auth_type": 20},
}
