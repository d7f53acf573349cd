"""The banking topic logs and their decoded, de-duplicated records.

``folder`` is any directory holding the landed logs as
``customer_input.parquet``, ``account_details_input.parquet`` and
``customer_intermediate.parquet`` (plus ``customer_profiles.parquet`` and
``store_fetches.parquet`` for the jobs that use them).

Every job starts the same way: read the log, decode the payloads, keep the
columns it needs, then drop redelivered copies.  Filtering and projecting
before the de-duplication keeps that one shuffle narrow; the shuffle is on
the record id ``(partition, offset)``, so hot keys cannot skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.json_codec import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS, OK, decode_account, decode_customer
from keyedflow.sources.topics import distinct_records, read_topic, spread_for_parsing

CUSTOMER_TOPIC = "customer_input"
ACCOUNT_TOPIC = "account_details_input"
INTERMEDIATE_TOPIC = "customer_intermediate"
PROFILES = "customer_profiles"
STORE_FETCHES = "store_fetches"

RECORD_COLUMNS = ["key", "partition", "offset", "ts"]
CUSTOMER_RECORD_COLUMNS = RECORD_COLUMNS + CUSTOMER_COLUMNS
ACCOUNT_RECORD_COLUMNS = RECORD_COLUMNS + ACCOUNT_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def topic_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_topic(spark, table_path(folder, name))


def decoded_customers(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every distinct customer record with ``status`` and typed payload columns."""
    cols = list(columns) if columns else RECORD_COLUMNS + ["status"] + CUSTOMER_COLUMNS
    return distinct_records(decode_customer(spread_for_parsing(raw)).select(*cols))


def ok_customers(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct customer records with a key and a well-formed payload."""
    cols = list(columns) if columns else CUSTOMER_RECORD_COLUMNS
    decoded = decode_customer(spread_for_parsing(raw.filter(F.col("key").isNotNull())))
    return distinct_records(decoded.filter(F.col("status") == F.lit(OK)).select(*cols))


def decoded_accounts(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns) if columns else RECORD_COLUMNS + ["status"] + ACCOUNT_COLUMNS
    return distinct_records(decode_account(spread_for_parsing(raw)).select(*cols))


def ok_accounts(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns) if columns else ACCOUNT_RECORD_COLUMNS
    decoded = decode_account(spread_for_parsing(raw.filter(F.col("key").isNotNull())))
    return distinct_records(decoded.filter(F.col("status") == F.lit(OK)).select(*cols))
