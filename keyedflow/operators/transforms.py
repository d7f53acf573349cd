"""Per-record operators: filters, value and key mappers, fan-out, routing.

All of them are narrow transformations (no shuffle) except
``repartition_by_key``.  They take and return DataFrames in the row
convention ``key, value columns..., partition, offset, ts`` and compose with
``DataFrame.transform``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.keys import branch_of, branch_topic, key_partition, lower_key, upper_key

# Placeholder account attached by the fan-out copy of a record: a fixed
# dummy account number with a zero balance.
PLACEHOLDER_ACCOUNT_NUMBER = 11111111111
PLACEHOLDER_BALANCE = 0.0


def keep(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows whose predicate is true; a null predicate drops the row."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def keep_not(df: DataFrame, predicate: Column) -> DataFrame:
    """The exact complement of ``keep``: rows whose predicate is false or null."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def adult_predicate(min_age: int = 25, excluded_prefix: str = "u") -> Column:
    """Age at least ``min_age`` and key not starting with ``excluded_prefix``.

    The prefix test is case-sensitive; a null age fails.
    """
    return F.coalesce(
        (F.col("age") >= F.lit(min_age)) & ~F.col("key").startswith(excluded_prefix),
        F.lit(False),
    )


def keep_adults(df: DataFrame, min_age: int = 25, excluded_prefix: str = "u") -> DataFrame:
    """The eligibility filter: age >= 25 and key not starting with lower-case 'u'."""
    return df.filter(adult_predicate(min_age, excluded_prefix))


def with_values(df: DataFrame, **values: Column | object) -> DataFrame:
    """Replace value columns, keeping the key (``mapValues``)."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in values.items()})


def map_records(df: DataFrame, key: Column, **values: Column | object) -> DataFrame:
    """Replace key and value columns in one projection (``map``): every new
    expression sees the record as it was, not the partly updated one."""
    replaced = {"key": key, **{k: v if isinstance(v, Column) else F.lit(v) for k, v in values.items()}}
    return df.select(*[replaced.pop(c).alias(c) if c in replaced else F.col(c) for c in df.columns], *[
        v.alias(k) for k, v in replaced.items()
    ])


def rekey(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Replace the key with an expression of the record (``selectKey``)."""
    return df.withColumn(name, key)


def fan_out_case(df: DataFrame, key_col: str = "key") -> DataFrame:
    """Emit every record twice: under its lower-cased key (``variant`` 0) and
    its upper-cased key (``variant`` 1).  Both rows are kept even when the two
    keys are equal."""
    keys = F.array(lower_key(F.col(key_col)), upper_key(F.col(key_col)))
    return df.select(
        F.posexplode(keys).alias("variant", "_fanned_key"), *[c for c in df.columns]
    ).withColumn(key_col, F.col("_fanned_key")).drop("_fanned_key").withColumn(
        "variant", F.col("variant").cast("int")
    )


def add_placeholder_copy(df: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Emit every record twice: unchanged (``copy`` 0), and with a placeholder
    account (``copy`` 1): the record's customerId, account number
    11111111111, balance 0.0 and both account times set to ``now``."""
    now_col = F.current_timestamp() if now is None else (now if isinstance(now, Column) else F.lit(now))
    placeholder = F.struct(
        F.lit(PLACEHOLDER_ACCOUNT_NUMBER).cast("bigint").alias("accountNumber"),
        F.lit(PLACEHOLDER_BALANCE).cast("double").alias("lastBankBalance"),
        now_col.alias("accountCreationTime"),
        now_col.alias("accountLastUsed"),
    )
    original = F.struct(
        F.col("accountNumber"), F.col("lastBankBalance"), F.col("accountCreationTime"), F.col("accountLastUsed")
    )
    out = df.select(
        "*", F.posexplode(F.array(original, placeholder)).alias("copy", "_acct")
    )
    return (
        out.withColumn("copy", F.col("copy").cast("int"))
        .withColumn("accountNumber", F.col("_acct.accountNumber"))
        .withColumn("lastBankBalance", F.col("_acct.lastBankBalance"))
        .withColumn("accountCreationTime", F.col("_acct.accountCreationTime"))
        .withColumn("accountLastUsed", F.col("_acct.accountLastUsed"))
        .drop("_acct")
    )


def route(df: DataFrame, key_col: str = "key") -> DataFrame:
    """Route every keyed record to exactly one output topic by its branch.

    The label is a column, so all outputs come from one scan; a writer
    splits them with ``partitionBy("out_topic")``.
    """
    return df.filter(F.col(key_col).isNotNull()).withColumn("out_topic", branch_topic(branch_of(F.col(key_col))))


def merge(*dfs: DataFrame) -> DataFrame:
    """Bag union of streams with the same columns (no de-duplication)."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def repartition_by_key(df: DataFrame, partitions: int, key_col: str = "key") -> DataFrame:
    """Redistribute keyed records over ``partitions`` by key; drop null keys.

    ``new_partition`` is the partition number each key lands in; equal keys
    always share it.  Tasks hold ranges of that number, so a write partitioned
    by it makes few files, and several tasks share a partition that is too
    large for one, even when a single key fills it.
    """
    keyed = df.filter(F.col(key_col).isNotNull())
    keyed = keyed.withColumn("new_partition", key_partition(F.col(key_col), partitions))
    return keyed.repartitionByRange("new_partition", F.xxhash64(*df.columns))


def for_each(df: DataFrame, action) -> None:
    """Terminal side effect: call ``action(record_dict)`` once per row, on the
    executors.  A retried task repeats its rows, so actions should be
    idempotent (the record id ``(partition, offset)`` is a natural key)."""

    def run(rows):
        for row in rows:
            action(row.asDict())

    df.foreachPartition(run)


def peek(df: DataFrame, action) -> DataFrame:
    """Pass-through side effect: call ``action(record_dict)`` for every row
    as it flows by and return the rows unchanged (Arrow batches, no row
    is dropped or repeated by the observation itself)."""

    def visit(batches):
        for batch in batches:
            for record in batch.to_pylist():
                action(record)
            yield batch

    return df.mapInArrow(visit, df.schema)
