"""Key expressions: case mapping, routing branches, key-to-partition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Routing branches, checked in this order against the upper-cased key; the
# first initial that matches wins, and a key matching none goes to "other".
BRANCH_INITIALS = ("K", "V", "B", "P", "U")
OTHER_BRANCH = "other"


def upper_key(key: Column) -> Column:
    """Upper-case with the Unicode default (locale-free) mapping: 'ß' -> 'SS'."""
    return F.upper(key)


def lower_key(key: Column) -> Column:
    """Lower-case with the Unicode default (locale-free) mapping."""
    return F.lower(key)


def branch_of(key: Column) -> Column:
    """The routing branch of a key: 'K', 'V', 'B', 'P', 'U' or 'other'."""
    up = upper_key(key)
    expr = None
    for initial in BRANCH_INITIALS:
        cond = up.startswith(initial)
        expr = F.when(cond, F.lit(initial)) if expr is None else expr.when(cond, F.lit(initial))
    return expr.otherwise(F.lit(OTHER_BRANCH))


def branch_topic(branch: Column) -> Column:
    """Output topic of a branch: 'k-output', ..., 'other-output'."""
    return F.concat(F.lower(branch), F.lit("-output"))


def key_partition(key: Column, partitions: int) -> Column:
    """Partition number in ``0..partitions-1`` that depends on the key alone.

    It is the same Murmur3 hash Spark uses for ``repartition(n, key)``, so
    rows written with ``partitionBy`` on this column are already laid out the
    way a keyed shuffle would place them.
    """
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")
