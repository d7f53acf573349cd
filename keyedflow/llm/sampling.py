"""Bounded samples of labelled texts for training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """The first ``limit`` rows in the order of a hash of ``column``, whose values are distinct.

    Of a large table, only hashes low enough to give about twice as many rows are sorted,
    so the last task of the sort gets no more rows as the table grows.
    """
    place, n = F.xxhash64(column), rows.count()
    if n > 4 * limit:
        # Far more than chance could leave short, down to limits of about a hundred rows.
        rows = rows.where(place < -(1 << 63) + (1 << 64) * (2 * limit + 100) // n)
    return rows.orderBy(place, column).limit(limit)


def hashed_sample(labelled: DataFrame, id_column: str, text_column: str, rows: int, characters: int) -> pa.Table:
    """At most ``rows`` rows with at most ``characters`` characters of text in all.

    Rows come in the order of a hash of their id, so the sample doesn't depend
    on how the table is split. Rows with a null text don't count. A text that no
    longer fits is passed over, so a very long one costs one row.
    """
    place, size = F.xxhash64(F.col(id_column)), F.length(text_column)
    labelled = labelled.where(F.col(text_column).isNotNull())
    first = labelled.select(place.alias("place"), size.alias("size")).orderBy("place", "size").limit(rows).toArrow()
    fits, total = [], 0
    for n in first["size"].to_pylist():
        fits.append(total + n <= characters)
        total += n if fits[-1] else 0
    if not any(fits):
        return labelled.limit(0).toArrow()
    taken = labelled.sparkSession.createDataFrame(first.filter(pa.array(fits))).distinct()
    # At most ``rows`` pairs of numbers are broadcast.
    chosen = labelled.join(F.broadcast(taken), (place == taken["place"]) & (size == taken["size"]), "left_semi")
    return chosen.orderBy(place, text_column).limit(rows).toArrow()
