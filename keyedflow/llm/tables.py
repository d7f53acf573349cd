"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyedflow.session import fresh_location


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so that later steps
    and retries read the table and don't compute it again."""
    path = fresh_location(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
