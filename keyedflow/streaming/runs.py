"""Running a streaming job until it has caught up with its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Run ``handler`` on every micro-batch of ``stream`` until all input
    available now is processed; resume from ``checkpoint`` if it exists."""

    def guarded(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(guarded)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job {name} failed: {query.exception()}")
