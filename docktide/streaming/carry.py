"""Persist streaming state between micro-batches in regular tables.

Keyed stateful operators route all rows for a key through one task. Storing the state as rows lets
a micro-batch reuse the batch job operators, which split hot keys across tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from docktide.schemas import Schema
from docktide.sources.table import Table, TableSpec
from docktide.streaming.runner import Batch


class BatchStateStore:
    """State store that alternates between two tables, so a retried batch reads the same state."""

    def __init__(self, spark: SparkSession, checkpoint: str, schema: Schema):
        self._slots = [
            Table(spark, f"{checkpoint}/carried", TableSpec(name, schema)).create()
            for name in ("even", "odd")
        ]

    def before(self, batch: Batch) -> DataFrame:
        """Return the state saved by the previous batch, which is empty for the first batch."""
        return self._slots[(batch.number - 1) % 2].read()

    def leave(self, batch: Batch, state: DataFrame) -> None:
        """Save a full snapshot of the state after this batch."""
        self._slots[batch.number % 2].replace(state)
