"""Idempotent streaming sinks backed by versioned tables.

Spark may replay the last micro-batch after a failure. The version pointer records the batch ID
that produced each version, so each batch is applied exactly once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.sources.versions import VersionedTable


def drain_batch(batch_df: DataFrame) -> None:
    """Write an already committed batch to the noop sink so that Spark still saves its state."""
    batch_df.write.format("noop").mode("append").save()


class BatchTable(VersionedTable):
    """A versioned table that commits one version per micro-batch."""

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        latest = self.latest()
        last_batch_id = latest.notes["batch"] if latest else -1
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of the stream: was its checkpoint removed?"
            )
        return batch_id == last_batch_id

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``rows``, unless the batch is already committed."""
        if not self.has_batch(batch_id):
            self.publish(rows, notes={"batch": batch_id})

    def append(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``rows`` to the table, unless the batch is already committed."""
        if not self.has_batch(batch_id):
            self.publish(rows, partition_by, {"batch": batch_id}, append=True)

    def add_to_totals(
        self,
        increments: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    ) -> None:
        """Add the non-key columns of ``increments`` to the running totals for each key.

        ``transform`` can derive additional columns from the updated totals.
        """
        if self.has_batch(batch_id):
            drain_batch(increments)
            return
        combined = increments
        if self.latest():
            combined = combined.unionByName(self.read().select(*increments.columns))
        sum_exprs = [
            F.sum(name).alias(name) for name in increments.columns if name not in keys
        ]
        self.replace(transform(combined.groupBy(*keys).agg(*sum_exprs)), batch_id)
