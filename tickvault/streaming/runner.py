"""Write a stream to a warehouse, with one transaction per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tickvault.jobs.deliveries import publish_new_points
from tickvault.scaling.scratch import materialize, scratch_scope
from tickvault.sources.landing import Landing
from tickvault.sources.warehouse import ConcurrentWriteError, Transaction, Warehouse

ApplyBatch = Callable[[Transaction, DataFrame], None]

# A batch is retried if another job concurrently modifies one of its tables.
_MAX_COMMIT_ATTEMPTS = 3


@dataclass(frozen=True)
class Route:
    """Source, sink and trigger settings for a stream.

    With an ``interval`` such as ``"1 minute"`` a stream runs until it is stopped. Without one it
    processes all available files and terminates. ``max_files`` limits the size of a batch.
    """

    landing: Landing
    warehouse: Warehouse
    interval: str | None = None
    max_files: int | None = None

    def read(self, feed: str, schema: str | None = None) -> DataFrame:
        """Read a feed as a stream."""
        return self.landing.stream(feed, schema, self.max_files)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        apply_batch: ApplyBatch,
        output_mode: str = "append",
        loads_points: bool = False,
    ) -> StreamingQuery:
        """Start or resume the stream ``name``, passing each micro-batch of ``stream_df`` to ``apply_batch``.

        Spark replays a batch if the stream stopped between the warehouse commit and the checkpoint
        commit, so ``apply_batch`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self._commit(batch_df, apply_batch)
            if loads_points:
                publish_new_points(self.warehouse, self.landing)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.folder}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def _commit(self, batch_df: DataFrame, apply_batch: ApplyBatch) -> None:
        spark = self.warehouse.spark
        with scratch_scope(spark):
            # Batches from stateful streams belong to a session with adaptive query execution disabled.
            batch_df = materialize(batch_df, reader=spark)
            for attempts_left in reversed(range(_MAX_COMMIT_ATTEMPTS)):
                try:
                    with self.warehouse.transaction() as tx:
                        return apply_batch(tx, batch_df)
                except ConcurrentWriteError:
                    if not attempts_left:
                        raise


def replay_archive(
    archive_df: DataFrame,
    feed: str,
    route: Route,
    start_stream: Callable[[Route], StreamingQuery],
    arrival_col: str = "seq",
    num_deliveries: int = 3,
) -> None:
    """Replay an archive through a stream in arrival order, in ``num_deliveries`` of roughly equal size.

    The stream stops after each delivery and resumes from its checkpoint for the next.
    """
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = (
        archive_df.agg(percentile_approx(arrival_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    for lower_bound, upper_bound in pairwise([None, *(boundaries or []), None]):
        delivery_df = (
            archive_df
            if lower_bound is None
            else archive_df.where(col(arrival_col) > lower_bound)
        )
        delivery_df = (
            delivery_df
            if upper_bound is None
            else delivery_df.where(col(arrival_col) <= upper_bound)
        )
        route.landing.deliver(feed, delivery_df)
        start_stream(route).awaitTermination()
