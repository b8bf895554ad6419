"""Process landing zone deliveries incrementally and publish loaded points to downstream streams."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, explode, lit, split

from tickvault import schemas
from tickvault.sources.landing import Landing
from tickvault.sources.tables import SEEN_DELIVERIES, TIMESERIES
from tickvault.sources.warehouse import Warehouse

_DELIVERY_PREFIX = "loaded-after-"
_SENTINEL_ID = -(1 << 63)


def _deliveries_to_df(spark: SparkSession, deliveries: list[str]) -> DataFrame:
    names = array_remove(split(lit("//".join(deliveries)), "//"), "")
    return spark.range(0, 1, 1, 1).select(explode(names).alias("delivery"))


@contextmanager
def new_deliveries(
    landing: Landing, warehouse: Warehouse, *feeds: str, schema: str | None = None
) -> Iterator[list[DataFrame]]:
    """Yield one DataFrame per feed with the rows of its unprocessed deliveries.

    Processed deliveries are listed but not read, so the cost of a run scales with the new data.
    Deliveries are marked as processed only after the ``with`` block succeeds, so it must be idempotent.
    """
    pending = [f"{feed}/{name}" for feed in feeds for name in landing.deliveries(feed)]
    snapshot = warehouse.snapshot()
    if pending and snapshot.has(SEEN_DELIVERIES):
        unprocessed = snapshot.missing_from(
            SEEN_DELIVERIES, _deliveries_to_df(landing.spark, pending)
        )
        pending = sorted(name for (name,) in unprocessed.collect())
    yield [
        landing.read(
            feed,
            schema,
            [path.partition("/")[2] for path in pending if path.startswith(f"{feed}/")],
        )
        for feed in feeds
    ]
    if pending:
        with warehouse.transaction() as tx:
            tx.append(SEEN_DELIVERIES, _deliveries_to_df(landing.spark, pending))


def publish_new_points(warehouse: Warehouse, landing: Landing) -> None:
    """Publish points loaded since the last delivery to the ``timeseries`` feed, if that feed exists.

    Each delivery is written atomically and named after the previous high-water mark of ``point_id``,
    so no point is published twice, even if a load fails or two loads run concurrently.
    """
    feed = TIMESERIES.name
    if not landing.has(feed) or not warehouse.snapshot().has(TIMESERIES):
        return
    published = [
        name for name in landing.deliveries(feed) if name.startswith(_DELIVERY_PREFIX)
    ]
    last_id = _SENTINEL_ID
    if published:
        latest = max(
            published, key=lambda name: int(name.removeprefix(_DELIVERY_PREFIX))
        )
        last_id = (
            landing.read(feed, deliveries=[latest]).agg(F.max("point_id")).first()[0]
        )
    new_points = warehouse.read(TIMESERIES).where(col("point_id") > last_id)
    if not new_points.isEmpty():
        landing.deliver(
            feed,
            new_points.select(*schemas.POINT_COLUMNS),
            f"{_DELIVERY_PREFIX}{last_id}",
        )
