"""Jobs that process a batch of read requests and record those that returned no results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickvault.functions.versions import asset_state
from tickvault.operators.lookups import lookup_probe_versions
from tickvault.operators.ranges import get_points_in_ranges, with_bounds
from tickvault.scaling.scratch import materialize
from tickvault.sources.tables import (
    ASSET_LOOKUP_RESULTS,
    ASSET_LOOKUP_MISSES,
    ASSETS,
    RANGE_QUERY_RESULTS,
    RANGE_QUERY_MISSES,
    REJECTED_REQUESTS,
    TIMESERIES,
)
from tickvault.sources.warehouse import Warehouse


def run_as_of_lookups(warehouse: Warehouse, probes: DataFrame) -> DataFrame:
    """Write and return the live version matching each probe. Record probes without one as misses."""
    with warehouse.transaction() as tx:
        state = asset_state(col("version.is_deleted"))
        probe_versions = materialize(lookup_probe_versions(probes, tx.read(ASSETS)))
        misses = probe_versions.where(state != "live").select(
            *probes.columns, state.alias("reason")
        )
        results = probe_versions.where(state == "live").select(
            "probe_id", "asset_id", "version.*"
        )
        tx.meanwhile(tx.overwrite, ASSET_LOOKUP_MISSES, misses)
        return tx.overwrite(ASSET_LOOKUP_RESULTS, results)


def run_range_queries(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Write and return the points for each request. Record rejected and unmatched requests separately."""
    with warehouse.transaction() as tx:
        validated = with_bounds(requests).select(*requests.columns, "reason")
        is_rejected = col("reason").isNotNull()
        accepted = validated.where(~is_rejected).drop("reason")
        tx.meanwhile(tx.overwrite, REJECTED_REQUESTS, validated.where(is_rejected))
        results = tx.overwrite(
            RANGE_QUERY_RESULTS, get_points_in_ranges(requests, tx.read(TIMESERIES))
        )
        matched = results.where(col("pos") == 0)
        tx.overwrite(
            RANGE_QUERY_MISSES, accepted.join(matched, "request_id", "left_anti")
        )
    return results
