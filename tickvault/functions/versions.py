"""Expressions over the columns of an asset version."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    lit,
    map_entries,
    map_keys,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tickvault.schemas import TRACKED_FIELDS, VERSION_ORDER

# Attribute keys of crypto assets.
MARKET_CAP = "marketCap"
CIRCULATING_SUPPLY = "circulatingSupply"
CURRENT_PRICE = "currentPrice"


def version_rank() -> Column:
    """Return the value that orders the versions of an asset; of rivals, the greatest counts."""
    return struct(*VERSION_ORDER)


def is_valid_at(moment: Column) -> Column:
    """Tell whether the half-open interval of a version contains ``moment``."""
    valid_to = col("valid_to")
    return (col("valid_from") <= moment) & (valid_to.isNull() | (valid_to > moment))


def comparable_field(field: str, version: Column | None = None) -> Column:
    """Return a tracked field, of the row or of a ``version`` struct, in a form that has equality.

    Maps have none, so attributes become sorted entries. Key order then doesn't matter, while a
    null value still differs from a missing key, and a null map from an empty one.
    """
    value = col(field) if version is None else version[field]
    return sort_array(map_entries(value)) if field == "attributes" else value


def tracked_fields_struct(version: Column | None = None) -> Column:
    """Return all tracked fields as one struct, in which nulls are equal and so are NaNs."""
    return struct(
        *[comparable_field(field, version).alias(field) for field in TRACKED_FIELDS]
    )


def market_cap(attributes: str = "attributes") -> Column:
    """Return the market capitalization, or null if the map or the key is missing."""
    return try_element_at(attributes, lit(MARKET_CAP)).alias("market_cap")


def current_price(attributes: str = "attributes") -> Column:
    """Return the price, or null if the map or the key is missing."""
    return try_element_at(attributes, lit(CURRENT_PRICE)).alias("current_price")


def attribute_count(attributes: str = "attributes") -> Column:
    """Count the attributes, those with a null value included; a null map has none."""
    return zeroifnull(array_size(map_keys(attributes))).alias("attribute_count")


def asset_state(is_deleted: Column) -> Column:
    """Name what a lookup found: ``live``, ``deleted``, or ``unknown`` if it found no version."""
    return (
        when(is_deleted.isNull(), "unknown")
        .when(is_deleted, "deleted")
        .otherwise("live")
    )
