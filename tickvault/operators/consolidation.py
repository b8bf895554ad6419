"""Consolidate prices across providers per instrument and day, and compute market indexes from them."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    median,
    struct,
    unix_date,
    zeroifnull,
)

from tickvault.functions.numbers import is_finite
from tickvault.functions.times import MICROS_PER_DAY, timestamp_literal
from tickvault.functions.versions import market_cap
from tickvault.operators.series import get_daily_closes
from tickvault.operators.universe import get_daily_live_versions
from tickvault.scaling.keyed import union_by_name


def _add_days(day: str, days: int) -> str:
    return (date.fromisoformat(day) + timedelta(days)).isoformat()


def _build_asset_days(
    points: DataFrame,
    assets: DataFrame,
    first_date: str,
    last_date: str,
    *fields: Column | str
):
    """Return one row per asset and ``trade_date`` that has a live end-of-day ``version`` or a ``price``.

    The last price before the period is assigned to its first date, so there is at most one row per
    day and the number of dates bounds the size of any per-asset window partition.
    """
    closes = get_daily_closes(
        points.where(col("ts") < timestamp_literal(_add_days(last_date, 1)))
    )
    price = struct(
        col("trade_date").alias("price_date"),
        median("close").alias("close"),
        count("*").alias("source_count"),
    )
    prices = closes.groupBy("asset_id", "trade_date").agg(price.alias("price"))
    versions = get_daily_live_versions(
        assets, first_date, last_date, *fields, micros_into_day=MICROS_PER_DAY - 1
    )
    return (
        union_by_name(
            prices.withColumn(
                "trade_date", greatest("trade_date", lit(first_date).cast("date"))
            ),
            versions.select(
                "asset_id",
                col("date").alias("trade_date"),
                struct("*").alias("version"),
            ),
        )
        .groupBy("asset_id", "trade_date")
        .agg(F.max("price").alias("price"), F.max("version").alias("version"))
    )


def _latest_price(days_ahead: int = 0) -> Column:
    asset_window = Window.partitionBy("asset_id").orderBy(unix_date("trade_date"))
    return F.max("price").over(
        asset_window.rangeBetween(Window.unboundedPreceding, days_ahead)
    )


def consolidated_prices(
    points: DataFrame, assets: DataFrame, first_date: str, last_date: str
) -> DataFrame:
    """Price each instrument that is live at the end of each date, without look-ahead bias.

    The daily price is the median of the providers' last closes. Missing prices are forward-filled,
    and ``price_date`` records the date the price was observed.
    """
    asset_days = _build_asset_days(points, assets, first_date, last_date).withColumn(
        "price", _latest_price()
    )
    return asset_days.where(isnotnull("version")).select(
        "asset_id",
        "trade_date",
        col("version.seq").alias("version_seq"),
        "price.price_date",
        "price.close",
        zeroifnull("price.source_count").alias("source_count"),
    )


def market_index(
    points: DataFrame, assets: DataFrame, first_date: str, last_date: str
) -> DataFrame:
    """Compute a chain-linked, base-100 index per class from the cap-weighted geometric mean of daily growth.

    Constituents, classes and weights are taken at the end of the previous day to avoid survivorship bias.
    """
    asset_days = _build_asset_days(
        points,
        assets,
        _add_days(first_date, -1),
        last_date,
        "instrument_class",
        market_cap(),
    )
    price_pairs = asset_days.select(
        date_add("trade_date", 1).alias("next_date"),
        "version.instrument_class",
        "version.market_cap",
        _latest_price()["close"].alias("before"),
        _latest_price(days_ahead=1)["close"].alias("after"),
    )
    weight = col("market_cap")
    is_constituent = (
        is_finite(weight) & (weight > 0) & (col("before") > 0) & (col("after") > 0)
    )
    class_returns = (
        price_pairs.where(
            is_constituent & (col("next_date") <= lit(last_date).cast("date"))
        )
        .groupBy(col("next_date").alias("trade_date"), "instrument_class")
        .agg(
            count("*").alias("member_count"),
            F.sum(weight).alias("total_market_cap"),
            (F.sum(weight * (log("after") - log("before"))) / F.sum(weight)).alias(
                "move"
            ),
        )
    )
    cumulative_log_return = F.sum("move").over(
        Window.partitionBy("instrument_class").orderBy("trade_date")
    )
    return class_returns.withColumns(
        {"growth": exp("move"), "index_level": 100 * exp(cumulative_log_return)}
    ).drop("move")
