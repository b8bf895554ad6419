"""Linear regression forecasts: a least-squares fit of close against row position for each series.

Positions ignore gaps in time. The fits use regression aggregates, so all series are fitted in one
job and the work for a hot key is distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    regr_avgx,
    regr_avgy,
    regr_slope,
    sequence,
    sqrt,
    unix_micros,
    when,
)

from tickvault.functions.numbers import (
    PERCENT_DECIMALS,
    PRICE_DECIMALS,
    change_direction,
    finite_or_null,
    percent_change,
)
from tickvault.functions.summaries import MIN_TREND_POINTS
from tickvault.functions.times import MICROS_PER_DAY
from tickvault.operators.series import build_series_timeline, load_series, filter_priced
from tickvault.scaling.timeline import (
    Timeline,
    first_before,
    row_index,
    lag_value,
    sum_before,
)
from tickvault.schemas import SERIES_KEY

# The method label exposed to consumers, and the minimum series length for a forecast.
METHOD = "linear_regression_on_recent_closes"
MIN_FORECAST_POINTS = 5

_ERROR_DECIMALS = 9


def _predict_linear(y: Column, x: Column, target_x: Column) -> Column:
    """Return an aggregate expression that evaluates the least-squares line at ``target_x``."""
    return regr_avgy(y, x) + regr_slope(y, x) * (target_x - regr_avgx(y, x))


def compute_change_and_forecast(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the percent change, predicted next close and any ``extra_aggs`` for each series.

    A metric is null if the series is too short for it. The prediction is also null if a close is
    missing, because the regression would otherwise skip that point silently.
    """
    close = finite_or_null(col("close"))
    pos = col("pos")
    count = F.count("*")
    last_close = max_by(close, pos)
    change = when(
        count >= MIN_TREND_POINTS, percent_change(min_by(close, pos), last_close)
    )
    can_forecast = (count >= MIN_FORECAST_POINTS) & (F.count(close) == count)
    prediction = when(can_forecast, _predict_linear(close, pos, count))
    return (
        load_series(points)
        .groupBy(*SERIES_KEY)
        .agg(
            count.alias("point_count"),
            *extra_aggs,
            F.max("ts").alias("period_end"),
            F.round(change, PERCENT_DECIMALS).alias("pct_change"),
            change_direction(change).alias("direction"),
            F.round(last_close, PRICE_DECIMALS).alias("last_close"),
            F.round(prediction, PRICE_DECIMALS).alias("predicted_next_close"),
        )
    )


def forecast_next_close(points: DataFrame) -> DataFrame:
    """Predict the next close of each series from a linear fit over its full history."""
    return (
        compute_change_and_forecast(points)
        .where(col("point_count") >= MIN_FORECAST_POINTS)
        .select(
            *SERIES_KEY,
            lit(METHOD).alias("method"),
            col("point_count").alias("points_used"),
            "last_close",
            "predicted_next_close",
        )
    )


def forecast_from_recent_closes(
    points: DataFrame, days: int = 30, steps: int = 7
) -> DataFrame:
    """Predict the next ``steps`` closes of each series from the prices of its last ``days``.

    Scanning in reverse time order gives each point the series' latest timestamp and its own offset
    from the end in one pass, which avoids a self-join.
    """
    reverse_keyed = filter_priced(points).withColumns(
        {"age": bitwise_not(unix_micros("ts")), "tie": bitwise_not("point_id")}
    )
    scanned = Timeline.of(reverse_keyed, SERIES_KEY, ["age", "tie"]).scan(
        from_end=row_index(), newest=first_before(col("age"))
    )
    is_recent = col("age") - coalesce("newest", "age") < days * MICROS_PER_DAY
    close, x = col("close"), -col("from_end")
    fits = (
        scanned.rows.where(is_recent)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("points_used"),
            F.max("ts").alias("last_ts"),
            _predict_linear(close, x, lit(0)).alias("level"),
            regr_slope(close, x).alias("slope"),
        )
    )
    prediction = F.round(
        col("level") + col("slope") * col("steps_ahead"), PRICE_DECIMALS
    )
    return (
        fits.where(col("points_used") >= MIN_FORECAST_POINTS)
        .withColumn("steps_ahead", explode(sequence(lit(1), lit(steps))))
        .select(
            *SERIES_KEY,
            "steps_ahead",
            "points_used",
            "last_ts",
            prediction.alias("predicted_close"),
        )
    )


def backtest(points: DataFrame) -> DataFrame:
    """Evaluate one-step-ahead forecasts against a naive baseline that repeats the previous close.

    Each expanding-window fit is derived from two running sums. These use offsets from the series'
    first close, which keeps them small and makes the errors of a constant series exactly zero.
    """
    close = col("close")
    k = col("pos").cast("double")
    y = close - coalesce("origin", close)
    scanned = (
        build_series_timeline(filter_priced(points))
        .scan(pos=row_index(), origin=first_before(close), last_close=lag_value(close))
        .scan(sum_y=sum_before(y), sum_xy=sum_before(k * y))
    )
    # Fit on positions 0 to k-1 and predict at k.
    centred_xy = col("sum_xy") - (k - 1) / 2 * col("sum_y")
    error = col("sum_y") / k + 6 * centred_xy / (k * (k - 1)) - y
    metrics = {
        "mae": avg(F.abs(error)),
        "rmse": sqrt(avg(error * error)),
        "naive_mae": avg(F.abs(close - col("last_close"))),
    }
    return (
        scanned.rows.where(col("pos") >= MIN_FORECAST_POINTS)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("forecast_count"),
            *[
                F.round(metric, _ERROR_DECIMALS).alias(name)
                for name, metric in metrics.items()
            ],
        )
    )
