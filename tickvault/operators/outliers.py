"""Linear forecasts with iterative outlier removal (sigma clipping).

Each pass fits a line and a tolerance band to the remaining closes of a series. Closes outside the
band are set to null in ``kept``, and ``dropped_in`` records the pass. A series has converged when a
pass finds no outliers. Neither regular nor hot (skewed) series are shuffled between passes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    isnull,
    lit,
    regr_avgx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickvault.functions.numbers import PRICE_DECIMALS
from tickvault.operators.forecasts import MIN_FORECAST_POINTS
from tickvault.operators.series import build_series_timeline, filter_priced
from tickvault.scaling.keyed import union_by_name
from tickvault.scaling.scratch import materialize
from tickvault.scaling.timeline import row_index
from tickvault.schemas import SERIES_KEY

# Residuals below this fraction of the mean absolute close are rounding noise, not outliers.
_NOISE_FLOOR = 1e-6


def _moments() -> dict[str, Column]:
    """Return the per-series aggregates used to derive the linear fit, tolerance band and forecast."""
    inlier_close, pos = col("kept"), col("pos")
    return {
        "points": count("*"),
        "points_used": count(inlier_close),
        "rounds": F.max("dropped_in"),
        "mean_pos": regr_avgx(inlier_close, pos),
        "mean": avg(inlier_close),
        "mean_size": avg(F.abs(inlier_close)),
        "pos_variance": var_pop(when(inlier_close.isNotNull(), pos)),
        "variance": var_pop(inlier_close),
        "covariance": covar_pop(inlier_close, pos),
    }


def _fit_band(sigmas: float) -> Column:
    slope = try_divide("covariance", "pos_variance")
    rmse = sqrt(greatest(col("variance") - slope * col("covariance"), lit(0.0)))
    threshold = greatest(sigmas * rmse, _NOISE_FLOOR * col("mean_size"))
    return struct("mean", "mean_pos", slope.alias("slope"), threshold.alias("reach"))


def _predict_linear(band: Column, pos_col: str) -> Column:
    return band["mean"] + band["slope"] * (col(pos_col) - band["mean_pos"])


def _is_outlier(band: Column) -> Column:
    return F.abs(col("kept") - _predict_linear(band, "pos")) > band["reach"]


def _build_forecast_struct(band: Column) -> Column:
    return struct(
        "rounds",
        "points_used",
        (col("points") - col("points_used")).alias("points_dropped"),
        F.round(_predict_linear(band, "points"), PRICE_DECIMALS).alias(
            "predicted_next_close"
        ),
    )


def _is_finished(pass_index: int, passes: int) -> Column:
    return (col("rounds") < pass_index) | lit(pass_index == passes)


def _trim_by_window(df: DataFrame, band: Column, passes: int) -> DataFrame:
    """Run all passes as window functions over a single sort, reducing each finished series to one result row."""
    moments = {
        name: expr.over(Window.partitionBy(*SERIES_KEY))
        for name, expr in _moments().items()
    }
    is_outlier = _is_outlier(band)
    forecast = _build_forecast_struct(band)
    for pass_index in range(passes + 1):
        final_forecast = when(_is_finished(pass_index, passes), forecast)
        df = df.withColumns(moments).select(
            *SERIES_KEY,
            "pos",
            when(is_outlier, None).otherwise(col("kept")).alias("kept"),
            when(is_outlier, pass_index + 1)
            .otherwise(col("dropped_in"))
            .alias("dropped_in"),
            (
                coalesce("result", final_forecast) if pass_index else final_forecast
            ).alias("result"),
        )
        df = df.where(isnull("result") | (col("pos") == 0))
    return df.select(*SERIES_KEY, "result")


def _trim_by_broadcast(df: DataFrame, band: Column, passes: int) -> DataFrame:
    """Scan the hot series once per pass. There are few of them, so the bands fitted so far are broadcast."""
    moments = [expr.alias(name) for name, expr in _moments().items()]
    active_df = df
    bands = None
    band_cols = []
    results = []
    for pass_index in range(passes + 1):
        fits = active_df.groupBy(*SERIES_KEY).agg(*moments)
        fits = materialize(
            fits if bands is None else fits.join(bands, list(SERIES_KEY))
        )
        is_finished = _is_finished(pass_index, passes)
        results.append(
            fits.where(is_finished).select(
                *SERIES_KEY, _build_forecast_struct(band).alias("result")
            )
        )

        bands = fits.where(~is_finished).select(
            *SERIES_KEY, *band_cols, band.alias(f"band_{pass_index}")
        )
        if bands.isEmpty():
            break
        band_cols.append(f"band_{pass_index}")
        dropped_in_pass = coalesce(
            *[when(_is_outlier(col(name)), i) for i, name in enumerate(band_cols, 1)]
        )
        active_df = (
            df.join(broadcast(bands), list(SERIES_KEY))
            .withColumn("dropped_in", zeroifnull(dropped_in_pass))
            .withColumn("kept", when(col("dropped_in") == 0, col("kept")))
        )
    return union_by_name(*results)


def compute_robust_forecasts(
    points: DataFrame, sigmas: float = 3.0, passes: int = 10
) -> DataFrame:
    """Predict the next close of each series after at most ``passes`` rounds of outlier removal.

    Each pass drops points whose absolute residual exceeds ``sigmas`` times the RMSE of the fit.
    ``rounds`` counts the passes that found outliers. Remaining points keep their original positions.
    """

    def init_trim_state(df: DataFrame) -> DataFrame:
        return df.select(
            *SERIES_KEY, "pos", col("close").alias("kept"), lit(0).alias("dropped_in")
        )

    band = _fit_band(sigmas)
    regular_df, hot_df = (
        build_series_timeline(filter_priced(points))
        .scan(pos=row_index())
        .cool_and_hot()
    )
    results = _trim_by_window(init_trim_state(regular_df), band, passes)
    if hot_df is not None:
        results = union_by_name(
            results,
            _trim_by_broadcast(materialize(init_trim_state(hot_df)), band, passes),
        )
    forecasts = results.select(*SERIES_KEY, "result.*")
    return forecasts.where(
        col("points_used") + col("points_dropped") >= MIN_FORECAST_POINTS
    )
