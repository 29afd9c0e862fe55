"""Short-range click forecasts per course from its daily history.

Each course gets a least-squares linear trend over the whole history, or its last
``history_days`` calendar days, days without clicks counting as 0. The fit needs only per-course
sums (sum y, sum x*y); the sums over x follow from the window length, so no
dense course x day grid is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root


def course_click_forecast(daily: DataFrame, history_days: int | None = None, horizon_days: int = 7) -> DataFrame:
    """Forecast clicks for the ``horizon_days`` days after the last day in ``daily``.

    ``daily`` has day (yyyyMMdd), course_id, click_count. Output: course_id,
    day, horizon, forecast_clicks (clipped at 0), trend (clicks per day),
    history_clicks.
    """
    # Daily totals are small (days x courses): written once so finding the last day and fitting
    # the trend do not both recompute them from the log.
    checkpoint_root(daily.sparkSession)
    dated = daily.select(F.to_date("day", "yyyyMMdd").alias("date"), "course_id", "click_count").checkpoint()
    first, last = dated.agg(F.min("date"), F.max("date")).first()
    if last is None:
        return daily.sparkSession.createDataFrame(
            [], "course_id int, day string, horizon int, forecast_clicks double, trend double, history_clicks bigint"
        )
    history_days = history_days or (last - first).days + 1
    n = float(history_days)
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    x = F.lit(history_days - 1) - F.datediff(F.lit(last), F.col("date"))
    sums = (
        dated.where(x >= 0)
        .groupBy("course_id")
        .agg(
            F.sum("click_count").cast("double").alias("sy"),
            F.sum(x * F.col("click_count")).cast("double").alias("sxy"),
            F.sum("click_count").alias("history_clicks"),
        )
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx) if history_days > 1 else F.lit(0.0)
    fitted = sums.select(
        "course_id",
        "history_clicks",
        slope.alias("trend"),
        ((F.col("sy") - slope * F.lit(sx)) / F.lit(n)).alias("intercept"),
    )
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon"))
    value = F.col("intercept") + F.col("trend") * (F.lit(history_days - 1) + F.col("horizon"))
    return ahead.select(
        "course_id",
        F.date_format(F.date_add(F.lit(last), F.col("horizon")), "yyyyMMdd").alias("day"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(value, F.lit(0.0)).alias("forecast_clicks"),
        "trend",
        "history_clicks",
    )
