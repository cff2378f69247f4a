"""Daily demand per product: a seasonal forecast and its error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import utc_date
from orderflow.operators import revenue_lines

#: Days of sales that the weekly pattern is weighed against before it is trusted.
PRIOR_WEEKS = 4


def daily_units(lines: DataFrame) -> DataFrame:
    """Units sold per product and UTC date, over lines that count as revenue."""
    dated = revenue_lines(lines).withColumn("sale_date", utc_date("event_time")).where("product_id is not null and sale_date is not null")
    return dated.groupBy("product_id", "sale_date").agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("units"))


def demand_forecast(lines: DataFrame, first: dt.date, last: dt.date, days: int) -> DataFrame:
    """Units forecast for each of the ``days`` after ``last``, beside the units sold.

    The forecast is the product's mean per day from ``first`` to ``last`` times a factor for the day of the
    week. The factor is that of all products together, since single products sell too little to show
    one, and it is drawn towards 1 in short histories. Sales after ``last`` are only reported.
    """
    units = daily_units(lines)
    training = units.where(F.col("sale_date").between(F.lit(first), F.lit(last)))
    n_days = (last - first).days + 1
    dates = [first + dt.timedelta(days=k) for k in range(n_days)]
    weekdays = [(day, sum(d.isoweekday() % 7 + 1 == day for d in dates)) for day in range(1, 8)]
    calendar = lines.sparkSession.createDataFrame(weekdays, "weekday int, n_days int")

    sold = training.groupBy(F.dayofweek("sale_date").alias("weekday")).agg(F.sum("units").alias("sold"))
    per_day = F.sum("sold").over(Window.partitionBy()) / n_days
    ratio = F.coalesce("sold", F.lit(0)) / per_day
    factor = F.when(per_day > 0, (ratio + PRIOR_WEEKS) / (F.col("n_days") + PRIOR_WEEKS)).otherwise(1.0)
    factors = calendar.join(sold, "weekday", "left").select("weekday", factor.alias("factor"))

    means = training.groupBy("product_id").agg((F.sum("units") / n_days).alias("mean"))
    ahead = F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=days))))
    rows = means.select("product_id", "mean", ahead.alias("sale_date")).withColumn("weekday", F.dayofweek("sale_date"))
    return (
        rows.join(F.broadcast(factors), "weekday")
        .join(units, ["product_id", "sale_date"], "left")
        .select("product_id", "sale_date", F.greatest(F.col("mean") * F.col("factor"), F.lit(0.0)).alias("units_forecast"), F.coalesce("units", F.lit(0)).cast("bigint").alias("units_actual"))
    )


def forecast_error(forecast: DataFrame, lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Root mean squared error of a forecast, beside that of each product's plain mean per day."""
    training = daily_units(lines).where(F.col("sale_date").between(F.lit(first), F.lit(last)))
    means = training.groupBy("product_id").agg((F.sum("units") / ((last - first).days + 1)).alias("mean"))
    rmse = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("units_actual"), F.lit(2))))
    return forecast.join(means, "product_id").agg(rmse("units_forecast").alias("forecast_rmse"), rmse("mean").alias("mean_rmse"))
