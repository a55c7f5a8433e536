"""Revenue forecasts per category, based on growth and seasonality.

    forecast = latest chain-wide yearly level x growth x monthly seasonal index x category share

Years are counted back from the forecast date, and all earlier months are used for training. Months
with far fewer orders than their yearly level and seasonality predict are down-weighted, and months
with no orders are treated as missing.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.products import get_sales_with_category
from tillstar.functions.keys import month_index
from tillstar.functions.measures import sum_or_zero
from tillstar.sources.scratch import materialize

# Order count at which a category's calendar-month share and overall share are weighted equally.
# With fewer orders, category-level seasonality is mostly noise.
_SEASONALITY_PRIOR_WEIGHT = 1_000
# Weight of each year in a category's share, relative to the following year.
_YEARLY_DECAY = 0.7
# Fraction of its expected orders that a month needs to get full weight.
_FULL_MONTH_THRESHOLD = 0.8
_FIT_ITERATIONS = 50


def category_revenue_forecast(
    raw_sales: DataFrame, start: date, months: int = 3
) -> DataFrame:
    """Forecast up to twelve months from the month of ``start``, training only on earlier months.

    Each row also includes the actual revenue and a baseline: the previous year's monthly mean.
    """
    if not 1 <= months <= 12:
        raise ValueError("a forecast covers 1 to 12 months")
    first_month = start.year * 12 + start.month - 1
    monthly_sales = (
        get_sales_with_category(raw_sales)
        .groupBy("category", (month_index("full_date") - first_month).alias("ahead"))
        .agg(sum_or_zero("total_price").alias("revenue"), F.count("*").alias("orders"))
    )
    monthly_sales = materialize(monthly_sales, "category-months")

    # Chain-wide totals have one row per month, so they are small enough to collect and broadcast.
    chain_totals = monthly_sales.where("ahead < 0").groupBy("ahead")
    chain_totals = chain_totals.agg(
        F.sum("revenue").cast("double"), F.sum("orders")
    ).toArrow()
    offsets, revenue, orders = (column.to_numpy() for column in chain_totals.columns)
    weights, chain_forecast = _forecast_chain_revenue(offsets, revenue, orders)
    weights = weights * _YEARLY_DECAY ** (
        (offsets.max(initial=-first_month) - offsets) // 12
    )
    weights_df = raw_sales.sparkSession.createDataFrame(
        pa.table({"ahead": offsets, "weight": weights})
    )

    def revenue_share(*months_of_year: int) -> Column:
        """Return a category's weighted revenue share in those months; null if the chain had none."""
        is_selected = F.pmod("ahead", F.lit(12)).isin(*months_of_year)
        category_total = F.sum(
            F.when(is_selected, F.col("weight") * F.col("revenue")).otherwise(0)
        )
        chain_revenue = (weights * revenue)[np.isin(offsets % 12, months_of_year)].sum()
        return F.try_divide(category_total, F.lit(max(float(chain_revenue), 0.0)))

    past_orders = F.sum(F.expr("IF(ahead < 0, orders, 0)"))
    alpha = past_orders / (past_orders + _SEASONALITY_PRIOR_WEIGHT)
    overall = F.zeroifnull(revenue_share(*range(12)))

    def forecast_month(offset: int) -> Column:
        blended_share = F.coalesce(
            alpha * revenue_share(offset) + (1 - alpha) * overall, overall
        )
        forecast = blended_share * float(chain_forecast[offset])
        return F.struct(
            _revenue(f"ahead = {offset}").alias("actual"), forecast.alias("forecast")
        )

    forecasts = (
        monthly_sales.join(F.broadcast(weights_df), "ahead", "left")
        .groupBy("category")
        .agg(
            past_orders.alias("history"),
            _revenue("ahead BETWEEN -12 AND -1").cast("double").alias("last_year"),
            F.array(*map(forecast_month, range(months))).alias("outlook"),
        )
        .where("history > 0")
        .select("*", F.posexplode("outlook").alias("ahead", "figures"))
    )
    month = F.add_months(F.lit(start), F.col("ahead"))
    return forecasts.select(
        "category",
        F.year(month).alias("year"),
        F.month(month).alias("month"),
        F.col("figures.actual").alias("actual_revenue"),
        (F.col("last_year") / 12).alias("baseline_revenue"),
        F.col("figures.forecast").alias("forecast_revenue"),
    )


def _forecast_chain_revenue(
    month_offsets: np.ndarray, revenue: np.ndarray, orders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a reliability weight for each past month and a twelve-month revenue forecast."""
    if not len(month_offsets):
        return np.zeros(0), np.zeros(12)
    year_month_idx = month_offsets // 12 - month_offsets.min() // 12, month_offsets % 12
    counts, amounts = np.zeros((2, year_month_idx[0].max() + 1, 12))
    counts[year_month_idx], amounts[year_month_idx] = orders, np.maximum(revenue, 0)

    weights = np.sign(counts)
    yearly_orders = counts.sum(axis=1, keepdims=True)
    for _ in range(_FIT_ITERATIONS):
        expected = np.outer(
            *_fit_level_and_seasonality(counts, weights * yearly_orders)
        )
        weights = (
            np.minimum(_safe_divide(counts, _FULL_MONTH_THRESHOLD * expected), 1) ** 2
        )
    levels, seasonality = _fit_level_and_seasonality(amounts, weights * yearly_orders)
    # A calendar month with no sales is off-season, unless the history is too short to include it.
    seasonality[: max(month_offsets.min() + 12, 0)] = seasonality[
        counts.any(axis=0)
    ].mean()

    yoy_weights = weights[1:] * weights[:-1]
    growth = (
        float(
            _safe_divide(
                (yoy_weights * amounts[1:]).sum(), (yoy_weights * amounts[:-1]).sum()
            )
        )
        or 1.0
    )
    return weights[year_month_idx], levels[-1] * growth * seasonality


def _fit_level_and_seasonality(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Factor a year-by-month matrix into level times seasonality, using alternating updates."""
    seasonality = np.ones(12)
    for _ in range(_FIT_ITERATIONS):
        levels = _safe_divide((weights * values).sum(axis=1), weights @ seasonality)
        detrended = _safe_divide(weights * values, levels[:, None])
        seasonality = _safe_divide(detrended.sum(axis=0), (levels > 0) @ weights)
    return levels, seasonality


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


def _revenue(condition: str) -> Column:
    return sum_or_zero(F.expr(f"IF({condition}, revenue, NULL)"))
