"""Cross-sectional studies of past returns, scores and trader equity as predictors of product returns."""

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    expr,
    last_day,
    lit,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
)

from tickwright.functions.numbers import correlation, finite, has_multiple_values
from tickwright.operators.momentum import Strategy, compute_signals
from tickwright.operators.periods import get_period_closes, shift_by_periods
from tickwright.operators.quantiles import compute_exact_medians
from tickwright.operators.rows import all_not_null, get_latest_records
from tickwright.operators.slices import with_row_number, slice_by_range
from tickwright.sources.tables import SCORE_COLUMNS
from tickwright.workspace import materialize

# Just enough ridge penalty to make the fit unique when scores are collinear.
_RIDGE_PENALTY = 1e-6


def fit_momentum_regression(quotes: DataFrame, min_symbols: int = 3) -> DataFrame:
    """Fit a cross-sectional OLS regression of next month's log return on last month's, for each month."""
    x, y = col("x"), col("y")
    return (
        compute_signals(quotes, Strategy(["M"]))
        .filter(all_not_null(["past_growth", "future_growth"]))
        .withColumns({"x": log("past_growth"), "y": log("future_growth")})
        .groupBy(last_day(date_add("signal_end", 1)).alias("period_end"))
        .agg(
            count("*").alias("symbols"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            correlation(x, y).alias("correlation"),
            has_multiple_values(x).alias("can_fit"),
        )
        .filter(col("can_fit") & (col("symbols") >= min_symbols))
        .drop("can_fit")
    )


def build_score_examples(scores: DataFrame, quotes: DataFrame) -> DataFrame:
    """Label each symbol's latest scores per month with next month's log return. Non-finite scores become null."""
    keys = ["symbol", "period_end"]
    monthly_scores = scores.withColumn(
        "period_end", last_day(col("eod_ts").cast("date"))
    )
    actuals = get_period_closes(quotes, ["M"]).select(
        *keys, log(shift_by_periods("quote", 1) / col("quote")).alias("actual")
    )
    return (
        get_latest_records(monthly_scores, keys, ["eod_ts", "seq"], SCORE_COLUMNS)
        .withColumns({name: finite(col(name)) for name in SCORE_COLUMNS})
        .join(actuals, keys, "left")
    )


def predict_returns(examples: DataFrame, split: dt.date) -> DataFrame:
    """Fit a linear model on the examples before `split` and add `predicted` to those on or after it."""
    examples = materialize(examples)
    prediction = _fit_linear_model(
        examples.filter((col("period_end") < split) & finite(col("actual")).isNotNull())
    )
    # Round for reproducibility: the last digits of the fit depend on floating-point summation order.
    return examples.filter(col("period_end") >= split).withColumn(
        "predicted", F.round(prediction, 10)
    )


def summarise_returns_by_equity_decile(
    quotes: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarise returns by trader equity decile for products with at least two quotes."""
    returns = (
        quotes.groupBy("symbol")
        .agg(
            (max_by("quote", "quote_date") / min_by("quote", "quote_date") - 1).alias(
                "return"
            ),
            count("*").alias("quotes"),
        )
        .filter(col("quotes") >= 2)
    )
    trader_equity = (
        products.select("symbol", finite(col("trader_equity")).alias("equity"))
        .dropna()
        .distinct()
    )
    order = ["equity", "symbol"]
    ranked = with_row_number(
        slice_by_range(returns.join(trader_equity, "symbol"), [], order),
        [],
        order,
        "place",
        "places",
    )
    deciles = ranked.withColumn(
        "equity_tenth", expr("int(10 * (place - 1) div places) + 1")
    )
    summary = deciles.groupBy("equity_tenth").agg(
        count("*").alias("symbols"),
        F.min("equity").alias("min_equity"),
        F.max("equity").alias("max_equity"),
        avg("return").alias("mean_return"),
    )
    return summary.join(
        compute_exact_medians(deciles, ["equity_tenth"], ["return"]).drop("row_count"),
        "equity_tenth",
    )


def _fit_linear_model(train_df: DataFrame) -> Column:
    """Fit a linear model and return its prediction expression. Missing scores are imputed with the training mean."""
    means = train_df.agg(
        *[avg(name).alias(name) for name in ("actual", *SCORE_COLUMNS)]
    ).first()
    if means["actual"] is None:
        return lit(0.0)
    centred = {
        name: coalesce(col(name) - lit(means[name]), lit(0.0)) for name in SCORE_COLUMNS
    }
    features = VectorAssembler(inputCols=list(centred), outputCol="features").transform(
        train_df.withColumns(centred)
    )
    model = LinearRegression(
        labelCol="actual", solver="normal", regParam=_RIDGE_PENALTY
    ).fit(features)
    terms = (
        float(weight) * score
        for weight, score in zip(model.coefficients.toArray(), centred.values())
    )
    return coalesce(finite(sum(terms, lit(model.intercept))), lit(means["actual"]))
