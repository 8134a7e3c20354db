"""Queries that screen catalogue products by metric ranges."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import screening
from tickwright.operators.panel import filter_completed_days
from tickwright.operators.screening import Rule
from tickwright.plans.defaults import AS_OF, read_quotes
from tickwright.reporting import write_report
from tickwright.sources.payloads import catalogue_rows, check_catalogue_pages
from tickwright.sources.tables import read_table
from tickwright.workspace import materialize, new_run_folder

EXPLORATION_RULES = (
    Rule("drawdown", -10, 0, "6m"),
    Rule("return", 5, 100, "1m"),
    Rule("Os", 8, 10),
)


def screening_metrics(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Compute return, drawdown, return-to-drawdown ratio and days listed by product and screening period."""
    return screening.compute_quote_metrics(read_quotes(spark, data_dir), as_of)


def screen_products(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """For each stored screen, return the products that satisfy all of its rules."""
    return _get_screen_members(
        spark,
        data_dir,
        _compute_metrics(spark, data_dir, as_of),
        read_table(spark, data_dir, "screen_rules"),
    )


def screened_quotes(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Return the full quote history of each screen's members and write a member count report, including empty screens."""
    members = materialize(screen_products(spark, data_dir, as_of))
    member_counts = screening.count_screen_members(
        members, read_table(spark, data_dir, "screen_rules")
    )
    write_report(
        member_counts, folder or new_run_folder(spark, "screens"), "member_counts"
    )
    quotes = read_quotes(spark, data_dir, members).join(
        members.join(member_counts, "screen"), "symbol"
    )
    return quotes.select("screen", "symbol", "quote_date", "quote", "members")


def ranked_page(
    spark: SparkSession,
    data_dir: str,
    metric: str = "return",
    period: str = "12m",
    descending: bool = True,
    page_size: int = 50,
    page_no: int = 0,
    onwards: bool = True,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Rank each screen's products by a metric and return page `page_no`, plus all later pages if `onwards` is set."""
    metrics = materialize(_compute_metrics(spark, data_dir, as_of))
    members = _get_screen_members(
        spark, data_dir, metrics, read_table(spark, data_dir, "screen_rules")
    )
    ranked_members = screening.rank_members(
        members, metrics, metric, period, descending, page_size
    )
    return screening.select_pages(ranked_members, page_no, onwards).withColumnRenamed(
        "metric_value", f"{metric}_{period}"
    )


def filtered_product_quotes(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = EXPLORATION_RULES,
    as_of: dt.date = AS_OF,
    days: int = 240,
) -> DataFrame:
    """Return the last `days` completed days of quotes for products that satisfy the ad hoc `rules`."""
    metrics = _compute_metrics(
        spark, data_dir, as_of, screening.get_required_history_days(rules)
    )
    members = materialize(
        _get_screen_members(
            spark,
            data_dir,
            metrics,
            screening.create_rules_table(spark, {"exploration": rules}),
        )
    )
    return filter_completed_days(read_quotes(spark, data_dir, members), as_of, days)


def union_screens(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return each product that passes at least one screen, with the list of screens it passes."""
    return screening.list_screens_per_product(screen_products(spark, data_dir, as_of))


def intersect_universe(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the symbols that pass a screen and also appear in the newly fetched catalogue pages."""
    validated_pages = check_catalogue_pages(read_table(spark, data_dir, "api_payloads"))
    listed_products = catalogue_rows(
        validated_pages.report(new_run_folder(spark, "reports"))
    )
    return (
        screen_products(spark, data_dir, as_of)
        .select("symbol")
        .intersect(listed_products.select("symbol"))
    )


def _compute_metrics(
    spark: SparkSession, data_dir: str, as_of: dt.date, days: int | None = None
) -> DataFrame:
    products, scores = (
        read_table(spark, data_dir, name) for name in ("products", "product_scores")
    )
    return screening.compute_all_metrics(
        products,
        scores,
        filter_completed_days(read_quotes(spark, data_dir), as_of, days),
        as_of,
    )


def _get_screen_members(
    spark: SparkSession, data_dir: str, metrics: DataFrame, rules: DataFrame
) -> DataFrame:
    return screening.apply_screens(
        metrics, rules, read_table(spark, data_dir, "products")
    )
