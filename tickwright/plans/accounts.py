"""Queries on investor accounts and their orders."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.jobs.orders import apply_order_requests
from tickwright.operators import accounts, ledger
from tickwright.plans.defaults import read_quotes
from tickwright.sources.orders import validate_orders, parse_orders
from tickwright.sources.tables import read_table
from tickwright.workspace import materialize, new_run_folder


def scan_order_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return submitted orders with their kind, stop-loss and take-profit; report invalid requests in `folder`."""
    requests = validate_orders(read_table(spark, data_dir, "api_payloads"))
    return parse_orders(
        requests.report(folder or new_run_folder(spark, "reports"))
    ).drop("endpoint", "order_type")


def account_ledger(
    spark: SparkSession,
    data_dir: str,
    cost: float = ledger.TRADING_COST,
    fee: float = ledger.PERFORMANCE_FEE,
) -> DataFrame:
    """Replay each account's market orders into daily holdings and profit, net of trading cost and performance fee."""
    return ledger.build_daily_ledger(
        _read_market_orders(spark, data_dir), read_quotes(spark, data_dir), cost, fee
    )


def investor_timing(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """Compare each product's returns over `horizon` quotes before and after buys and sells with its mean return."""
    return ledger.compute_order_timing(
        _read_market_orders(spark, data_dir), read_quotes(spark, data_dir), horizon
    )


def conditional_order_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply raise, update and cancel requests to the stored conditional orders and return the active orders."""
    return apply_order_requests(
        read_table(spark, data_dir, "api_payloads"),
        folder or new_run_folder(spark, "orders"),
    )


def account_records_by_status(
    spark: SparkSession,
    data_dir: str,
    kind: str | None = None,
    account_id: int | None = None,
    record_id: int | None = None,
    symbol: str | None = None,
    status: str | None = None,
    page_no: int | None = None,
    page_size: int = 50,
) -> DataFrame:
    """Return trades, executed orders and conditional orders with a valid status, optionally filtered or paginated."""
    records = read_table(spark, data_dir, "account_records")
    return accounts.select_records(
        records, kind, account_id, record_id, symbol, status, page_no, page_size
    )


def account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current positions and open trades per account and product."""
    return accounts.positions(read_table(spark, data_dir, "account_records"))


def _read_market_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(ledger.filter_market_orders(scan_order_log(spark, data_dir)))
