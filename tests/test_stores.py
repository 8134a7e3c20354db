"""Test stored tables and the jobs that maintain them across reruns and interruptions. Payloads are synthetic."""

import datetime as dt
import json
import shutil
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import parse_timestamp, make_payloads, make_ticks
from tests.compare import assert_rows
from tickwright import workspace
from tickwright.jobs import quote_store, snapshots
from tickwright.jobs.bars import BarFolders, build_bars
from tickwright.jobs.orders import apply_order_requests
from tickwright.operators.rows import create_local_dataframe
from tickwright.sinks.bars import BarStore
from tickwright.sinks.snapshots import SnapshotStore
from tickwright.sources.tables import SCHEMAS

KEY_VALUE_SCHEMA = "key int, value string"
MONDAY = dt.date(2021, 6, 21)
TUESDAY = dt.date(2021, 6, 22)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_uri


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch_tables(spark) as materialize:
        (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(file_uri.removeprefix("file://")).exists()
    assert not Path(file_uri.removeprefix("file://")).parent.parent.exists()


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(cluster_session)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_append_preserves_existing_bars_and_keeps_only_common_columns(
    spark, tmp_path, file_format
):
    store = BarStore(str(tmp_path), file_format)
    base_schema = "symbol string, ts timestamp_ntz, close double"
    ts1 = parse_timestamp("0001-01-01")
    ts2 = parse_timestamp("0001-02-01")
    ts3 = parse_timestamp("2021-07-01")
    store.append(
        create_local_dataframe(
            spark,
            f"{base_schema}, spread double",
            [("A", ts1, 1, 0.1), ("A", ts2, 2, 0.1)],
        )
    )
    for _ in range(2):
        store.append(
            create_local_dataframe(
                spark,
                f"{base_schema}, volume long",
                [("A", ts2, 9, 5), ("A", ts3, 3, 5)],
            )
        )
    assert_rows(store.read(spark), [("A", ts1, 1.0), ("A", ts2, 2.0), ("A", ts3, 3.0)])


def test_rerun_with_no_rows_clears_snapshot(spark, tmp_path):
    payload_rows = [(day, f"1973-01-0{day}", "quotes", "[[0,1]]") for day in (1, 2)]
    assert (
        snapshots.save_quote_snapshots(
            make_payloads(spark, payload_rows), ["A"], str(tmp_path)
        ).count()
        == 2
    )
    corrected = make_payloads(
        spark, [payload_rows[1], (3, "1973-01-02 12:00", "quotes", "[]")]
    )
    saved = snapshots.save_quote_snapshots(corrected, ["A"], str(tmp_path))
    assert_rows(saved.select("snapshot_date"), [(dt.date(1973, 1, 1),)])


def test_snapshot_overwrites_only_its_date_partition_and_is_built_once(spark, tmp_path):
    store = SnapshotStore(str(tmp_path), "snapshot_date date, value int")
    store.save(create_local_dataframe(spark, store.schema, [(MONDAY, 1)]))
    assert_rows(
        store.load_or_build(
            spark, TUESDAY, lambda: create_local_dataframe(spark, "value int", [(2,)])
        ),
        [(TUESDAY, 2)],
    )
    store.save(create_local_dataframe(spark, store.schema, [(MONDAY, 3)]))
    assert_rows(store.load_or_build(spark, TUESDAY, pytest.fail), [(TUESDAY, 2)])
    assert_rows(store.load(spark), [(MONDAY, 3), (TUESDAY, 2)])


def test_catalogue_snapshot_is_reused_and_failed_pages_are_reported(
    spark, tmp_path, caplog
):
    def make_page(product_name):
        return json.dumps({"content": [{"productName": product_name}]})

    snapshots.save_catalogue_snapshots(
        make_payloads(spark, [(1, "2021-06-21", "catalogue", make_page("OLD"))]),
        str(tmp_path),
    )
    new_payloads = [
        (2, "2021-06-21", "catalogue", make_page("IGNORED")),
        (3, "2021-06-22", "catalogue", make_page("NEW")),
        (4, "2021-06-22", "catalogue", "{"),
    ]
    saved = snapshots.save_catalogue_snapshots(
        make_payloads(spark, new_payloads), str(tmp_path)
    )
    assert_rows(
        saved.select("snapshot_date", "symbol"), [(MONDAY, "OLD"), (TUESDAY, "NEW")]
    )
    assert "1 catalogue payloads are unusable (payload_id from 4 to 4)" in caplog.text
    assert_rows(
        spark.read.csv(f"{tmp_path}/failed_catalogue_payloads/*", header=True).select(
            "payload_id"
        ),
        [("4",)],
    )


def test_repeated_upsert_leaves_quote_values_unchanged(spark, tmp_path):
    days = [dt.date(1970, 1, day) for day in (1, 2, 3)]
    daily_quotes = create_local_dataframe(
        spark, SCHEMAS["daily_quotes"], [(1, "A", days[0], 1.0), (2, "A", days[1], 2.0)]
    )
    payloads = make_payloads(
        spark,
        [(1, "1970-01-04", "quotes", "[[86400000,20],[172800000,30],[259200000,40]]")],
    )
    for origin in ("inserted", "replaced"):
        quote_store.create_quote_store(daily_quotes, str(tmp_path))
        merged = quote_store.refresh_quote_store(payloads, str(tmp_path)).drop("symbol")
        assert_rows(
            merged,
            [
                (days[0], 1.0, "kept"),
                (days[1], 20.0, "replaced"),
                (days[2], 30.0, origin),
            ],
        )


def test_order_updates_and_cancellations_are_idempotent_on_replay(spark, tmp_path):
    create_request = (1, "01:00", "raise", '{"amount": 200, "quote": 5}')
    update_request = (2, "02:00", "update", '{"amount": 2.675}')

    def apply_requests(*requests):
        return apply_order_requests(
            make_payloads(spark, requests), str(tmp_path)
        ).select("amount", "quote", "updates")

    assert_rows(apply_requests(update_request), [])
    assert_rows(apply_requests(create_request), [(Decimal("2.68"), 5.0, 1)])
    assert_rows(
        apply_requests(create_request, update_request), [(Decimal("2.68"), 5.0, 1)]
    )
    assert_rows(apply_requests((3, "03:00", "cancel", None)), [])
    assert_rows(apply_requests(create_request), [])


def test_build_bars_filters_by_month_writes_audits_and_skips_duplicates(
    spark, tmp_path
):
    times = ["2021-06-01 10:00", "2021-06-01 10:00:02", "2021-07-01"]
    ticks = make_ticks(
        spark, [("2021-05-31", "ASK", 3.0), *[(time, "BID", 1.0) for time in times]]
    )
    for _ in range(2):
        stored = build_bars(
            ticks,
            None,
            ["EURUSD"],
            BarFolders.below(str(tmp_path)),
            str(tmp_path),
            "2021-06",
        )
        expected = [
            ("1h", parse_timestamp("10:00"), 2.0, 2),
            ("1m", parse_timestamp("10:00"), 2.0, 2),
        ]
        assert_rows(stored.select("bar_size", "ts", "close", "volume"), expected)
    assert_rows(
        spark.read.csv(f"{tmp_path}/gaps/*", header=True).select("gaps", "mode_ms"),
        [("1", "2000.0")] * 2,
    )
    assert_rows(
        spark.read.csv(f"{tmp_path}/hourly_spread/*", header=True),
        [("EURUSD", "10", "2.0", "2")] * 2,
    )
