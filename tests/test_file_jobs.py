"""Tests for jobs that read files from disk. All files are synthetic, including the corrupt ones."""

import datetime as dt
import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import parse_timestamp, make_lines, write_files
from tests.compare import assert_rows, count_listed_files
from tickwright.jobs.tick_ingest import TickStore
from tickwright.plans import files
from tickwright.sources.feeds import split_nested_records
from tickwright.sources.lines import FileSelector, with_line_numbers, read_file_lines
from tickwright.sources.ticks import TickFileFilter, select_tick_files
from tickwright.sources.volatility import read_volatility_csv

JUNE_1 = dt.date(2021, 6, 1)
JUNE_30 = dt.date(2021, 6, 30)
TICK = "1622505600000,1.5,100"
BID_LOG = "EURUSD/EURUSD_BID_2021-06-01_00.log.gz"
ASK_LOG = "EURUSD/EURUSD_ASK_2021-06-01_00.log.gz"


def test_preserves_line_order_and_relative_paths_with_special_characters(
    spark, tmp_path
):
    contents = {"A B/x+y%20[1].gz": ["first\r", "", "third"], "C/plain": ["é"]}
    root = write_files(tmp_path / "raw {files} 100%", contents)
    expected = [
        (path, line_no, line)
        for path, lines in contents.items()
        for line_no, line in enumerate(lines, 1)
    ]
    for lines in (
        FileSelector(root).lines(spark),
        read_file_lines(spark, root, list(contents)),
    ):
        assert_rows(
            with_line_numbers(lines).select("file_path", "line_no", "line_text"),
            expected,
        )


def test_reads_logs_with_custom_delimiter_and_extension(spark, tmp_path):
    lines = ["short", TICK.replace(",", "|"), TICK]
    root = write_files(tmp_path, {"X/X_ASK_2021-06-01_02.txt": lines, BID_LOG: [TICK]})
    ticks = files.read_tick_log_files(
        spark, root, hour=2, delimiter="|", extension=".txt"
    )
    assert_rows(
        ticks.select("line_no", "is_valid", "price"), [(2, True, 1.5), (3, False, None)]
    )


def test_request_lists_only_symbol_directory_and_reads_only_matching_files(
    spark, tmp_path
):
    other_symbol_logs = [
        f"OTHER/OTHER_BID_2021-06-01_{hour:02d}.log.gz" for hour in range(20)
    ]
    root = write_files(
        tmp_path,
        dict.fromkeys(
            [BID_LOG, BID_LOG.replace("_00", "_01"), *other_symbol_logs], [TICK]
        ),
    )
    listed_before = count_listed_files(spark)
    ticks = files.read_tick_log_files(spark, root, "EURUSD", "2021-06", 0)
    assert count_listed_files(spark) - listed_before == 2
    assert [path.endswith(BID_LOG) for path in ticks.inputFiles()] == [True]


def test_strict_mode_fails_on_an_invalid_line(spark, tmp_path):
    root = write_files(tmp_path, {BID_LOG: [TICK, "1622505600000,n/a,100"]})
    with pytest.raises(
        SparkRuntimeException, match=f"Invalid tick in {BID_LOG}, line 2"
    ):
        files.read_tick_log_files(spark, root, strict=True).count()


def test_request_without_matching_files_is_logged(spark, caplog):
    lines = make_lines(
        spark,
        {"A/A_BID_2021-06-02_20.log.gz": [None], "A/A-ASK-2021-06-20-2.csv": ["", ""]},
    )
    selected = select_tick_files(
        lines, {"two": TickFileFilter(hour=2), "july": TickFileFilter("2021-07")}
    )
    assert_rows(selected.select("request", "side", "line_count"), [("two", "ASK", 2)])
    assert "No tick file for request july" in caplog.text


def test_ingest_skips_market_closed_stored_and_already_loaded_hours(
    spark, tmp_path, caplog
):
    raw_dir = tmp_path / "raw"
    store_dir = str(tmp_path / "store")
    skipped_logs = [
        "EURUSD/EURUSD_BID_2021-06-05_12.log.gz",
        "EURUSD/EURUSD_BID_2021-06-02_03.log.gz",
        "X/X_BID_2021-06-01_00.log.gz",
    ]
    stored_csv_files = [
        "EURUSD/EURUSD-BID-2021-06-02-3.csv",
        "EURUSD/EURUSD-ASK-2021-06-02-3.csv",
    ]
    write_files(
        raw_dir,
        {
            BID_LOG: [TICK, "cut", TICK],
            **dict.fromkeys(skipped_logs + stored_csv_files, [TICK]),
        },
    )

    def ingest():
        return files.ingest_tick_files(
            spark, str(raw_dir), JUNE_1, JUNE_30, store_dir, ["EURUSD"]
        ).select("side", "line_no")

    assert_rows(ingest(), [("BID", 1), ("BID", 3)])
    assert (tmp_path / "store/ticks/symbol=EURUSD/file_date=2021-06-01").is_dir()
    assert_rows(TickStore(store_dir).rejected_lines.read(spark), [(BID_LOG, 2, "cut")])
    assert "1 log lines are not ticks" in caplog.text

    # Corrupt an already loaded log so that the run fails if it is read again.
    (raw_dir / BID_LOG).write_bytes(b"not gzip")
    write_files(raw_dir, {ASK_LOG: [TICK]})
    for _ in range(2):
        assert_rows(ingest(), [("ASK", 1), ("BID", 1), ("BID", 3)])


def test_csv_reader_filters_by_hour_and_parses_side_from_path(spark, tmp_path, caplog):
    lines = [",ask,size", "2021-06-01 02:00:07.097000+00:00,1.5,750000.0"]
    root = write_files(
        tmp_path,
        {"X/X-BID-2021-06-01-2.csv": lines, "X/X-BID-2021-06-01-20.csv": lines},
    )
    expected = [
        ("X", "BID", JUNE_1, 2, parse_timestamp("02:00:07.097"), 1.5, 750_000.0)
    ]
    assert_rows(files.read_tick_csv_files(spark, root, "X", "2021-06-", 2), expected)
    assert_rows(files.read_tick_csv_files(spark, root, "Y"), [])
    assert "No file to read" in caplog.text


def test_csv_ticks_to_bars_is_idempotent(spark, tmp_path, caplog):
    contents = {
        "007/007-BID-2021-06-01-0.csv": [
            ",ask,size",
            "2021-06-01 00:00:01+00:00,1.0,5.0",
        ],
        "007/007-ASK-2021-06-01-0.csv": [
            ",ask,size",
            "2021-06-01 00:01:02.500000+00:00,2.0,5.0",
        ],
        "LONE/LONE-ASK-2021-06-01-0.csv": [
            ",ask,size",
            "2021-06-01 00:00:01+00:00,1.0,5.0",
        ],
    }
    root = write_files(tmp_path / "raw", contents)
    for _ in range(2):
        stored_bars = files.tick_csv_files_to_bars(
            spark, root, str(tmp_path / "minute"), str(tmp_path / "hour")
        )
        expected = [
            ("007", "1h", parse_timestamp("00:00"), 1.5),
            ("007", "1m", parse_timestamp("00:01"), 1.5),
        ]
        assert_rows(stored_bars.select("symbol", "bar_size", "ts", "close"), expected)
    (minute_file,) = (tmp_path / "minute/symbol=007").glob("*.csv")
    assert minute_file.read_text().startswith(
        "ts,open,high,low,close,spread,volume\n2021-06-01 00:01:00"
    )
    assert "1 symbols lack a side" in caplog.text


def test_archive_reader_filters_by_suffix_and_month_and_tolerates_corrupt_files(
    spark, tmp_path
):
    contents = {
        "A/quotes/2021-05/A.4.1_2021-05-03.csv.gz": [
            "timestamp,quote",
            "1620000000000,0",
        ],
        "A/quotes/2021-06/A.4.1_2021-06-01.csv.gz": [
            "timestamp,quote",
            "1622505600000,1",
        ],
        "A/quotes/2021-06/A.4.12_2021-06-01.csv.gz": [
            "timestamp,quote",
            "1622505600000,2",
        ],
    }
    root = write_files(tmp_path, contents)
    (tmp_path / "A/quotes/2021-06/A.4.1_2021-06-02.csv.gz").write_bytes(b"not gzip")
    truncated_file = tmp_path / "A/quotes/2021-05/A.4.1_2021-05-04.csv.gz"
    truncated_file.write_bytes(gzip.compress(b"timestamp,quote\n")[:-6])
    assert_rows(
        files.read_quote_archive_files(spark, root, folder=f"{root}/reports").select(
            "quote"
        ),
        [(0.0,), (1.0,)],
    )
    corrupt_files = spark.read.csv(
        f"{root}/reports/damaged_files/*", header=True
    ).select("file_path")
    assert_rows(
        corrupt_files,
        [
            ("A/quotes/2021-05/A.4.1_2021-05-04.csv.gz",),
            ("A/quotes/2021-06/A.4.1_2021-06-02.csv.gz",),
        ],
    )
    june_quotes = files.read_quote_archive_files(
        spark, root, year=2021, month=6, ticker="a"
    )
    assert_rows(june_quotes, [("A", "2021-06", parse_timestamp("00:00"), 1.0)])


@pytest.mark.parametrize(
    ("year", "month"), [(2010, 5), (2021, 0), (2021, 13), (2021, None)]
)
def test_rejects_invalid_archive_month(spark, tmp_path, year, month):
    with pytest.raises(ValueError, match="Give a year"):
        files.read_quote_archive_files(spark, str(tmp_path), year=year, month=month)


def test_feed_load_writes_typed_tables_idempotently_and_ignores_argument_case(
    spark, tmp_path
):
    leverage_lines = [
        "1622505600000,3,[0.5,0.9]",
        "",
        "1622505600000,x,[]",
        "1622505600000,3,[0.5,",
    ]
    root = write_files(
        tmp_path / "raw",
        {"AB/AVG_LEVERAGE": leverage_lines, "CD/AVG_LEVERAGE": leverage_lines},
    )
    initial_root = write_files(
        tmp_path / "earlier", {"AB/AVG_LEVERAGE": leverage_lines[:1]}
    )
    for source in (initial_root, root, root):
        load_summary = files.load_feed_files(
            spark, source, str(tmp_path / "out"), ["avg_Leverage"], ["ab"]
        )
    assert_rows(
        load_summary,
        [
            (
                "AB",
                "AVG_LEVERAGE",
                2,
                1,
                1,
                parse_timestamp("00:00"),
                parse_timestamp("00:00"),
            )
        ],
    )
    leverage_df = spark.read.parquet(str(tmp_path / "out/avg_leverage"))
    assert_rows(
        leverage_df,
        [
            ("AB", parse_timestamp("00:00"), None, []),
            ("AB", parse_timestamp("00:00"), 3, [0.5, 0.9]),
        ],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/rejected_lines")).select("line_text"),
        [(leverage_lines[3],)],
    )
    with pytest.raises(ValueError, match="Unknown feed"):
        files.load_feed_files(spark, root, str(tmp_path / "other"), ["leverage"])


def test_list_of_any_length_is_parsed_as_one_field(spark):
    long_list = f"[{','.join(['1.25'] * 100_000)}]"
    lines = make_lines(
        spark, {"A/FEED": ["1,[['a',2],['b',3]],x", "1,,2", "1,x[2]", long_list]}
    )
    expected = [
        (1, ["1", '[["a",2],["b",3]]', "x"], 4),
        (2, ["1", "", "2"], None),
        (3, None, None),
        (4, [long_list], 100_000),
    ]
    assert_rows(split_nested_records(lines).drop("file_path"), expected)


def test_volatility_csv_reader_selects_portfolio_column(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "volatility.csv": [
                ",vol_eur,vol_portfolio",
                "2021-06-01,9,0.25",
                "2021-06-30,9,",
            ]
        },
    )
    assert_rows(
        read_volatility_csv(spark, str(tmp_path / "volatility.csv")),
        [(JUNE_1, 0.25), (JUNE_30, None)],
    )
