"""Small edge-case tables: corrupt lines and payloads, non-finite numbers, ties, missing data and unusual names.

All data is synthetic, including the corruption.
"""

import datetime as dt
import json
import random
from decimal import Decimal
from itertools import product
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright.sources.tables import SCHEMAS

EDGE_CASE_NUMBERS = (None, nan, inf, -inf, 0.0, -1.5)
PRODUCTS = [
    *(
        "AXQV.4.1",
        "EKZW.4.12",
        "IJVQ.4.7",
        "axqv.4.1",
        "AXQV.4.1 ",
        "ÄQX.4.1",
        "",
        ".",
        "NODOT",
        "😀.1",
        "Ａ.1",
    ),
    *(f"P{number:03d}.4.1" for number in range(150)),
]
DAY_MS = 86_400_000
FETCH_DAY = dt.datetime(2021, 6, 22, 9)
FETCH_DAY_MS = 1_624_320_000_000


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "fx_ticks": _generate_ticks(rng),
        "fx_instruments": [
            ("EURUSD", 5, ["majors"]),
            ("USDJPY", 3, [None, "majors"]),
            ("eurusd", None, ["majors"]),
            ("€UR USD", 0, ["majors", "majors"]),
            ("XAUUSD", -1, ["Majors"]),
            ("007", 2, ["majors"]),
            ("SILENT", 5, None),
        ],
        "tick_lines": _with_line_ids(rng, _generate_tick_lines(rng)),
        "feed_lines": _with_line_ids(rng, _generate_feed_lines(rng)),
        "products": _generate_products(rng),
        "daily_quotes": _generate_daily_quotes(rng),
        "product_scores": _scores(rng),
        "screen_rules": [
            ("wide", "return", None, nan, "actual"),
            ("Wide", "drawdown", -inf, inf, "1m"),
            ("two on one", "return", -5.0, None, "3m"),
            ("two on one", "return", None, 5.0, "3m"),
            ("two on one", "return", None, 5.0, "3m"),
            ("scores é", "Os", 4.0, 10.0, "actual"),
            ("scores é", "var", nan, 8.0, "actual"),
            ("old", "days_listed", 200.0, None, "actual"),
            ("ratio", "return_drawdown", 0.0, None, "6m"),
            ("swapped", "investors", 9.0, 1.0, "actual"),
            ("unknown", "os", None, None, "actual"),
            ("wrong period", "Pf", None, None, "6m"),
        ],
        "market_volatility": 2
        * [(day, _maybe_edge_case(rng, rng.random())) for day in _make_dates(200)[::2]],
        "api_payloads": _generate_payloads(rng),
        "quote_messages": _generate_messages(rng),
        "account_records": _generate_account_records(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_edge_case(
    rng: random.Random, value: float, probability: float = 0.1
) -> float | None:
    return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < probability else value


def _make_dates(count: int) -> list[dt.date]:
    return [
        dt.date(2021, 6, 23) - dt.timedelta(days=days_ago)
        for days_ago in reversed(range(count))
    ]


def _with_seq(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [
        (seq, *row)
        for seq, row in zip(
            rng.sample(range(-len(rows), 9 * len(rows)), len(rows)), rows
        )
    ]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 5)


def _with_line_ids(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    return [
        (line_id, *line)
        for line_id, line in zip(rng.sample(range(-(10**6), 10**6), len(lines)), lines)
    ]


def _generate_ticks(rng: random.Random) -> list[tuple]:
    boundaries = [
        dt.datetime(2021, month, day, hour)
        for month, day, hour in [
            (5, 28, 22),
            (5, 28, 23),
            (5, 30, 21),
            (5, 30, 22),
            (6, 1, 0),
            (6, 15, 0),
            (6, 22, 0),
        ]
    ]
    base_times_by_symbol = dict.fromkeys(
        ["EURUSD", "USDJPY", "eurusd", "€UR USD", "XAUUSD", ""], boundaries
    )
    base_times_by_symbol["EPOCH"] = [dt.datetime(1970, 1, 1)]
    base_times_by_symbol["CLOCK CHANGE"] = [
        dt.datetime(2021, 3, 14, hour) for hour in (2, 3, 7)
    ]
    rows = [("ONE SIDE", "BID", boundaries[0], 1.0, 1.0, boundaries[0])]
    for symbol, base_times in base_times_by_symbol.items():
        for _ in range(200):
            offset = rng.randint(-3, 3) * rng.choice(
                [1, 1_000, 10**6, 10**7, 6 * 10**7, 2 * 10**9]
            )
            price, size = (
                _maybe_edge_case(rng, value, 0.3)
                for value in (rng.randint(110_000, 110_050) / 1e5, 1e5)
            )
            side = rng.choice(["BID", "ASK", "BID", "ASK", "bid", "ASK "])
            ts = rng.choice(base_times) + dt.timedelta(microseconds=offset)
            rows.append(
                (
                    symbol,
                    side,
                    ts,
                    price,
                    size,
                    dt.datetime(2021, 6, 10, rng.randint(10, 13)),
                )
            )
    return _with_seq(rng, rows)


def _maybe_corrupt_line(rng: random.Random, fields: list[str]) -> str | None:
    replacements = [
        "5.",
        "-.5",
        "+5e3",
        "1e999",
        "NaN",
        "n/a",
        "",
        " 5",
        "5d",
        "0x1p3",
        "٥",
        "-",
        ".",
        "-0",
    ]
    line = ",".join(fields)
    field_index = rng.randrange(len(fields))
    mutated_line = ",".join(
        [*fields[:field_index], rng.choice(replacements), *fields[field_index + 1 :]]
    )
    corrupt_lines = [
        None,
        "",
        " \r",
        "ééééé",
        f"{line}\r",
        f"\v\t{line} \f",
        f"{line}\u00a0",
        f"{line}\u2028",
        f"{line},1",
    ]
    return rng.choice(
        [
            *corrupt_lines,
            line[: rng.randrange(len(line))],
            line[1:],
            *[mutated_line] * 6,
            *[line] * 20,
        ]
    )


def _generate_tick_lines(rng: random.Random) -> list[tuple]:
    lines = []
    hours = [
        ("2021-06-18", 22),
        ("2021-06-18", 23),
        ("2021-06-20", 21),
        ("2021-06-21", 2),
        ("2021-05-31", 20),
    ]
    hours += [
        ("2021-06-21", 10),
        ("2021-06-22", 2),
        ("2021-02-30", 2),
        ("2021-06-21", 24),
    ]
    for symbol, side, (day, hour) in product(
        ["EURUSD", "€UR USD", "007", "A_B-C"], ["BID", "ASK", "bid"], hours
    ):
        log_path = f"{symbol}/{symbol}_{side}_{day}_{hour:02d}.log.gz"
        csv_path = f"{symbol}/{symbol}-{side}-{day}-{hour}.csv"
        for _ in range(rng.choice([0, 8, 8, 8])):
            fields = [
                str(FETCH_DAY_MS + rng.randrange(9)),
                f"1.1{rng.randrange(99)}",
                "100",
            ]
            lines.append(
                (
                    rng.choice(
                        [
                            *[log_path] * 12,
                            f"{log_path}.tmp",
                            f"X{log_path}",
                            f"{log_path}\n",
                        ]
                    ),
                    _maybe_corrupt_line(rng, fields),
                )
            )
        for _ in range(rng.choice([0, 10])):
            minute = rng.choice(["00", "01", "59", "60"])
            fraction = rng.choice(["", "", ".178000", ".178"])
            timestamp = f"{day} {rng.choice([hour, 2]):02d}:{minute}:02{fraction}+00:00"
            fields = [timestamp, f"1.1{rng.randrange(99)}", "1.0"]
            lines += [
                (csv_path, _maybe_corrupt_line(rng, fields)),
                (csv_path, ",ask,size"),
            ]
    return lines


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    def random_number() -> str:
        return str(rng.randint(-9, 9) / 4)

    lists = [
        "[1.5,2]",
        "[]",
        " [ 1 , -2e-1 ]",
        "[1,]",
        "[null]",
        "[.5]",
        "[01]",
        "[NaN]",
        "[[1]]",
        '["1"]',
        "[1]x",
    ]
    nested_lists = ["[['a',2],['b,]',3]]", "[[],[1]]", "[1,[true,null]]", "['\\n']"]
    nested_lists += ["[[[1]]]", "[{}]", "x[1]", "[1],[2]", "]1["]
    field_generators = {
        "AVG_LEVERAGE": lambda: [
            rng.choice(["3", "007", "1234567890"]),
            rng.choice(lists),
        ],
        "ORDER_DIVERGENCE": lambda: [
            rng.choice(["EURUSD", "eurusd", " ", "", "é"]),
            random_number(),
            random_number(),
            random_number(),
        ],
        "RETURN_DIVERGENCE": lambda: [random_number(), random_number()],
        "MONTHLY_DIVERGENCE": lambda: [random_number(), random_number()],
        "DAILY_FIXED_DIVERGENCE": lambda: [random_number()],
        "DAILY_REAL_DIVERGENCE": lambda: [random_number()],
        "order_divergence": lambda: [
            "EURUSD",
            random_number(),
            random_number(),
            random_number(),
        ],
        "old/ORDER_DIVERGENCE": lambda: [
            "EURUSD",
            random_number(),
            random_number(),
            random_number(),
        ],
        "EXPOSURE": lambda: [
            rng.choice(lists + nested_lists),
            *rng.choice([[], ["open"], ["", ""]]),
        ],
        **{
            f"quotes/2021-05/@.{name}.csv.gz": lambda: [random_number()]
            for name in ("4.1_2021-05-30", "4.1_2021-05-31")
        },
        **{
            f"quotes/2021-05/@.{name}_2021-05-30.csv.gz": lambda: [random_number()]
            for name in ("4.12", "4x1", "5.4.1")
        },
    }
    timestamps = [
        str(1_622_419_200_000 + offset)
        for offset in (-1, 0, 59_999, 60_000, DAY_MS - 1, DAY_MS)
    ]
    return [("AXQV/EXPOSURE", "[1,2],end"), ("AXQV/EXPOSURE", ",[]")] + [
        (
            f"{ticker}/{feed.replace('@', ticker)}",
            _maybe_corrupt_line(rng, [rng.choice(timestamps), *generate_fields()]),
        )
        for ticker, (feed, generate_fields), _ in product(
            ["AXQV", "axqv", "É X"], field_generators.items(), range(40)
        )
    ]


def _generate_products(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        0,
        1_617_235_200_000,
        1_617_235_200_001,
        2**63 - 1,
        -(2**63),
        253_402_300_799_999,
    ]
    rows = [
        (
            symbol,
            rng.choice([*["ACTIVE"] * 20, "DELETED", "DELETED", "active", None]),
            *rng.choices(timestamps, k=2),
            *rng.choices([None, 0, 5], k=2),
            *(_maybe_edge_case(rng, float(rng.randint(6, 9))) for _ in range(4)),
        )
        for symbol in PRODUCTS[:-5]
    ]
    return _with_duplicates(rng, rows)


def _generate_daily_quotes(rng: random.Random) -> list[tuple]:
    rows = [("ONE DAY", dt.date(2021, 6, 1), 100.0)]
    rows += [("OLD", dt.date(2013, 12, 31), 1.0), ("OLD", dt.date(2014, 1, 31), 2.0)]
    for index, symbol in enumerate(PRODUCTS):
        quote, steps = (
            (1.0, [-0.125, 0, 0.125])
            if index == 4
            else (100.0, [-1, -0.5, 0, 0.5, 1, 1, 1])
        )
        for day in _make_dates(400 if index < 12 else rng.randint(110, 130))[
            : rng.choice([None, None, None, -20])
        ]:
            if not (index % 9 == 2 and day.month < 6):
                quote += rng.choice(steps)
            if (
                rng.random() < 0.97
                and day != dt.date(2021, 5, 3)
                and (day.weekday() < 5 or index % 3 == 0)
            ):
                rows += [
                    (symbol, day, _maybe_edge_case(rng, quote, 0.02))
                    for _ in range(rng.choice([1] * 9 + [3]))
                ]
    return _with_seq(rng, rows)


def _scores(rng: random.Random) -> list[tuple]:
    close_times = [
        dt.datetime(2020, 11, 30, 21),
        dt.datetime(2021, 4, 30, 21),
        dt.datetime(2021, 6, 22),
    ]
    rows = []
    for symbol in PRODUCTS * 3:
        close_time = rng.choice(close_times)
        scores = [_maybe_edge_case(rng, float(rng.randint(5, 10))) for _ in range(14)]
        rows.append((symbol, close_time, *scores, None, None))
    return _with_seq(rng, rows)


def _generate_payloads(rng: random.Random) -> list[tuple]:
    def generate_quotes() -> list:
        day_offsets = rng.choices(
            [-1, 0, 1, 2, 30, 749, 750, 1250, 1251], k=rng.randint(0, 5)
        )
        values = [None, 7, 1e-7, -2.5]
        pairs = [
            [FETCH_DAY_MS - days_ago * DAY_MS + rng.choice([0, 1]), rng.choice(values)]
            for days_ago in day_offsets
        ]
        return pairs + rng.choice(
            [
                *[[]] * 14,
                [[1.5, 1]],
                [[1, "1"]],
                [[1]],
                [[1, 2, 3]],
                [None],
                [[None, 1]],
            ]
        )

    def generate_scores() -> list:
        return [
            [
                rng.choice([0, 0, FETCH_DAY_MS, None]),
                rng.choice([1.5, 2, None, "3"]),
                scores,
                None,
                FETCH_DAY_MS,
            ]
            for scores in rng.choices(
                [[1.5] * 13, [None, *range(12)], [1] * 12, [True] * 13, None], k=5
            )
        ] + rng.choice([[], [None], [{}], [[1]]])

    def generate_candles() -> dict:
        entries = [
            {"timestamp": 1_624_318_320, "candle": {"open": 1, "close": 2.5}},
            {"candle": None},
            {},
            None,
        ]
        return {
            "candles": rng.choice(
                [rng.choices(entries, k=3), rng.choices(entries, k=3), [], None, {}]
            )
        }

    def generate_catalogue_page() -> dict:
        product_entry = {
            "productName": rng.choice(PRODUCTS),
            "status": "ACTIVE",
            "migrationDate": -1,
        }
        entries = [product_entry, {"status": None}, None]
        return {
            "content": rng.choice(
                [rng.choices(entries, k=3), rng.choices(entries, k=3), [], "[]"]
            )
        }

    def generate_order() -> dict:
        numbers = [200, 0.125, 2.675, -0.005, "5", None, True, [1]]
        fields = {
            "amount": rng.choice([*numbers, 1e30]),
            "quote": rng.choice(numbers),
            "productName": rng.choice(PRODUCTS[:8]),
            "side": rng.choice(["BUY", "BUY", "SELL", "buy"]),
            "type": rng.choice(["LESS_THAN_EQUAL", "GREATER_THAN_EQUAL", "EQUAL"]),
            "thresholdParameters": rng.choice(
                [{"quoteStopLoss": rng.choice(numbers), "quoteTakeProfit": 9}, 1]
            ),
            "Amount": 1,
        }
        return dict(rng.sample(sorted(fields.items()), rng.randint(3, 7)))

    generators = {
        "quotes": generate_quotes,
        "Quotes": generate_quotes,
        "scores": generate_scores,
        "candles": generate_candles,
        "catalogue": generate_catalogue_page,
    }
    rows = []
    for endpoint in [
        *generators,
        "quotes",
        "buy",
        "sell",
        "raise",
        "raise",
        "update",
        "update",
        "cancel",
    ] * 60:
        text = json.dumps(
            generators.get(endpoint, generate_order)(), indent=rng.choice([None, 1])
        )
        body = rng.choice(
            [
                *[text] * 25,
                None,
                "",
                "null",
                "[]",
                text[:-1],
                f"{text}]",
                f"{text} x",
                f"{text},{text}",
            ]
        )
        logged_at = FETCH_DAY + dt.timedelta(hours=rng.choice([0, 1, 2, 24]))
        symbol = rng.choice([*PRODUCTS[:8], "UNLISTED", None])
        ids = rng.choices([None, *range(7)], k=2)
        rows.append((logged_at, endpoint, symbol, rng.choice(["1m", None]), *ids, body))
    return _with_duplicates(rng, _with_seq(rng, rows))


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        seconds = 20 * rng.randrange(90)
        millis = (
            FETCH_DAY_MS
            + 1_000 * seconds
            - rng.choice([0, 0, 0, 5_000, 600_000, 600_001, -DAY_MS])
        )
        fields = {
            "productName": rng.choice([*["AXQV.4.1"] * 9, *PRODUCTS[:8], 5, None]),
            "quote": rng.choice([*range(9), 100.25, -1e-3, "7", None, True]),
            "timestamp": rng.choice(
                [*[millis] * 16, str(millis), millis // 10, millis + 0.5, -millis]
            ),
        }
        text = json.dumps(fields)
        message = rng.choice(
            [
                *[text] * 30,
                None,
                "",
                text[:-1],
                f"{text}x",
                f"[{text}]",
                text.replace('"', "'"),
            ]
        )
        rows.append((dt.datetime(2021, 6, 22) + dt.timedelta(seconds=seconds), message))
    return _with_duplicates(rng, _with_seq(rng, rows))


def _generate_account_records(rng: random.Random) -> list[tuple]:
    kinds = [
        "account",
        "position",
        "position",
        "trade",
        "trade",
        "order",
        "conditional_order",
        "Position",
    ]
    statuses = [
        "open",
        "open",
        "closed",
        "executed",
        "pending",
        "deleted",
        "OPEN",
        " open",
        None,
    ]
    symbols = [*PRODUCTS[:14], "UNQUOTED", None]
    amounts = [None, Decimal("0.01"), Decimal("9999999999999999.99")]
    rows = [
        (
            rng.randrange(-1, 12),
            *(
                rng.choice(values)
                for values in (kinds, range(4), symbols, statuses, amounts)
            ),
        )
        for _ in range(300)
    ]
    rows += [
        (20, "position", 1, "ONE DAY", None, None),
        (21, "position", 1, "OLD", None, None),
    ]
    return _with_duplicates(
        rng, _with_seq(rng, [*rows, (21, "position", 2, "ONE DAY", None, None)])
    )
