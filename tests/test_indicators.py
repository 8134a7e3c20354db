"""Test built-in indicators against textbook formulas in pandas, and custom indicators against plain loops."""

import datetime as dt
from itertools import accumulate, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.builders import parse_timestamp, make_quotes, random_walk, weekday
from tests.compare import assert_rows
from tickwright.indicators.custom import CustomIndicator, longest_slump, apply_indicator

BAR_SCHEMA = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long"


def random_bars(symbol, length, seed):
    rng, rows = np.random.default_rng(seed), []
    for hour, (open_, close) in enumerate(pairwise(random_walk(length + 1, seed))):
        high = max(open_, close) + rng.random()
        low = min(open_, close) - rng.random()
        rows.append(
            (
                symbol,
                parse_timestamp("00:00") + dt.timedelta(hours=hour),
                open_,
                high,
                low,
                close,
                1 + hour % 7,
            )
        )
    return rows


def ema(values, period, alpha=None):
    non_null = values.dropna()
    seeded = pd.concat(
        [non_null.iloc[:period].rolling(period).mean(), non_null.iloc[period:]]
    )
    return (
        seeded.ewm(alpha=alpha or 2 / (period + 1), adjust=False)
        .mean()
        .reindex(values.index)
    )


def weighted_moving_average(values, weights):
    return values.rolling(len(weights)).apply(
        lambda window: np.average(window, weights=weights), raw=True
    )


def stochastic(value, high, low, period):
    return (
        100
        * (value - low.rolling(period).min())
        / (high.rolling(period).max() - low.rolling(period).min())
    )


def kama(close):
    efficiency_ratio = close.diff(30).abs() / close.diff().abs().rolling(30).sum()
    smoothing = (efficiency_ratio * (2 / 3 - 2 / 31) + 2 / 31) ** 2
    result = close.copy()
    for i in range(30, len(close)):
        result[i] = result[i - 1] + smoothing[i] * (close[i] - result[i - 1])
    return result.where(close.index >= 30)


def parabolic_sar(bars):
    is_uptrend = len(bars) > 1 and bars.close[1] >= bars.close[0]
    extreme_point, sar = (
        (bars.high[0], bars.low[0]) if is_uptrend else (bars.low[0], bars.high[0])
    )
    acceleration, sar_values = 0.02, [np.nan]
    for prev_bar, bar in pairwise(bars.itertuples()):
        if is_uptrend and bar.low < sar:
            is_uptrend = False
            sar = max(extreme_point, bar.high)
            extreme_point = bar.low
            acceleration = 0.02
        elif not is_uptrend and bar.high > sar:
            is_uptrend = True
            sar = min(extreme_point, bar.low)
            extreme_point = bar.high
            acceleration = 0.02
        elif bar.high > extreme_point if is_uptrend else bar.low < extreme_point:
            extreme_point = bar.high if is_uptrend else bar.low
            acceleration = min(acceleration + 0.02, 0.2)
        sar_values.append(sar if is_uptrend else -sar)
        sar += acceleration * (extreme_point - sar)
        sar = (
            min(sar, bar.low, prev_bar.low)
            if is_uptrend
            else max(sar, bar.high, prev_bar.high)
        )
    return sar_values


def reference_indicators(bars):
    """Add the expected columns for every built-in indicator, using default parameters."""
    high = bars.high
    low = bars.low
    close = bars.close
    prev_close = bars.close.shift()
    sma = close.rolling(20).mean()
    std = close.rolling(20).std(ddof=0)
    typical_price = (high + low + close) / 3
    ema20, ema5, ema30 = (
        list(accumulate([period] * 6, ema, initial=close)) for period in (20, 5, 30)
    )
    true_low = np.minimum(low, prev_close)
    true_range = np.maximum(high, prev_close) - true_low
    macd_line = ema(close, 12) - ema(close, 26)
    gain, loss = (
        ema(change.clip(lower=0), 14, 1 / 14)
        for change in (close.diff(), -close.diff())
    )
    rsi = 100 - 100 / (1 + gain / loss)
    atr = ema(true_range, 14, 1 / 14)
    moves = [(high.diff(), -low.diff()), (-low.diff(), high.diff())]
    plus_dm, minus_dm = (
        ema(move.mask((move <= opposite) | (move < 0), 0), 14, 1 / 14)
        for move, opposite in moves
    )
    dx = 100 * (plus_dm - minus_dm).abs() / (plus_dm + minus_dm)
    adx = ema(dx, 14, 1 / 14)
    fast_k = stochastic(close, high, low, 5)
    money_flow = typical_price * bars.volume
    aroon_up, aroon_down = (
        100 * prices.rolling(15).apply(np.argmax, raw=True) / 14
        for prices in (high, -low)
    )
    pressure_ratios = [
        (close - true_low).rolling(n).sum() / true_range.rolling(n).sum()
        for n in (7, 14, 28)
    ]
    inflow, outflow = (
        money_flow.where(sign * typical_price.diff() > 0, 0).iloc[1:].rolling(14).sum()
        for sign in (1, -1)
    )
    mean_deviation = typical_price.rolling(14).apply(
        lambda window: np.abs(window - window.mean()).mean(), raw=True
    )
    sma_macd_line = close.rolling(12).mean() - close.rolling(26).mean()
    columns = {
        "sma_20": sma,
        "ma_20": sma,
        "wma_20": weighted_moving_average(close, range(1, 21)),
        "trima_20": weighted_moving_average(close, [*range(1, 11), *range(10, 0, -1)]),
        "bbands_20_2_upper": sma + 2 * std,
        "bbands_20_2_middle": sma,
        "bbands_20_2_lower": sma - 2 * std,
        "midpoint_14": (close.rolling(14).max() + close.rolling(14).min()) / 2,
        "midprice_14": (high.rolling(14).max() + low.rolling(14).min()) / 2,
        "mom_10": close.diff(10),
        "rocp_10": close.pct_change(10),
        "roc_10": 100 * close.pct_change(10),
        "rocr_10": close / close.shift(10),
        "rocr100_10": 100 * close / close.shift(10),
        "stochf_5_3_k": fast_k,
        "stochf_5_3_d": fast_k.rolling(3).mean(),
        "stoch_5_3_3_k": fast_k.rolling(3).mean(),
        "stoch_5_3_3_d": weighted_moving_average(fast_k, [1, 2, 3, 2, 1]),
        "willr_14": stochastic(close, high, low, 14) - 100,
        "aroon_14_up": aroon_up,
        "aroon_14_down": aroon_down,
        "aroonosc_14": aroon_up - aroon_down,
        "cci_14": (typical_price - typical_price.rolling(14).mean())
        / (0.015 * mean_deviation),
        "ultosc_7_14_28": 100
        * (4 * pressure_ratios[0] + 2 * pressure_ratios[1] + pressure_ratios[2])
        / 7,
        "mfi_14": 100 - 100 / (1 + inflow / outflow),
        "bop": (close - bars.open) / (high - low),
        "ema_20": ema20[1],
        "dema_20": 2 * ema20[1] - ema20[2],
        "tema_20": 3 * ema20[1] - 3 * ema20[2] + ema20[3],
        "t3_5_0p7": -0.343 * ema5[6]
        + 2.499 * ema5[5]
        - 6.069 * ema5[4]
        + 4.913 * ema5[3],
        "kama_30_2_30": kama(close),
        "trix_30": 100 * (ema30[3] / ema30[3].shift() - 1),
        "apo_12_26": macd_line,
        "ppo_12_26": 100 * macd_line / ema(close, 26),
        "macd_12_26_9_line": macd_line,
        "macd_12_26_9_signal": ema(macd_line, 9),
        "macd_12_26_9_histogram": macd_line - ema(macd_line, 9),
        "rsi_14": rsi,
        "cmo_14": 100 * (gain - loss) / (gain + loss),
        "atr_14": atr,
        "stochrsi_14_5_3_k": stochastic(rsi, rsi, rsi, 5),
        "stochrsi_14_5_3_d": stochastic(rsi, rsi, rsi, 5).rolling(3).mean(),
        "plus_dm_14": 14 * plus_dm,
        "minus_dm_14": 14 * minus_dm,
        "plus_di_14": 100 * plus_dm / atr,
        "minus_di_14": 100 * minus_dm / atr,
        "dx_14": dx,
        "adx_14": adx,
        "adxr_14": (adx + adx.shift(13)) / 2,
        "sar_0p02_0p2": np.abs(parabolic_sar(bars)),
        "sarext_0_0_0p02_0p02_0p2_0p02_0p02_0p2": parabolic_sar(bars),
        "mavp_2_30": close.rolling(30, min_periods=2).mean(),
        "macdext_12_26_9_line": sma_macd_line,
        "macdext_12_26_9_signal": sma_macd_line.rolling(9).mean(),
        "macdext_12_26_9_histogram": sma_macd_line - sma_macd_line.rolling(9).mean(),
    }
    return bars.assign(**columns)


@pytest.mark.parametrize("vectorised", [True, False])
def test_custom_indicator_runs_on_full_history_and_rolling_windows(spark, vectorised):
    def reference_slump(values, peak_ratio):
        below_threshold = [
            value < peak_ratio * peak
            for value, peak in zip(values, accumulate(values, max))
        ]
        return float(
            max(
                (
                    len(list(run))
                    for is_below, run in groupby(below_threshold)
                    if is_below
                ),
                default=0,
            )
        )

    series = {"LONG": random_walk(90, 6), "ONE": [5.0], "SHORT": random_walk(29, 7)}
    expected = []
    for symbol, quotes in series.items():
        expected.append(
            (symbol, "once", weekday(len(quotes) - 1), reference_slump(quotes, 0.98))
        )
        for day in range(len(quotes)):
            value = (
                reference_slump(quotes[day - 29 : day + 1], 0.98) if day >= 29 else None
            )
            expected.append((symbol, "rolling", weekday(day), value))
    indicator = CustomIndicator(
        "slump", longest_slump if vectorised else reference_slump, (0.98,), vectorised
    )
    assert_rows(apply_indicator(make_quotes(spark, series), indicator, 30), expected)
