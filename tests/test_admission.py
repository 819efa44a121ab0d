import pytest

from marketframe.operators import admission

MINUTE, DAY = 60_000, 86_400_000
MONDAY = 1_704_067_200_000
RULES = dict(preset="signal", min_confidence=0.5, risk_per_trade=0.02, min_interval_minutes=15, max_entries_per_day=3,
             max_consecutive_losses=3, daily_loss_limit=0.03, hard_daily_loss_limit=0.05, weekly_loss_limit=None,
             balance=1000.0, margin_ok=True, buffer_ok=True, realized_return=0.0, effective_stop=0.01)
TYPES = ("model_run string, market string, symbol string, timeframe string, policy_id string, preset string, min_confidence double, "
         "risk_per_trade double, min_interval_minutes long, max_entries_per_day long, max_consecutive_losses long, "
         "daily_loss_limit double, hard_daily_loss_limit double, weekly_loss_limit double, balance double, margin_ok boolean, "
         "buffer_ok boolean, realized_return double, effective_stop double, timestamp long, entry_timestamp long, "
         "exit_timestamp long, pred_action string, pred_confidence double, return_r double")


def decide(spark, signals, **rules):
    """Reasons for made-up signals ``(minute, minutes held, R)`` from a Monday on, in order of time."""
    rows = [dict(model_run="m", market="spot", symbol="A/B", timeframe="1m", policy_id="p", **(RULES | rules),
                 timestamp=MONDAY + (t - 1) * MINUTE, entry_timestamp=MONDAY + t * MINUTE,
                 exit_timestamp=None if held is None else MONDAY + (t + held) * MINUTE,
                 pred_action="long", pred_confidence=0.9, return_r=float(r)) for t, held, r in signals]
    names = [c.split()[0] for c in TYPES.split(", ")]
    frame = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TYPES)
    return admission.admit_signals(frame).orderBy("timestamp").collect()


def reasons(rows):
    return [r["reason"] for r in rows]


def test_open_positions_pauses_and_quota(spark):
    got = decide(spark, [(0, 10, 1), (5, 10, 1), (10, 10, 1), (15, 1, 1), (30, 1, 1), (45, 1, 1), (1440, 1, 1)])
    assert reasons(got) == [None, "position_open", "cooling_down", None, None, "day_quota", None]
    assert got[3]["equity_after"] == pytest.approx(1.02 ** 2)


def test_loss_limits_of_days_and_weeks(spark):
    day = [(0, 1, -1), (20, 1, -1), (40, 1, 1), (1440, 1, -1)]
    assert reasons(decide(spark, day)) == [None, None, "day_loss", None]
    assert reasons(decide(spark, day, daily_loss_limit=0.01, hard_daily_loss_limit=0.015)) == [None, "day_loss_hard", "day_loss_hard", None]
    week = decide(spark, [*day, (2880, 1, 1), (7 * 1440, 1, 1)], weekly_loss_limit=0.05, max_consecutive_losses=9)
    assert reasons(week) == [None, None, "day_loss", None, "week_loss", None]


def test_a_losing_run_ends_the_account(spark):
    got = decide(spark, [(1440 * i, 1, r) for i, r in enumerate([-1, -1, 1, -1, -1, -1, 1, 1, 1])])
    assert reasons(got) == [None] * 6 + ["losing_run"] * 3
    assert got[5]["losing_run"] == 3 and got[5]["drawdown"] == pytest.approx(0.98 ** 5 * 1.02 - 1)


def test_a_trade_reaches_into_later_weeks(spark):
    end = 7 * 1440
    got = decide(spark, [(end - 10, 30, -2), (end + 5, 10, 1), (end + 19, 1, 1), (end + 20, 1, 1), (end + 1441, 1, 1)])
    assert reasons(got) == [None, "position_open", "position_open", "day_loss", None]
    long = decide(spark, [(0, 3 * end, 1), (end, 1, 1), (2 * end, end + 9, 1), (3 * end, 1, 1)])
    assert reasons(long) == [None, "position_open", "position_open", None]


def test_signals_refused_whatever_came_before(spark):
    assert reasons(decide(spark, [(0, None, 1), (5, 1, 1)])) == ["no_outcome", None]
    assert reasons(decide(spark, [(0, 1, 1)], preset="margin", margin_ok=False)) == ["margin_too_large"]
    assert reasons(decide(spark, [(0, 1, 1)], preset="margin", buffer_ok=None)) == ["liquidation_too_close"]
    assert reasons(decide(spark, [(0, 1, 1)], min_confidence=0.95)) == ["low_confidence"]
