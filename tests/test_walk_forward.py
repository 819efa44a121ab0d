import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.operators.bars import clean_bars
from marketframe.operators.walk_forward import weekly_predictions
from marketframe.plans.walk_forward import labelled_bars, walk_forward_backtest, walk_forward_evaluation
from marketframe.session import reuse, work_path
from marketframe.sources.tables import read_table
from tests.conftest import data_root

STEP = {"1m": 60_000, "5m": 300_000, "1h": 3_600_000}


def monday(ms):
    day = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
    return day - dt.timedelta(days=day.weekday())


def f1(pairs):
    hits, actual, named = Counter(a for a, p in pairs if a == p), Counter(a for a, _ in pairs), Counter(p for _, p in pairs)
    return sum(2 * hits[c] / (actual[c] + named[c]) if actual[c] + named[c] else 0 for c in range(3)) / 3


def test_weeks_rows_and_scores(spark):
    root, path = data_root("sf0.001"), work_path(spark, "test-walk")
    result = {tuple(r)[:4]: tuple(r)[4:] for r in walk_forward_evaluation(spark, root, path).collect()}
    rows = defaultdict(list)
    for r in labelled_bars(clean_bars(read_table(spark, root, "replay_bars"))).collect():
        rows[r["market"], r["symbol"], r["timeframe"]].append((r["timestamp"], r["direction_target"]))
    predicted = {(r["market"], r["symbol"], r["timeframe"], r["timestamp"]): r["pred_direction_target"] for r in spark.read.parquet(f"{path}/predictions").collect()}
    expected = {}
    for key, cases in rows.items():
        first = min(monday(t) for t, _ in cases)
        for week in {monday(t) for t, _ in cases} - {first}:
            begins = int(dt.datetime.combine(week, dt.time(), dt.timezone.utc).timestamp() * 1000)
            seen = Counter(y for t, y in cases if t + 240 * 60_000 + STEP[key[2]] <= begins)
            tested = [(y, predicted.get((*key, t))) for t, y in cases if monday(t) == week]
            if seen:
                commonest = min(c for c in seen if seen[c] == max(seen.values()))
                expected[(*key, week)] = (sum(seen.values()), len(tested), np.mean([a == p for a, p in tested]), f1(tested), f1([(y, commonest) for y, _ in tested]))
    assert result.keys() == expected.keys() and len(predicted) == sum(e[1] for e in expected.values()) > 0
    assert all(result[k] == pytest.approx(expected[k]) for k in expected)
    assert np.mean([r[3] for r in result.values()]) > np.mean([r[4] for r in result.values()])


def test_later_weeks_never_change_predictions(spark):
    rows = reuse(labelled_bars(clean_bars(read_table(spark, data_root("sf0.001"), "replay_bars"))))
    cut = int(dt.datetime(2024, 1, 22, tzinfo=dt.timezone.utc).timestamp() * 1000)
    answer = lambda part: {tuple(r)[:4]: r["chances"] for r in weekly_predictions(part, ["return_1m", "spread"], rounds=2).select(
        "market", "symbol", "timeframe", "timestamp", "chances").where(F.col("timestamp") < cut).collect()}
    assert answer(rows.where(F.col("timestamp") < cut).repartition(5)) == answer(rows) != {}
