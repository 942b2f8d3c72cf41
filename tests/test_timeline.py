"""Compare bucketed timeline and ranking operators with plain Python reference implementations."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from docktide.operators import ranking, timeline
from tests.builders import make_df, values

RNG = random.Random(3)
TIMELINES = {
    "dense": sorted(RNG.sample(range(-60, 60), 100)),
    "sparse": sorted(RNG.sample(range(1000), 15)),
    "unbroken": list(range(-9, 40)),
    "": [5],
}


@pytest.fixture
def rows(spark):
    records = [
        {"key": key, "time": time} for key, times in TIMELINES.items() for time in times
    ]
    return make_df(spark, {"key": "string", "time": "bigint"}, records)


@pytest.mark.parametrize("span", [1, 7, 10_000])
def test_previous_and_next_rows_are_found_across_time_buckets(rows, span):
    pairs = [
        (key, *pair) for key, times in TIMELINES.items() for pair in pairwise(times)
    ]
    is_gap = F.col("time") - F.col("previous.time") > 1
    gaps_df = timeline.with_previous(rows, ["key"], "time", keep=is_gap, span=span)
    gaps_df = gaps_df.withColumn("before", F.col("previous.time"))
    assert values(gaps_df, "key", "before", "time") == sorted(
        pair for pair in pairs if pair[2] - pair[1] > 1
    )
    with_next_df = timeline.with_next(rows, ["key"], "time", span)
    with_next_df = with_next_df.withColumn("after", F.col("next.time"))
    last_rows = [(key, times[-1], None) for key, times in TIMELINES.items()]
    assert values(with_next_df, "key", "time", "after") == sorted(pairs + last_rows)


@pytest.mark.parametrize("span", [1, 7, 10_000])
def test_consecutive_runs_are_merged_across_time_buckets(rows, span):
    runs = []
    for key, times in TIMELINES.items():
        for time in times:
            if time - 1 not in times:
                runs.append((key, []))
            runs[-1][1].append(time)
    predecessor_time = F.col("time") - 1
    runs_df = timeline.find_consecutive_runs(
        rows, ["key"], "time", predecessor_time, span
    )
    assert values(runs_df, *runs_df.columns) == sorted(
        (key, run[0], run[-1], len(run)) for key, run in runs
    )
    with_start_df = timeline.with_run_start(
        rows, ["key"], "time", predecessor_time, span
    )
    assert values(with_start_df, "key", "time", "run_start") == sorted(
        (key, time, run[0]) for key, run in runs for time in run
    )


def test_percentiles_and_ranks_are_exact(spark):
    rng = random.Random(4)
    numbers = [
        rng.randint(-(10**power), 10**power)
        for power in (0, 1, 3, 18)
        for _ in range(53)
    ]
    df = make_df(spark, {"value": "bigint"}, [{"value": number} for number in numbers])
    percentiles = {f"p{percent}": percent for percent in (1, 25, 50, 95, 100)}
    result_df = ranking.exact_percentiles(
        df.groupBy("value").count(), [], "value", percentiles
    )
    assert list(result_df.first()) == [
        sorted(numbers)[math.ceil(percent * len(numbers) / 100) - 1]
        for percent in percentiles.values()
    ]
    assert dict(ranking.descending_ranks(df, "value", "rank").collect()) == {
        number: 1 + sum(other > number for other in numbers) for number in numbers
    }
