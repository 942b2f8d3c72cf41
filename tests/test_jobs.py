import calendar
import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide import schemas
from docktide.jobs import (
    compaction,
    gate,
    loads,
    maintenance,
    rebuild,
    retention,
    scheduled,
)
from docktide.operators import quality
from docktide.operators.daily import daily_stats
from docktide.operators.dimension import build_dimension
from docktide.operators.hourly import hourly_stats
from docktide.operators.messages import decode_messages
from tests import builders
from tests.builders import (
    DAY,
    DAY0,
    NOW,
    T0,
    make_station_info,
    raw_info,
    raw_status,
    make_reading,
    values,
)
from tests.comparison import assert_same_rows
from tests.faults import (
    crash_after_writing,
    crash_inside_write,
    fail_first_task_attempt,
)


def list_month_files(table, month="*"):
    return sorted(Path(table.path).glob(f"month={month}/**/*.parquet"))


def test_incremental_dimension_loads_match_full_build(spark, warehouse):
    rng = random.Random(9)
    rows = [
        make_station_info(
            str(rng.randrange(8)), T0 + rng.randrange(9) * 20 * DAY, rng.choice("AAB")
        )
        for _ in range(60)
    ]
    zones_df = builders.zones(spark, [builders.zone(1, 48.0, 49.0, 2.0, 3.0)])
    for index in (0, 1, 2, 2):
        loads.load_station_info(
            warehouse, raw_info(spark, rows[index::3]), f"load-{index}", zones_df
        )
    assert_same_rows(
        warehouse.dimension.read(), build_dimension(raw_info(spark, rows), zones_df)
    )


def test_late_row_can_remove_only_version_in_month_partition(spark, warehouse):
    later_ts = T0 + 40 * DAY
    initial_df = raw_info(
        spark,
        [make_station_info(name="B"), make_station_info(polled=later_ts, name="A")],
    )
    loads.load_station_info(warehouse, initial_df, "first")
    late_df = raw_info(spark, [make_station_info(polled=later_ts, name="B")])
    with crash_after_writing("dim_stations"):
        loads.load_station_info(warehouse, late_df, "late")
    loads.load_station_info(warehouse, late_df, "late")
    assert values(warehouse.dimension.read(), "name", "is_current") == [("B", 1)]


def test_dimension_history_survives_purge_and_unchanged_poll_skips_rewrite(
    spark, warehouse
):
    old_rows = [
        make_station_info(name="A"),
        make_station_info(polled=T0 + DAY, name="B", rental_methods="[]"),
    ]
    loads.load_station_info(warehouse, raw_info(spark, old_rows), "old")
    today = DAY0 + timedelta(days=400)
    retention.purge(warehouse, today)

    files_before = list_month_files(warehouse.dimension)
    unchanged_row = old_rows[1] | {
        "ingestion_timestamp": T0 + 399 * DAY,
        "ingestion_date": today,
    }
    loads.load_station_info(warehouse, raw_info(spark, [unchanged_row]), "same")
    assert list_month_files(warehouse.dimension) == files_before

    renamed_row = make_station_info(
        polled=T0 + 400 * DAY, name="C", ingestion_date=today
    )
    loads.load_station_info(warehouse, raw_info(spark, [renamed_row]), "new")
    assert_same_rows(
        warehouse.dimension.read(),
        build_dimension(raw_info(spark, [*old_rows, renamed_row])),
    )


def test_load_without_zones_preserves_districts(spark, warehouse):
    zones_df = builders.zones(spark, [builders.zone(1, 48.0, 49.0, 2.0, 3.0)])
    rebuild.rebuild_warehouse(
        warehouse,
        raw_status(spark, []),
        raw_info(spark, [make_station_info()]),
        zones_df,
        NOW,
    )
    loads.load_station_info(
        warehouse,
        raw_info(spark, [make_station_info(polled=T0 + 1, name="New")]),
        "next",
    )
    assert values(warehouse.dimension.read(), "arrondissement") == [("district 1",)] * 2


def test_hourly_load_writes_only_affected_hours_and_keeps_medians_exact(
    spark, warehouse
):
    history_rows = [
        make_reading(str(n % 7), T0 - n * 9_000, n % 11) for n in range(400)
    ] * 2
    poll_rows = [
        make_reading("0", T0, 9),
        make_reading("0", T0 + 1, 10),
        make_reading("1", T0 - 351 * 9_000),
        make_reading("9"),
    ]
    table = warehouse.hourly
    table.replace(hourly_stats(builders.make_fact_df(spark, history_rows), NOW))
    files_before = list_month_files(table)

    with crash_inside_write(table.spec.name):
        loads.add_to_hourly(
            warehouse, builders.make_fact_df(spark, poll_rows), "stream-0", NOW
        )
    for load_id in ("stream-0", "stream-1"):
        loads.add_to_hourly(
            warehouse, builders.make_fact_df(spark, poll_rows), load_id, NOW
        )
    assert (
        set(files_before) < set(list_month_files(table))
        and table.stored().count() == 400 + 3 + 3
    )

    expected_df = hourly_stats(
        builders.make_fact_df(spark, history_rows + poll_rows * 2), NOW
    ).select(*schemas.HOURLY)
    assert_same_rows(table.read(), expected_df)
    compaction.compact_warehouse(warehouse, [202310, 202311], NOW)
    assert_same_rows(table.read(), expected_df)
    assert (table.stored().count(), table.row_count()) == (401 + 3, 401)


def test_daily_load_recomputes_only_affected_days(spark, warehouse):
    initial_rows = [
        make_reading(bikes=1),
        make_reading(time=T0 + 20, bikes=1),
        make_reading("2"),
        make_reading(time=T0 - DAY),
    ]
    late_rows = [make_reading(time=T0 + 10, bikes=9)]
    initial_load_time = NOW - timedelta(hours=1)
    loads.load_daily(
        warehouse, raw_status(spark, initial_rows), "first", initial_load_time
    )
    previous_day_file, _ = list_month_files(warehouse.daily)
    for _ in range(2):
        loads.load_daily(warehouse, raw_status(spark, late_rows), "late", NOW)
    assert previous_day_file.exists()
    daily_df = warehouse.daily.read()
    expected_df = daily_stats(
        builders.make_fact_df(spark, initial_rows + late_rows), NOW
    )
    assert_same_rows(daily_df.drop("computed_at"), expected_df.drop("computed_at"))
    assert values(daily_df, "computed_at", "estimated_rotations") == [
        *[(initial_load_time, 0)] * 2,
        (NOW, 16),
    ]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse):
    rows = [make_reading(str(n % 5), T0 + n * 7_000, n % 7) for n in range(60)]
    for load_id in ("first", "second"):
        fact_df = fail_first_task_attempt(
            builders.make_fact_df(spark, rows).coalesce(2)
        )
        warehouse.fact.append(fact_df, load_id)
        loads.add_to_hourly(warehouse, fact_df, load_id, NOW)
    expected_df = builders.make_fact_df(spark, rows * 2)
    assert_same_rows(warehouse.fact.read(), expected_df)
    assert_same_rows(
        warehouse.hourly.read(), hourly_stats(expected_df, NOW).select(*schemas.HOURLY)
    )


@settings(database=None, max_examples=2_000)
@given(st.dates(date(2020, 1, 1), date(2025, 12, 31)), st.integers(1, 14))
def test_retention_cutoff_is_earliest_unexpired_date(as_of, months):
    def get_expiry_date(day):
        year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
        return date(
            year,
            month_index + 1,
            min(day.day, calendar.monthrange(year, month_index + 1)[1]),
        )

    cutoff = retention.get_retention_cutoff(as_of, months)
    assert (
        get_expiry_date(cutoff - timedelta(days=1)) <= as_of < get_expiry_date(cutoff)
    )


def test_purge_keeps_exactly_the_unexpired_rows(spark, warehouse):
    days_by_load_id = {
        "gone": [(7, 31), (8, 2)],
        "mixed": [(8, 28), (8, 31)],
        "kept": [(8, 29), (9, 1)],
    }
    table = warehouse.raw_status
    for load_id, days in days_by_load_id.items():
        rows = [make_reading(ingestion_date=date(2023, *day)) for day in days]
        table.append(raw_status(spark, rows), load_id)
    september_files = list_month_files(table, 202309)

    report_df = retention.purge(warehouse, date(2024, 2, 28))
    assert values(report_df, "month", "rows_kept", "rows_dropped") == [
        (202307, 0, 1),
        (202308, 2, 2),
        (202309, 1, 0),
    ]
    assert_same_rows(
        spark.read.parquet(table.path).select(*schemas.RAW_STATUS), table.read()
    )
    assert (
        table.read().count() == 3 and list_month_files(table, 202309) == september_files
    )
    assert spark.read.parquet(retention.get_archive_path(warehouse, table)).count() == 3

    assert values(retention.purge(warehouse, date(2024, 2, 28)), "rows_dropped") == [
        (0,),
        (0,),
    ]
    retention.purge(warehouse, date(2024, 2, 29))
    retention.purge(warehouse, date(2020, 1, 1))
    assert values(spark.read.parquet(table.path), "ingestion_date") == [
        (date(2023, 9, 1),)
    ]
    with pytest.raises(ValueError, match="expired"):
        maintenance.replay_months(warehouse, [202308], NOW)


def test_replay_rebuilds_only_requested_months(spark, warehouse):
    rows = [
        make_reading(time=T0 - 30 * DAY),
        make_reading(time=T0 - 30 * DAY),
        make_reading(),
    ]
    malformed_rows = [row | {"num_bikes_available_types": ""} for row in rows]
    rebuild.rebuild_warehouse(
        warehouse, raw_status(spark, malformed_rows), raw_info(spark, []), None, NOW
    )
    warehouse.fact.append(builders.make_fact_df(spark, malformed_rows[:1]), "stray")
    warehouse.raw_status.replace(raw_status(spark, rows))
    derived_tables = (warehouse.fact, warehouse.hourly, warehouse.daily)
    november_files = [list_month_files(table, 202311) for table in derived_tables]

    for _ in range(2):
        maintenance.replay_months(warehouse, [202310], NOW)
    totals_df = maintenance.compute_monthly_totals(warehouse)
    assert values(totals_df, *totals_df.columns) == [
        (202310, 2, 1, 8, 2, 1.0),
        (202311, 1, 1, 0, 0, 0.0),
    ]
    assert values(warehouse.daily.read(), "avg_bikes_electric") == [(0.0,), (1.0,)]
    assert [
        list_month_files(table, 202311) for table in derived_tables
    ] == november_files


def test_compaction_preserves_rows_after_crash_and_batch_retry(spark, warehouse):
    table = warehouse.fact
    batch_df = builders.make_fact_df(spark, [make_reading(), make_reading(time=0)])
    for batch_id in range(8, 12):
        table.append(batch_df, f"stream-{batch_id}")
    rows_before = table.read().toArrow()
    other_month_files = list_month_files(table, 197001)

    with crash_inside_write(table.spec.name):
        compaction.compact_month(table, 202311)
    assert_same_rows(table.read(), rows_before)

    compaction.compact_month(table, 202311)
    assert table.partition_values({"month": 202311}) == ["bulk", "stream-11"]
    assert list_month_files(table, 197001) == other_month_files
    table.append(batch_df, "stream-11")
    assert_same_rows(table.read(), rows_before)


def test_summary_refresh_drops_stations_outside_window(spark, warehouse):
    warehouse.create_tables()
    fact_df = builders.make_fact_df(
        spark, [make_reading(), make_reading("2", T0 - 30 * DAY)]
    )
    warehouse.hourly.replace(hourly_stats(fact_df, NOW))
    assert rebuild.refresh_summary(warehouse, NOW) == 2
    assert rebuild.refresh_summary(warehouse, NOW + timedelta(days=1)) == 1

    failing_df = warehouse.summary.read().filter(
        "raise_error(concat('simulated ', station_id)) IS NULL"
    )
    with pytest.raises(Exception, match="simulated"):
        rebuild.store_summary(warehouse.summary, failing_df)
    assert values(warehouse.summary.read(), "station_id") == [("1",)]


@pytest.mark.parametrize(
    ("stations", "missing", "passed"), [(1000, 100, True), (999, 101, False)]
)
def test_quality_gate_fails_only_on_error_severity(spark, stations, missing, passed):
    poll_ts = int(NOW.timestamp()) - 599
    raw_df = raw_status(
        spark, [make_reading(str(n), polled=poll_ts) for n in range(stations)]
    )
    payloads = [{"num_docks_available": 2**40}] * missing + [
        {"ingestion_timestamp": T0}
    ]
    decoded_df = decode_messages(
        builders.logged(spark, map(builders.message, payloads))
    )
    report_df = quality.quality_report(raw_df, raw_df, decoded_df, NOW)
    assert dict(values(report_df, "check_name", "passed")) == {
        "coverage": passed,
        "null_bikes": passed,
        **dict.fromkeys(("freshness", "fact_populated", "null_docks"), True),
    }
    assert gate.failed_checks(report_df) == ([] if passed else ["coverage"])


def test_scheduled_runs_resume_load_incrementally_and_enforce_quality_gate(
    spark, warehouse, tmp_path
):
    landing = builders.LandingDir(spark, tmp_path / "archive", schemas.FEED_FETCHES)
    body = builders.document({"station_id": 1, "name": "Mill Lane"}, {"station_id": 2})
    recent_fetch_kwargs = {"fetched_at": int(NOW.timestamp()) - 60}

    def run_job(fetches_df, as_of=NOW):
        result = scheduled.run_once(fetches_df, warehouse, as_of, min_stations=2)
        stats = result.statistics.first()
        return (
            result.failed_checks,
            stats.fact_rows,
            stats.hourly_rows,
            stats.summary_rows,
        )

    urls = (builders.STATUS_URL, builders.INFO_URL)
    initial_fetches = [
        builders.call(body, index, url, **recent_fetch_kwargs)
        for index, url in enumerate(urls)
    ]
    with crash_after_writing("fetch_log"):
        run_job(landing.deliver(initial_fetches))
    assert run_job(landing.stream()) == ([], 2, 2, 2)
    assert values(warehouse.summary.read(), "station_name") == [("",), ("Mill Lane",)]
    assert (
        loads.find_stale_days(warehouse).isEmpty()
        and warehouse.daily.read().count() == 2
    )

    next_fetch = builders.call(
        builders.document({"station_id": 1}, {"station_id": 3}),
        5,
        **recent_fetch_kwargs,
    )
    assert run_job(landing.deliver([next_fetch]), NOW + timedelta(hours=1)) == (
        ["freshness"],
        4,
        3,
        2,
    )
    assert values(loads.find_stale_days(warehouse), "station_id") == [("1",), ("3",)]


def test_later_scheduled_run_does_not_read_earlier_month_partitions(
    spark, warehouse, tmp_path
):
    landing = builders.LandingDir(spark, tmp_path / "archive", schemas.FEED_FETCHES)

    def run_job(epoch, station_id):
        body = builders.document({"station_id": station_id}, last_updated=epoch)
        urls = (builders.STATUS_URL, builders.INFO_URL)
        fetches = [
            builders.call(body, epoch + n, url, fetched_at=epoch)
            for n, url in enumerate(urls)
        ]
        result = scheduled.run_once(
            landing.deliver(fetches), warehouse, builders.at(epoch), None, 1
        )
        return values(result.statistics, "raw_status_rows", "stations", "gate_passed")

    assert run_job(T0, "old") == [(1, 1, True)]
    for table in (
        warehouse.raw_status,
        warehouse.fact,
        warehouse.hourly,
        warehouse.fetch_log,
    ):
        for path in list_month_files(table, 202311):
            path.write_text("corrupted on purpose for this test")
    assert run_job(T0 + 90 * DAY, "new") == [(2, 2, True)]
    assert values(warehouse.daily.read(), "station_id") == [("new",), ("old",)]
