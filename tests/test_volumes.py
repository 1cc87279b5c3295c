"""Tests for volume checks over time, with hand-computed expected results."""

from tablewatch.frames import create_local_df
from tablewatch.operators import duplicates, loads, volume
from tests.support import LOADS_SCHEMA, at, day, collect_sorted_tuples


def make_loads_df(spark, **row_counts):
    rows = [
        (name, day(n), count, at(n + 1))
        for name, daily_counts in row_counts.items()
        for n, count in enumerate(daily_counts)
    ]
    return create_local_df(
        spark,
        [(load_id, "d", *row) for load_id, row in enumerate(rows)] * 2,
        LOADS_SCHEMA,
    )


def test_spike_causes_false_drops_only_without_clean_baseline(spark):
    loads_df = make_loads_df(spark, t=[100, 100, 100, 900, 100])
    period = (day(0), day(4))
    raw_results = collect_sorted_tuples(
        loads.replay_volumes(loads_df, period), "dt", "volume.ratio"
    )
    assert raw_results[2:] == [(day(2), None), (day(3), 9), (day(4), 1 / 3)]
    clean_results = collect_sorted_tuples(
        loads.replay_with_clean_baseline(loads_df, period), "dt", "mean_rows", "verdict"
    )
    assert clean_results[3:] == [(day(3), 100, "spike"), (day(4), 100, "steady")]


def test_sustained_level_shift_resets_clean_baseline(spark):
    verdicts_df = loads.replay_with_clean_baseline(
        make_loads_df(spark, t=[100] * 3 + [500] * 12), (day(0), day(14))
    )
    verdicts = [
        verdict for _, verdict in collect_sorted_tuples(verdicts_df, "dt", "verdict")
    ]
    assert (
        verdicts == ["skipped"] * 3 + ["spike"] * 5 + ["skipped"] * 3 + ["steady"] * 4
    )


def test_table_is_overdue_only_when_load_gap_is_unusually_long(spark):
    loads_df = make_loads_df(
        spark,
        weekly=[1, 0, 0, 0, 0, 0, 0, 1],
        stopped=[1, 1, None],
        current=[0] * 9 + [1],
    )
    table_ids = [("d", name) for name in ("weekly", "stopped", "current", "never")]
    stale_df = loads.stale_tables(
        create_local_df(spark, table_ids, "dataset string, table_name string"),
        loads_df,
        day(9),
    )
    assert collect_sorted_tuples(
        stale_df, "table_name", "silent_days", "longest_gap", "is_overdue"
    ) == [
        ("never", None, None, True),
        ("stopped", 8, 1, True),
        ("weekly", 2, 7, False),
    ]


def test_volume_drop_is_attributed_to_missing_segment(spark):
    baseline_rows = [
        (at(n), channel) for n in range(3) for channel in ("web", "web", "web", None)
    ]
    df = create_local_df(
        spark,
        [*baseline_rows, (at(3), None), (at(3), "new")],
        "created_at timestamp, channel string",
    )
    attribution_df = volume.attribute_drift(
        df, "created_at", "channel", (day(0), day(3))
    )
    assert collect_sorted_tuples(
        attribution_df, "channel", "verdict", "difference"
    ) == [
        (None, "drop", 0),
        ("new", "drop", 1),
        ("web", "drop", -3),
    ]


def test_late_rows_correct_false_positive_drop(spark):
    cutoff = {"hours": 6, "minutes": 30}
    baseline_rows = [(at(n), at(n)) for n in range(3)] * 2
    boundary_rows = [(at(3), at(4, **cutoff)), (at(3), at(4, **cutoff, microseconds=1))]
    df = create_local_df(
        spark,
        baseline_rows + boundary_rows,
        "created_at timestamp, loaded_at timestamp",
    )
    restated_df = volume.restate_verdicts(
        df, "created_at", "loaded_at", (day(3), day(3))
    )
    assert collect_sorted_tuples(restated_df) == [
        (day(3), 1, "drop", 2, "steady", True)
    ]


def test_spike_is_classified_as_duplication_unless_keys_are_new(spark):
    keys_by_day = {0: [1], 1: [2], 2: [3], 3: [4, 4, 4], 4: [5, 6, None, None]}
    rows = [
        (key, day(n), load_id)
        for n, keys in keys_by_day.items()
        for load_id, key in enumerate(keys)
    ]
    spikes_df = duplicates.diagnose_spikes(
        create_local_df(spark, rows, "id int, dt date, load int"), "dt", "id", ["load"]
    )
    assert collect_sorted_tuples(
        spikes_df.dropna(), "row_count", "distinct_rows", "distinct_keys", "cause"
    ) == [
        (3, 1, 1, "duplication"),
        (4, 3, 3, "growth"),
    ]
