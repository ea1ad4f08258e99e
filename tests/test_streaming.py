"""Check streaming/batch parity across micro-batch splits, late data, restarts and failures."""

import glob
import json
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlens.delivery import tracking
from freightlens.sources.schemas import (
    DASHBOARD_METRICS,
    STATUS_MESSAGES,
    TABLE_SCHEMAS,
)
from freightlens.sources.streams import read_parquet_stream, use_rocksdb_state_store
from freightlens.streaming import alert_feed, dashboard, kpis, status, stores
from freightlens.streaming.alert_feed import AlertFeed
from freightlens.streaming.monitor import LiveMonitor
from freightlens.streaming.stores import AppendStore, EventHistory, KeyedStore
from freightlens.streaming.tracking import (
    MAX_RECENT_SCANS,
    AnomalyTracker,
    StatusTracker,
)
from freightlens.tables import TableCatalog
from tests.builders import (
    at,
    collect_by_key,
    create_df,
    records,
    count_scanned_rows,
    table,
)
from tests.sql_comparison import assert_same_rows


class FileStreamSource:
    """Test source that appends a table's rows to a Parquet directory and reads it as a stream."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.path = str(base_dir / name)
        self.name = name

    def receive(self, rows):
        rows = table(self.spark, self.name, rows) if isinstance(rows, list) else rows
        rows.coalesce(1).write.parquet(self.path, mode="append")
        return read_parquet_stream(self.spark, self.path, TABLE_SCHEMAS[self.name])


def build_message(message_id, event_second, delay_hours=0.0, level="L1", received=0):
    payload = {
        "vehicle_id": "V1",
        "service_level_id": level,
        "current_status_time": at(seconds=event_second).isoformat(),
    }
    if delay_hours is not None:
        payload["expected_status_time"] = at(-delay_hours, event_second).isoformat()
    return message_id, at(seconds=received), json.dumps(payload)


def generate_out_of_order_batches():
    """Return three out-of-order batches spanning two hours, with synthetic malformed payloads."""
    rng = random.Random(11)
    delays = [0, 0, 0.5, 1, 2, None]
    levels = ["L1", "L1", "L2", "unknown"]
    messages = [
        build_message(
            n, rng.randrange(0, 7_200, 30), rng.choice(delays), rng.choice(levels)
        )
        for n in range(300)
    ]
    malformed = [None, "PING", "{}", messages[0][2][:-1], messages[0][2] + ',"x":1']
    malformed.append(messages[0][2] + ',"closed":true} junk')
    messages += [(n, at(), payload) for n, payload in enumerate(malformed, start=300)]
    return [messages[start::3] for start in range(3)]


def get_input_folders(store):
    return {file.split("/")[-2] for file in store.read().inputFiles()}


def assert_monitor_matches_backfill(monitor, events_df):
    backfill_df = kpis.with_trailing_kpis(events_df)
    expected_df = dashboard.to_dashboard_rows(
        backfill_df, status.EVENT_TIME, "message_id"
    )
    stored_df = monitor.dashboard.read().select(*DASHBOARD_METRICS.names, "message_id")
    assert_same_rows(stored_df, expected_df)
    expected_alerts_df = dashboard.to_alert_rows(
        expected_df.filter(dashboard.is_anomaly() == 1)
    )
    assert_same_rows(monitor.alerts.read(), expected_alerts_df)


@pytest.fixture
def services(spark):
    schema = "level_id string, service_level string, baseline_on_time double, baseline_avg_delay double"
    return create_df(
        spark, schema, [("L1", "Express", 0.9, 0.25), ("L2", "Economy", None, None)]
    )


@pytest.fixture
def crash_after_next_load(monkeypatch):
    """Make a store's next append fail after the write but before the micro-batch commits."""
    original_append = AppendStore.append

    def inject_failure(store):
        def append_then_fail(self, rows, load_id):
            stored = original_append(self, rows, load_id)
            if self.path != store.path:
                return stored
            monkeypatch.setattr(AppendStore, "append", original_append)
            raise RuntimeError("simulated crash")

        monkeypatch.setattr(AppendStore, "append", append_then_fail)

    return inject_failure


def test_append_store_supports_schema_evolution_and_idempotent_replay(spark, tmp_path):
    store = AppendStore(spark, str(tmp_path))
    store.create(StructType.fromDDL("id long"))
    assert (store.read().columns, store.read().count()) == (["id"], 0)
    store.append(spark.range(1), 0)
    for _ in range(2):
        store.create(StructType.fromDDL("other long"))
        store.append(spark.range(1, 2).withColumn("note", F.lit("new")), 1)
    assert collect_by_key(store.read(), "id", "note") == {0: None, 1: "new"}
    assert store.read().columns == ["id", "note"]


def test_load_without_success_marker_is_ignored(spark, tmp_path):
    store = AppendStore(spark, str(tmp_path))
    store.append(spark.range(2), 0)
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    writer = spark.range(5).write.option(success_marker_option, False)
    writer.parquet(str(tmp_path / "load_1"))
    assert store.read().count() == 2


def test_compaction_supersedes_old_loads_and_preserves_rows(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), keys=["key"], loads_per_merge=2)
    loads = [
        [("a", 0, False), ("b", 0, False), (None, 0, False)],
        [("a", 1, False), ("b", 1, True)],
        [("c", 2, False), (None, 2, False)],
        [("c", 3, True)],
        [("b", 4, False)],
    ]
    store.create(StructType.fromDDL("key string, value int"))
    for load_id in (0, 1, 2, 3, 3, 4):
        changes_df = create_df(
            spark, "key string, value int, is_withdrawn boolean", loads[load_id]
        )
        store.upsert(changes_df, load_id)
    assert collect_by_key(store.read(), "key", "value") == {"a": 1, "b": 4, None: 2}
    assert get_input_folders(store) == {"load_-1_0", "load_1_2", "load_3", "load_4"}
    assert collect_by_key(store.read(before=4), "key", "value") == {"a": 1, None: 2}

    store.compact()
    assert collect_by_key(store.read(), "key", "value") == {"a": 1, "b": 4, None: 2}
    assert get_input_folders(store) == {"load_-1_3", "load_4"}
    assert store.changes(after=1).count() == 4
    with pytest.raises(ValueError, match="older than a merge"):
        store.upsert(changes_df, 2)


def test_append_compacts_only_recent_loads(spark, tmp_path, monkeypatch):
    def write_marker(self, rows, name):
        (tmp_path / name).mkdir()
        (tmp_path / name / "_SUCCESS").touch()
        return str(tmp_path / name)

    part_counts = []
    monkeypatch.setattr(AppendStore, "_write", write_marker)
    monkeypatch.setattr(
        AppendStore, "_rows", lambda _, parts: part_counts.append(len(parts)) or df
    )
    monkeypatch.setattr(stores, "matching_paths", lambda _, pattern: glob.glob(pattern))
    store = AppendStore(spark, str(tmp_path))
    df = spark.range(1)
    for load_id in range(300):
        store.append(df, load_id)
    store.read()
    assert part_counts == [25] * 11 + [11 + 25]


def test_trailing_window_bounds_are_inclusive(spark, services):
    messages = [
        build_message(1, 3_400, 1.0),
        build_message(2, 3_700, 2.0),
        build_message(3, 3_701, None),
    ]
    messages += [
        build_message(4, 3_701),
        build_message(5, 3_701, None, level="unknown"),
    ]
    events_df = status.parse_status_events(
        create_df(spark, STATUS_MESSAGES, messages), services
    )
    assert collect_by_key(
        kpis.with_trailing_kpis(events_df), "message_id", *kpis.KPIS
    ) == {
        1: (1, 0, 1, 1),
        2: (2, 1, 0.5, 1.5),
        3: (3, 1, 1 - 1 / 3, 1),
        4: (3, 1, 1 - 1 / 3, 1),
        5: (1, 0, 1, None),
    }


def test_sums_from_running_totals_match_sliding_window_sums(spark):
    rng = random.Random(5)
    seconds = sorted(
        {0, 300, 301, 3_300, 3_599, 3_600, *rng.sample(range(-4_000, 8_000), 60)}
    )
    rows = [
        (key, second, rng.choice([None, -7, 0, 7]))
        for key in "ab"
        for second in seconds
    ]
    amounts_df = create_df(spark, "key string, second long, amount long", rows)
    assert_same_rows(
        kpis.slide_sums(amounts_df, ["key"], {"total": "amount"}),
        kpis.with_rolling_aggregates(amounts_df, ["key"], {"total": F.sum("amount")}),
    )


def test_sliding_windows_overlap(spark, services):
    events_df = status.parse_status_events(
        create_df(spark, STATUS_MESSAGES, [build_message(1, 300)]), services
    )
    windows_df = kpis.window_kpis(events_df, slide_seconds=150)
    assert collect_by_key(windows_df, "window_start", "total_shipments") == {
        at(0, 150): 1,
        at(0, 300): 1,
    }


def test_enrichment_handles_malformed_payloads_and_restarts(spark, services, tmp_path):
    source = FileStreamSource(spark, tmp_path, "status_messages")
    output_dir = str(tmp_path / "out")
    vehicle_rows = [("V1", "Van"), (None, "Ghost")]
    vehicles_df = create_df(
        spark, "vehicle_id string, vehicle_type string", vehicle_rows
    )
    for batch in generate_out_of_order_batches():
        messages_df = source.receive(batch)
        status.start_enrichment(
            messages_df, vehicles_df, services, output_dir
        ).awaitTermination()
    vehicle_types = collect_by_key(
        spark.read.parquet(f"{output_dir}/events"), "message_id", "vehicle_type"
    )
    assert vehicle_types == {**dict.fromkeys(range(300), "Van"), 302: None}


def test_late_events_count_in_their_event_time_window(spark, services, tmp_path):
    source = FileStreamSource(spark, tmp_path, "status_messages")
    output_dir = str(tmp_path / "out")
    for batch in generate_out_of_order_batches():
        events_df = status.parse_status_events(source.receive(batch), services)
        kpis.start_window_kpis(events_df, output_dir).awaitTermination()
    expected_df = kpis.window_kpis(
        status.parse_status_events(spark.read.parquet(source.path), services)
    )
    assert_same_rows(kpis.get_window_kpi_store(spark, output_dir).read(), expected_df)


def test_watermark_drops_late_events_for_expired_windows(spark, services, tmp_path):
    source = FileStreamSource(spark, tmp_path, "status_messages")
    output_dir = str(tmp_path / "out")
    for batch in (
        [build_message(1, 0), build_message(2, 9_000)],
        [build_message(3, 0), build_message(4, 9_000)],
    ):
        events_df = status.parse_status_events(source.receive(batch), services)
        kpis.start_window_kpis(
            events_df, output_dir, max_lateness="1 hour"
        ).awaitTermination()
    totals = collect_by_key(
        kpis.get_window_kpi_store(spark, output_dir).read(),
        "window_start",
        "total_shipments",
    )
    assert totals == {at(): 1, at(seconds=9_000): 2}


def test_monitor_matches_backfill_after_crash_recovery(
    spark, services, tmp_path, crash_after_next_load
):
    def parse_events(messages_df):
        return status.parse_status_events(messages_df, services).withColumn(
            "vehicle_type", F.lit("Van")
        )

    source = FileStreamSource(spark, tmp_path, "status_messages")
    monitor = LiveMonitor(spark, str(tmp_path / "out"))
    for batch, failing_store in zip(
        generate_out_of_order_batches(),
        (None, monitor.dashboard.seconds, monitor.alerts),
    ):
        stream_df = parse_events(source.receive(batch))
        if failing_store:
            crash_after_next_load(failing_store)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                monitor.start(stream_df).awaitTermination()
        monitor.start(stream_df).awaitTermination()

    assert_monitor_matches_backfill(
        monitor, parse_events(spark.read.parquet(source.path))
    )


def test_monitor_reads_history_only_for_periods_with_alert_changes(
    spark, services, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "status_messages")
    for n in range(16):
        # Batches include messages that arrive up to hours late; one also reports a delayed vehicle.
        current_message = build_message(
            2 * n, 1_000 * n, delay_hours=2 * (n == 9), received=1_000 * n
        )
        source.receive(
            [current_message, build_message(2 * n + 1, 10 * n, received=1_000 * n)]
        )
    read_calls, original_read = [], EventHistory.read
    monkeypatch.setattr(
        EventHistory,
        "read",
        lambda self, ps=None: read_calls.append(ps) or original_read(self, ps),
    )

    reader = spark.readStream.schema(STATUS_MESSAGES).option("maxFilesPerTrigger", 1)
    events_df = status.parse_status_events(reader.parquet(source.path), services)
    monitor = LiveMonitor(spark, str(tmp_path / "out"))
    monitor.start(events_df.withColumn("vehicle_type", F.lit("Van"))).awaitTermination()
    assert monitor.dashboard.seconds.last_load() == 15
    assert [len(periods) for periods in read_calls] == [1]
    all_events_df = status.parse_status_events(
        spark.read.parquet(source.path), services
    )
    assert_monitor_matches_backfill(monitor, all_events_df)


def test_alert_feed_publishes_changes_exactly_once_when_quarter_hour_closes(
    spark, services, tmp_path, crash_after_next_load
):
    source = FileStreamSource(spark, tmp_path, "status_messages")
    feed = AlertFeed(spark, f"{tmp_path}/out")

    def process_messages(*messages):
        feed.start(source.receive(list(messages)), services).awaitTermination()

    def get_published_changes():
        changes_df = feed.changes.read().select(
            "as_of", "message_id", "change_type", "avg_delay"
        )
        return sorted(tuple(row.values()) for row in records(changes_df))

    process_messages(build_message(1, 100, 1.0, received=899))
    assert get_published_changes() == []
    crash_after_next_load(feed.changes)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        process_messages(
            build_message(2, 90, 0.75, received=900),
            build_message(3, 80, None, received=1_800),
        )
    process_messages(build_message(4, 70, -0.25, received=3_000))
    expected = [(at(0.25), 1, "raised", 1.0), (at(0.5), 1, "revised", 0.875)]
    assert get_published_changes() == expected
    for _ in range(2):
        feed.close()
    assert get_published_changes() == [*expected, (at(1), 1, "withdrawn", 0.5)]


def test_closing_quarter_hour_recomputes_only_affected_windows(
    spark, services, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "status_messages")
    feed = AlertFeed(spark, f"{tmp_path}/out")
    # Each message ID is its event second. Three share a window with the late messages at 1800.
    early_messages = [
        build_message(second, second, 1.0)
        for second in (100, 1_499, 1_500, 1_801, 2_100, 2_101)
    ]
    # Synthetic payloads that are null, empty or reference an unknown service level.
    invalid_messages = [
        (1, at(), None),
        (2, at(), "{}"),
        build_message(3, 1_800, 9.0, level="unknown"),
    ]
    feed.start(
        source.receive(early_messages + invalid_messages), services
    ).awaitTermination()
    feed.close()
    late_messages = [build_message(n, 1_800, 4.0, received=900) for n in (1_800, 4)]
    feed.start(source.receive(late_messages), services).awaitTermination()

    scanned_row_counts = []
    aggregated_seconds = []
    original_slide_sums = kpis.slide_sums

    def spy_periods_of(df):
        scanned_row_counts.append(count_scanned_rows(df))
        return stores.periods_of(df)

    def spy_slide_sums(per_second_df, *args):
        aggregated_seconds.extend(row.second for row in per_second_df.collect())
        return original_slide_sums(per_second_df, *args)

    monkeypatch.setattr(alert_feed, "periods_of", spy_periods_of)
    monkeypatch.setattr(kpis, "slide_sums", spy_slide_sums)
    feed.close()
    changes_df = feed.changes.read().filter(F.col("as_of") == at(0.5))
    assert collect_by_key(changes_df, "message_id", "change_type", "avg_delay") == {
        4: ("raised", 3.0),
        1_800: ("raised", 3.0),
        1_801: ("revised", 3.0),
        2_100: ("revised", 2.5),
    }
    assert sorted(aggregated_seconds) == [
        at(0, second).timestamp() for second in (1_500, 1_800, 1_801, 2_100)
    ]
    assert scanned_row_counts[0] == 1


def test_late_event_that_lowers_average_delay_withdraws_alert(
    spark, services, tmp_path, capsys
):
    source = FileStreamSource(spark, tmp_path, "status_messages")
    monitor = LiveMonitor(spark, str(tmp_path / "out"), echo=True)

    def process_messages(*messages):
        events_df = status.parse_status_events(source.receive(list(messages)), services)
        monitor.start(
            events_df.withColumn("vehicle_type", F.lit("Van"))
        ).awaitTermination()

    process_messages(
        build_message(1, 1_800, delay_hours=1),
        build_message(2, 1_800, delay_hours=9, level="L2"),
    )
    expected_alert = (
        "Performance anomaly detected for Express service: "
        "On-time 100.0% vs baseline 90.0%, Delay 1.0h vs baseline 0.3h"
    )
    assert collect_by_key(monitor.alerts.read(), "message_id", "alert_message") == {
        1: expected_alert
    }
    assert expected_alert in capsys.readouterr().out

    process_messages(build_message(3, 1_500))
    assert monitor.alerts.read().count() == 0
    assert collect_by_key(
        monitor.alerts.changes(after=0), "message_id", "is_withdrawn"
    ) == {1: True}


def test_scans_within_or_after_recent_state_skip_history_reads(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "tracking_events")
    tracker = AnomalyTracker(
        spark, str(tmp_path / "out"), period_days=1, recent_scans=4
    )
    monkeypatch.delattr(EventHistory, "read")
    queried_periods = []
    original_during = EventHistory.during
    monkeypatch.setattr(
        EventHistory,
        "during",
        lambda self, ps: queried_periods.extend(ps) or original_during(self, ps),
    )

    def detect_anomalies(*scans):
        tracker.start(source.receive(list(scans))).awaitTermination()
        return collect_by_key(
            tracker.anomalies.read(), "event_id", "time_since_last_event"
        )

    assert detect_anomalies((1, "P", at(0)), (2, "P", at(30), "Out for delivery")) == {
        2: 30
    }
    assert detect_anomalies((3, "P", at(30), "In transit"), (4, "P", at(40))) == {
        2: 30,
        3: 0,
    }
    assert detect_anomalies((6, "P", at(80)), (6, "P", at(80))) == {2: 30, 3: 0, 6: 40}
    assert not queried_periods
    assert detect_anomalies((5, "P", at(60)), (7, "Q", at(0))) == {2: 30, 3: 0}


def test_late_scan_corrects_next_scan_using_nearby_history(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "tracking_events")
    tracker = AnomalyTracker(
        spark, str(tmp_path / "out"), period_days=1, recent_scans=2
    )

    def detect_anomalies(*scans):
        tracker.start(source.receive(list(scans))).awaitTermination()
        return collect_by_key(
            tracker.anomalies.read(), "event_id", "time_since_last_event"
        )

    other_shipment_scan = (9, "Q", at(-2_400))
    assert detect_anomalies(
        (1, "P", at(0)), (4, "P", at(240)), other_shipment_scan
    ) == {4: 240}
    assert detect_anomalies((2, "P", at(20)), (1, "P", at(0))) == {4: 220}

    periods_read = []
    original_read = EventHistory.read
    monkeypatch.setattr(
        EventHistory,
        "read",
        lambda self, ps: periods_read.extend(ps) or original_read(self, ps),
    )
    assert detect_anomalies((3, "P", at(230)), (4, "P", at(240))) == {3: 210}
    assert len(periods_read) == 3
    assert detect_anomalies((5, None, at(0))) == {3: 210}

    with pytest.raises(ValueError, match="periods of another length"):
        AnomalyTracker(spark, str(tmp_path / "out"), period_days=2)


def test_unflagged_in_order_scans_are_not_compared_with_stored_anomalies(
    spark, tmp_path, monkeypatch
):
    compared_event_ids = []
    original_revise = KeyedStore.revise

    def spy_revise(self, updates_df, load_id, among):
        compared_event_ids.extend(row.event_id for row in updates_df.collect())
        return original_revise(self, updates_df, load_id, among)

    monkeypatch.setattr(KeyedStore, "revise", spy_revise)
    scans = [(1, "P", at(0)), (2, "P", at(1)), (3, "P", at(40)), (4, "Q", at(0))]
    stream_df = FileStreamSource(spark, tmp_path, "tracking_events").receive(scans)
    AnomalyTracker(spark, str(tmp_path / "out")).start(stream_df).awaitTermination()
    assert compared_event_ids == [3]


def test_micro_batch_scans_are_read_without_state_rows(spark, tmp_path, monkeypatch):
    scanned_row_counts = []
    original_append = EventHistory.append

    def spy_append(self, events_df, load_id):
        scanned_row_counts.append(count_scanned_rows(events_df))
        original_append(self, events_df, load_id)

    monkeypatch.setattr(EventHistory, "append", spy_append)
    scans = [(event_id, f"P{event_id % 3}", at(event_id)) for event_id in range(7)]
    stream_df = FileStreamSource(spark, tmp_path, "tracking_events").receive(scans)
    AnomalyTracker(spark, str(tmp_path / "out")).start(stream_df).awaitTermination()
    assert scanned_row_counts == [len(scans)]


def test_anomaly_tracker_skips_invalid_scans_and_deduplicates(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "tracking_events")
    tracker = AnomalyTracker(spark, str(tmp_path / "out"))
    invalid_scans = [(1, None, at(0)), (2, "P", None)]
    tracker.start(source.receive(invalid_scans)).awaitTermination()
    assert tracker.anomalies.last_load() is None

    duplicate_scans = [(3, "P", at(0)), (4, "P", at(30))] * 2
    tracker.start(source.receive(invalid_scans + duplicate_scans)).awaitTermination()
    assert collect_by_key(
        tracker.anomalies.read(), "event_id", "time_since_last_event"
    ) == {4: 30}


def test_running_stream_processes_new_files(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "tracking_events")
    tracker = StatusTracker(spark, str(tmp_path / "out"))
    query = tracker.start(
        source.receive([(2, "P", at(5), "At facility")]), every="1 second"
    )
    try:
        query.processAllAvailable()
        source.receive([(3, "P", at(1), "In transit"), (4, "Q", at(1), "Delivered")])
        query.processAllAvailable()
        hours = collect_by_key(
            tracker.statuses.read(), "shipment_id", "estimated_hours_remaining"
        )
        assert hours == {"P": 18, "Q": 0}
    finally:
        query.stop()


@pytest.mark.parametrize("recent_scans", [3, MAX_RECENT_SCANS])
def test_trackers_match_batch_result_for_out_of_order_scans(
    strained_spark, awkward_tables, tmp_path, crash_after_next_load, recent_scans
):
    scans_df = TableCatalog(strained_spark, awkward_tables).raw("tracking_events")
    source = FileStreamSource(strained_spark, tmp_path, "tracking_events")
    status_tracker = StatusTracker(strained_spark, str(tmp_path / "statuses"))
    anomaly_tracker = AnomalyTracker(
        strained_spark, str(tmp_path / "anomalies"), 120, recent_scans
    )
    rows = records(scans_df)
    for batch_index in range(3):
        stream_df = source.receive(rows[batch_index::3])
        if batch_index == 1:
            crash_after_next_load(anomaly_tracker.anomalies)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                anomaly_tracker.start(stream_df).awaitTermination()
        for query in (
            status_tracker.start(stream_df),
            anomaly_tracker.start(stream_df),
        ):
            query.awaitTermination()

    statuses_df = status_tracker.statuses.read()
    anomalies_df = anomaly_tracker.anomalies.read()
    assert_same_rows(
        statuses_df, tracking.get_latest_status(scans_df).select(statuses_df.columns)
    )
    empty_transitions_df = create_df(
        strained_spark, "from_location string, to_location string, status string", []
    )
    batch_result_df = tracking.anomalies(
        tracking.build_timeline(scans_df), empty_transitions_df
    )
    expected_df = batch_result_df.filter("is_delay OR is_status_regression").select(
        anomalies_df.columns
    )
    assert_same_rows(anomalies_df, expected_df)


def test_rocksdb_row_count_tracking_is_opt_in(spark):
    session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    with use_rocksdb_state_store(session):
        assert session.conf.get(config_key, None) == "false"
    assert session.conf.get(config_key, None) is None

    session.conf.set(config_key, "true")
    with use_rocksdb_state_store(session):
        assert session.conf.get(config_key) == "true"
    assert session.conf.get(config_key) == "true"
