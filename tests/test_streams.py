"""Tests that final streaming results are independent of batching, arrival order and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import tables
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.tables import NEW_YEAR, Balance, Line, make_change, journal
from tickmark import cli
from tickmark.plans import streams
from tickmark.plans.books import Books
from tickmark.sources.schemas import LINE_KEY, AMOUNT, JOURNAL, LEDGER_SCHEMA
from tickmark.sources.stored import DELETED, StoredTable
from tickmark.streaming import feed, ledger, monitors, running
from tickmark.streaming.running import CHECKPOINT_FOLDER, Arrivals

LANDED_COLUMNS = [
    "change_id",
    "change_day",
    "change_type",
    *LINE_KEY,
    AMOUNT,
    "outcome",
]

STREAMS = {
    "unbalanced journals": (
        "general_ledger",
        lambda books, source, output: ledger.unbalanced_journals(
            books.spark, source, output
        ),
        streams.STREAM_UNBALANCED_JOURNALS_SQL,
    ),
    "completeness": (
        "general_ledger",
        lambda books, source, output: ledger.completeness(
            books.spark, source, books.tb, output
        ),
        streams.STREAM_COMPLETENESS_SQL,
    ),
    "ingest": (
        "ledger_feed",
        lambda books, source, output: feed.ingest(books.spark, source, output).select(
            LANDED_COLUMNS
        ),
        streams.STREAM_FEED_INGEST_SQL,
    ),
    "upsert": (
        "ledger_feed",
        lambda books, source, output: feed.upsert_ledger(
            books.spark, books.gl, source, output
        ),
        streams.STREAM_LEDGER_UPSERT_SQL,
    ),
    "posting windows": (
        "ledger_feed",
        lambda books, source, output: monitors.posting_windows(
            books.spark, source, output
        ),
        streams.STREAM_POSTING_WINDOWS_SQL,
    ),
    "overdue journals": (
        "ledger_feed",
        lambda books, source, output: monitors.overdue_journals(
            books.spark, source, output
        ),
        streams.STREAM_OVERDUE_JOURNALS_SQL,
    ),
}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new file in the stream's input directory."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_input_file(table, *rows):
        staged_file = Path(tables.write(tmp_path / "underway", table, rows))
        staged_file.rename(input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
        return Arrivals(str(input_dir))

    return write_input_file


def delete_last_commit(output):
    """Delete each checkpoint's last commit to simulate a crash just after the batch was written."""
    for commits_dir in Path(output, CHECKPOINT_FOLDER).glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("table, run, statement", STREAMS.values(), ids=STREAMS)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    spark, odd_books, tmp_path, table, run, statement
):
    books = Books(spark, odd_books)
    input_dir = tmp_path / "inbox"
    output = f"{tmp_path}/out"
    input_dir.mkdir()
    source = Arrivals(str(input_dir), files_per_batch=1)
    first_file, *remaining_files = sorted(
        Path(books.path(table)).iterdir(), reverse=True
    )
    shutil.copy(first_file, input_dir)
    run(books, source, output)
    delete_last_commit(output)
    for file in remaining_files:
        shutil.copy(file, input_dir)
    assert_matches_sql(run(books, source, output), odd_books, statement)


@pytest.mark.parametrize("name", ["unbalanced journals", "ingest", "overdue journals"])
def test_stream_starts_with_empty_input_dir(spark, odd_books, tmp_path, name):
    (tmp_path / "inbox").mkdir()
    run = STREAMS[name][1]
    assert run(
        Books(spark, odd_books), Arrivals(f"{tmp_path}/inbox"), f"{tmp_path}/out"
    ).isEmpty()


def test_journal_is_reported_only_while_unbalanced(spark, deliver, tmp_path):
    for amount, expected in [
        (5.0, [("J", 1, 5.0)]),
        (-5.0, []),
        (1.0, [("J", 3, 1.0)]),
    ]:
        source = deliver("general_ledger", *journal("J", amount))
        assert_rows_equal(
            ledger.unbalanced_journals(spark, source, f"{tmp_path}/out"), expected
        )


def test_stream_with_trigger_interval_runs_until_stopped(spark, deliver, tmp_path):
    source = Arrivals(
        deliver("general_ledger", *journal("J", 5.0)).path, interval="1 second"
    )
    output_table = StoredTable(
        spark, f"{tmp_path}/out/{ledger.UNBALANCED_TABLE}", [JOURNAL]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ledger.unbalanced_journals, spark, source, f"{tmp_path}/out"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            deliver("general_ledger", *journal("J", 2.0))
            query.processAllAvailable()
            assert_rows_equal(output_table.read(), [("J", 2, 7.0)])
        finally:
            query.stop()
    assert_rows_equal(future.result(), [("J", 2, 7.0)])


def test_completeness_reports_difference_until_lines_arrive(spark, deliver, tmp_path):
    tb = tables.write(tmp_path / "tb.parquet", "trial_balance", [Balance(ending=5.0)])
    for lines, activity in [([], 0.0), (journal("J", 5.0), 5.0)]:
        source = deliver("general_ledger", *lines)
        report = ledger.completeness(spark, source, tb, f"{tmp_path}/out")
        assert_rows_equal(
            report, [("U1", "2023", "100", 0.0, activity, 5.0, activity - 5)]
        )


def test_stale_update_does_not_restore_deleted_line(spark, deliver, tmp_path):
    gl = tables.write(tmp_path / "gl.parquet", "general_ledger", [Line(), Line()])
    for change in [make_change(9, "D", Line()), make_change(3, "U", Line(amount=1.0))]:
        source = deliver("ledger_feed", change)
        assert feed.upsert_ledger(spark, gl, source, f"{tmp_path}/out").isEmpty()


def test_out_of_order_file_can_retract_alert(spark, deliver, tmp_path):
    opening = make_change(1, "I", Line(amount=5.0))
    closing = make_change(2, "I", Line(amount=-5.0), made=1)
    for change, expected in [
        (opening, [("J", NEW_YEAR, 5.0, 5.0, False)]),
        (closing, []),
    ]:
        source = deliver("ledger_feed", change)
        assert_rows_equal(
            monitors.overdue_journals(spark, source, f"{tmp_path}/out"), expected
        )


def test_late_changes_are_deduplicated_in_side_output(spark, deliver, tmp_path):
    late_change = make_change(2, "I", Line(amount=7.0), delay=24.5)
    source = deliver(
        "ledger_feed",
        make_change(1, "I", Line(amount=5.0), delay=24),
        late_change,
        late_change,
    )
    cli.main(["stream-windows", "--feed", source.path, "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/{monitors.LATE_CHANGES_TABLE}").select(
            "change_id"
        ),
        [(2,)],
    )


def test_accepted_changes_are_partitioned_by_utc_date(spark, deliver, tmp_path):
    changes = [
        make_change(1, "I", Line(), made=23.9),
        make_change(2, "U", Line(), made=24),
    ]
    feed.ingest(spark, deliver("ledger_feed", *changes), f"{tmp_path}/out")
    partitions = sorted(
        path.name
        for path in (tmp_path / "out" / feed.ACCEPTED_TABLE).glob("change_day=*")
    )
    assert partitions == ["change_day=2025-01-01", "change_day=2025-01-02"]


def count_tombstones(spark, table_path):
    return spark.read.parquet(f"{table_path}/*.changes").filter(DELETED).count()


def test_unreported_journals_get_no_tombstones(spark, deliver, tmp_path):
    for batch, amount in enumerate([5.0, 1.0, -6.0, 0.001]):
        balanced_lines = [
            line for n in range(50) for line in journal(f"{batch}-{n}", 1.0, -1.0)
        ]
        source = deliver("general_ledger", *balanced_lines, *journal("J", amount))
    rate_limited_source = Arrivals(source.path, files_per_batch=1)
    assert ledger.unbalanced_journals(
        spark, rate_limited_source, f"{tmp_path}/out"
    ).isEmpty()
    assert count_tombstones(spark, tmp_path / "out" / ledger.UNBALANCED_TABLE) == 1


def test_in_order_changes_do_not_reread_received_lines(spark, deliver, tmp_path):
    for batch, hours in enumerate([0, 0, 1, 2]):
        lines = [Line(amount=1.0), *journal(f"balanced {batch}", 1.0, -1.0)]
        changes = [
            make_change(3 * batch + n, "I", line, hours) for n, line in enumerate(lines)
        ]
        alerts = monitors.overdue_journals(
            spark, deliver("ledger_feed", *changes), f"{tmp_path}/out"
        )
        for file in (tmp_path / "out" / monitors.RECEIVED_LINES_TABLE).glob("*/part-*"):
            file.write_text("made unreadable for the test")
    assert_rows_equal(alerts, [("J", NEW_YEAR, 3.0, 4.0, False)])
    assert count_tombstones(spark, tmp_path / "out" / monitors.ALERTS_TABLE) == 0


def test_earlier_opening_time_makes_on_time_lines_overdue(spark, deliver, tmp_path):
    on_time = [
        make_change(n, "I", line, made=n)
        for n, line in enumerate(journal("J", 5.0, -5.0), 1)
    ]
    alert = ("J", NEW_YEAR, 5.0, 0.0, True)
    for changes, expected in [(on_time, []), ([make_change(3, "I", Line())], [alert])]:
        source = deliver("ledger_feed", *changes)
        assert_rows_equal(
            monitors.overdue_journals(spark, source, f"{tmp_path}/out"), expected
        )


@pytest.mark.parametrize("chosen, expected", [(None, 11), (3, 3)])
def test_state_partition_count_is_independent_of_initial_input(
    spark, deliver, tmp_path, monkeypatch, chosen, expected
):
    monkeypatch.setitem(running.STATE_DEFAULTS, running.SHUFFLE_PARTITIONS_KEY, "11")
    new_session = spark.newSession()
    new_session.conf.unset(running.SHUFFLE_PARTITIONS_KEY)
    source = Arrivals(
        deliver("general_ledger", Line(amount=1.0)).path, state_partitions=chosen
    )
    ledger.unbalanced_journals(new_session, source, f"{tmp_path}/out")
    assert (
        len(list(tmp_path.glob(f"out/{CHECKPOINT_FOLDER}/*/state/0/[0-9]*")))
        == expected
    )


def test_missing_amount_column_fails_stream_at_startup_or_runtime(
    spark, deliver, tmp_path
):
    source = deliver("general_ledger", Line(amount=1.0))
    lines = source.read(spark, LEDGER_SCHEMA)
    invalid_table = tables.create_arrow_table("general_ledger", [Line()]).drop_columns(
        AMOUNT
    )
    pq.write_table(invalid_table, f"{source.path}/later.parquet")
    with pytest.raises(StreamingQueryException, match=f"lacks the column {AMOUNT}"):
        source.run(
            spark,
            f"{tmp_path}/a",
            {"lines": running.build_append_sink(lines, f"{tmp_path}/a/gl")},
        )
    with pytest.raises(ValueError, match=f"expected {AMOUNT}"):
        ledger.unbalanced_journals(spark, source, f"{tmp_path}/b")
