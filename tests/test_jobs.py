"""Test the batch jobs: output layout, sort order, reruns, recovery and input validation."""

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import tables
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.tables import (
    Balance,
    Line,
    make_change,
    read_rows_per_file,
    journal,
    nulls_first_key,
)
from tickmark import cli
from tickmark.jobs import audit, extracts, loading, resumable, stack, updating
from tickmark.operators import entry_tests, stacking
from tickmark.plans import deliveries, reports, sql
from tickmark.plans.books import Books
from tickmark.sources import readers


@pytest.fixture
def books(spark, odd_books):
    return Books(spark, odd_books)


def assert_ordered(files, *key_indices):
    keys = [
        nulls_first_key(*[row[i] for i in key_indices])
        for file in files
        for row in file
    ]
    assert keys and keys == sorted(keys)


@pytest.mark.parametrize(
    "variant, lines, accounts",
    [
        ("standard", reports.UNBALANCED_LINES_SQL, reports.COMPLETENESS_FULL_SQL),
        (
            "validated",
            reports.UNBALANCED_LINES_EPSILON_SQL,
            reports.COMPLETENESS_TB_LEFT_SQL,
        ),
        (
            "concurrent",
            reports.UNBALANCED_LINES_HALF_EVEN_SQL,
            reports.COMPLETENESS_UNFILLED_SQL,
        ),
    ],
    ids=["standard", "validated", "concurrent"],
)
def test_audit_overwrites_existing_reports_with_sorted_output(
    spark, books, tmp_path, as_if_large, variant, lines, accounts
):
    tables.write(
        tmp_path / audit.UNBALANCED / "stale.parquet", "general_ledger", [Line()]
    )
    input_args = ["--gl", f"{books.gl}/*.parquet", "--tb", books.tb]
    cli.main(["audit", *input_args, "--output", str(tmp_path), "--variant", variant])
    for name, query in [(audit.UNBALANCED, lines), (audit.COMPLETENESS, accounts)]:
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), books.folder, query
        )
    assert_ordered(read_rows_per_file(tmp_path / audit.UNBALANCED), 0, 1)
    assert_ordered(read_rows_per_file(tmp_path / audit.COMPLETENESS), 0, 1, 2)


def test_column_names_are_case_insensitive(spark, books, tmp_path):
    table = tables.create_arrow_table("general_ledger", journal("J", 1.0))
    pq.write_table(
        table.rename_columns(list(map(str.upper, table.column_names))), tmp_path / "gl"
    )
    result = audit.run(
        spark, f"{tmp_path}/gl", books.tb, f"{tmp_path}/out", audit.VALIDATED
    )
    assert_rows_equal(result.unbalanced, [("J", "1", "2023-03-01", "100", 1.0)])


def test_standard_audit_accepts_decimal_amounts(spark, tmp_path):
    ledger = tables.ledger(spark, journal("J", 0.1, 0.2) + journal("K", 5.0, -5.0))
    amount = ledger.gl_local_amount.cast("decimal(18,2)")
    ledger.withColumn("gl_local_amount", amount).write.parquet(f"{tmp_path}/gl")
    tb = tables.write(tmp_path / "tb.parquet", "trial_balance", [Balance(ending=0.25)])
    result = audit.run(spark, f"{tmp_path}/gl", tb, f"{tmp_path}/out")
    assert_rows_equal(
        result.summary(), [("unbalanced", 2, 0.3), ("completeness", 1, 0.05)]
    )


def test_concurrent_audit_writes_both_reports_in_parallel(
    spark, books, tmp_path, monkeypatch
):
    barrier = threading.Barrier(2, timeout=120)
    write_dataset = audit.write_dataset

    def write_after_barrier(df, path):
        barrier.wait()
        return write_dataset(df, path)

    monkeypatch.setattr(audit, "write_dataset", write_after_barrier)
    result = audit.run(spark, books.gl, books.tb, str(tmp_path), audit.CONCURRENT)
    assert_matches_sql(result.summary(), books.folder, reports.AUDIT_RUN_CONCURRENT_SQL)


def test_validated_audit_rejects_output_dir_with_unrelated_files(
    spark, books, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        audit.run(spark, books.gl, books.tb, str(tmp_path), audit.VALIDATED)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_job_rejects_output_path_overlapping_input(spark, books):
    for output_dir in (books.folder, books.gl):
        with pytest.raises(ValueError, match="overlaps"):
            loading.rewrite(spark, books.gl, output_dir)


@pytest.mark.parametrize(
    "partition_rows, run_rows", [(4_000_000, 9999), (500, 9999), (500, 5)]
)
def test_stacked_files_are_sorted_and_never_mix_chunks(
    spark, books, tmp_path, monkeypatch, partition_rows, run_rows
):
    monkeypatch.setattr(stacking, "MAX_RUN_ROWS", run_rows)
    monkeypatch.setattr(stacking, "MAX_PARTITION_ROWS", partition_rows)
    input_args = ["--gl", books.gl, "--tb", books.tb]
    cli.main(
        [
            "stack",
            *input_args,
            "--output",
            str(tmp_path),
            "--number",
            "5",
            "--chunks",
            "2",
        ]
    )
    for name, source_df, year_index, key_indices in [
        (stack.LEDGER_FILE, books.ledger(), 2, (0, 1, 2, 3)),
        (stack.BALANCE_FILE, books.balance(), 1, (0, 1, 2)),
    ]:
        files = read_rows_per_file(tmp_path / name)
        assert spark.read.parquet(f"{tmp_path}/{name}").schema == source_df.schema
        assert sum(map(len, files)) == 5 * source_df.count()
        for file in files:
            assert len({int(row[year_index]) // 2 for row in file}) == 1
            assert_ordered([file], *key_indices)


def test_stacking_past_year_9999_keeps_journal_ids_unique(spark):
    stacked_df = stacking.stack_ledger(
        tables.ledger(spark, [Line()]), copies=10_002, per_chunk=500
    )
    assert_rows_equal(
        stacked_df.select("gl_journal_id"), [(f"U1-1-{n:04d}",) for n in range(10_002)]
    )


def test_rewrite_produces_evenly_sized_range_partitioned_files(
    spark, data_dir, tmp_path
):
    gl = str(data_dir / "sf0.01" / "general_ledger.parquet")
    loading.rewrite(spark, gl, str(tmp_path), file_bytes=25_000)
    files = read_rows_per_file(tmp_path / loading.LEDGER)
    row_counts = [len(file) for file in files]
    assert len(row_counts) > 20 and max(row_counts) < 1.6 * sum(row_counts) / len(
        row_counts
    )
    assert_ordered(files, 7, 3)


def test_rewrite_meets_target_file_size_for_highly_compressed_input(
    spark, data_dir, tmp_path
):
    ledger = pq.read_table(data_dir / "sf0.01" / "general_ledger.parquet")
    write_options = {
        "compression": "zstd",
        "compression_level": 15,
        "use_dictionary": False,
    }
    pq.write_table(ledger.sort_by("gl_journal_id"), tmp_path / "gl", **write_options)
    loading.rewrite(spark, f"{tmp_path}/gl", f"{tmp_path}/out", file_bytes=100_000)
    assert (
        50_000
        < max(path.stat().st_size for path in tmp_path.glob("out/*/part-*"))
        < 150_000
    )


def test_rewrite_limits_sort_partition_size_for_compressible_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loading, "SORT_BYTES", 500_000, raising=False)
    lines = [Line._make([*Line()[:7], f"{n * 7 % 3000:01000}"]) for n in range(3000)]
    tables.write(tmp_path / "gl" / "lines.parquet", "general_ledger", lines)
    assert_rows_equal(
        loading.rewrite(spark, f"{tmp_path}/gl", f"{tmp_path}/out"), lines
    )
    files = read_rows_per_file(tmp_path / "out" / loading.LEDGER)
    assert (
        max(sum(len(line[7]) for line in file) for file in files)
        < 1.5 * loading.SORT_BYTES
    )
    assert_ordered(files, 7, 3)


def test_journal_entry_tests_write_sorted_lines_and_per_test_counts(
    spark, books, tmp_path
):
    chart_path = books.path("chart_of_accounts")
    selected = extracts.journal_entry_tests(
        spark, books.gl, chart_path, str(tmp_path)
    ).collect()
    journal_ids = {row.gl_journal_id for row in selected}
    lines_df = readers.read_ledger(spark, f"{tmp_path}/{extracts.SELECTED_LINES_FILE}")
    assert_rows_equal(
        lines_df,
        [line for line in collect_rows(books.ledger()) if line[7] in journal_ids],
    )
    assert_ordered(read_rows_per_file(tmp_path / extracts.SELECTED_LINES_FILE), 7, 3)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/{extracts.SELECTION_SUMMARY_FILE}"),
        [
            (test, sum(row[test] for row in selected))
            for test in entry_tests.ENTRY_TESTS
        ],
    )


def test_exception_lines_are_sorted_by_account(spark, books, tmp_path, as_if_large):
    extracts.exception_lines(spark, books.gl, books.tb, str(tmp_path))
    assert_ordered(
        read_rows_per_file(tmp_path / extracts.EXCEPTION_LINES_FILE), 0, 2, 5, 7, 3
    )


def test_each_line_is_either_accepted_or_quarantined(spark, books, tmp_path):
    result = loading.quarantine(
        spark, books.gl, books.path("chart_of_accounts"), str(tmp_path)
    )
    accepted_df = readers.read_ledger(spark, f"{tmp_path}/{loading.LEDGER}")
    assert_rows_equal(
        accepted_df.union(result.quarantined.drop("reason")),
        collect_rows(books.ledger()),
    )


def test_resumed_audit_skips_completed_years_and_reruns_the_rest(
    spark, tmp_path, monkeypatch
):
    years = [None, "", "0001", "2023"]
    lines = [line for year in years for line in journal("J", 1.0, 2.0, year=year)]
    gl = tables.write(tmp_path / "gl.parquet", "general_ledger", lines)
    tb = tables.write(tmp_path / "tb.parquet", "trial_balance", [Balance(ending=3.0)])
    output_dir = tmp_path / "out"
    write_dataset = resumable.write_dataset

    def fail_all_but_one_year(df, path):
        if audit.COMPLETENESS in path and not path.endswith("year=0001"):
            raise InterruptedError
        return write_dataset(df, path)

    def get_file_mtimes(year):
        return {
            path: path.stat().st_mtime_ns
            for path in output_dir.glob(f"*/year={year}/part-*")
        }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(resumable, "write_dataset", fail_all_but_one_year)
        resumable.run(spark, gl, tb, str(output_dir))
    assert_rows_equal(
        resumable.finished_years(spark, str(output_dir)), [("0001", 2, 1, 1)]
    )
    completed_files = get_file_mtimes("0001")
    partial_files = get_file_mtimes("2023")

    result_df = resumable.run(spark, gl, tb, str(output_dir))
    assert_rows_equal(result_df, [(year, 2, 1, int(year != "2023")) for year in years])
    assert completed_files and get_file_mtimes("0001") == completed_files
    assert partial_files and get_file_mtimes("2023").keys().isdisjoint(partial_files)
    assert spark.read.parquet(str(output_dir / audit.UNBALANCED)).count() == len(lines)


def test_each_audit_year_reads_only_its_own_partition(
    spark, books, tmp_path, monkeypatch
):
    input_files = {}

    def record_input_files(ledger, balance, output, folder):
        input_files[folder] = ledger.inputFiles() + balance.inputFiles()

    monkeypatch.setattr(resumable, "audit_year", record_input_files)
    resumable.run(spark, books.gl, books.tb, str(tmp_path))
    assert len(input_files) > resumable.YEARS_AT_ONCE
    assert all(
        {Path(file).parent.name for file in input_files[folder]} == {folder}
        for folder in input_files
    )


def test_yearly_reports_are_sorted_within_each_year(
    spark, books, tmp_path, as_if_large
):
    resumable.run(spark, books.gl, books.tb, str(tmp_path))
    assert_ordered(read_rows_per_file(tmp_path / audit.UNBALANCED / "year=2023"), 0, 1)
    assert_ordered(
        read_rows_per_file(tmp_path / audit.COMPLETENESS / "year=2023"), 0, 1, 2
    )


def test_upsert_is_idempotent_and_quarantines_invalid_changes(spark, books, tmp_path):
    feed = books.path("ledger_feed")
    first_run_rows = collect_rows(
        updating.upsert_ledger(spark, books.gl, feed, f"{tmp_path}/a")
    )
    merged_path = updating.get_ledger_table(spark, f"{tmp_path}/a").versions()[0].path
    assert_rows_equal(
        updating.upsert_ledger(spark, merged_path, feed, f"{tmp_path}/b"),
        first_run_rows,
    )
    invalid_df = spark.read.parquet(f"{tmp_path}/a/{updating.INVALID_CHANGES_FILE}")
    assert_rows_equal(
        invalid_df.select("reason").distinct(), [("bad_type",), ("no_address",)]
    )


def test_upsert_creates_new_version_only_for_new_inputs(spark, tmp_path):
    gl = tables.write(tmp_path / "gl.parquet", "general_ledger", [Line()])
    feed = tmp_path / "feed"
    output_dir = f"{tmp_path}/out"
    for version in (0, 1):
        line = Line(amount=float(version))
        tables.write(
            feed / f"{version}.parquet",
            "ledger_feed",
            [make_change(version, "U", line)],
        )
        for _ in range(2):
            assert_rows_equal(
                updating.upsert_ledger(spark, gl, str(feed), output_dir), [line]
            )
        assert (
            updating.get_ledger_table(spark, output_dir).versions()[-1].number
            == version
        )


def test_refresh_matches_full_recompute_regardless_of_previous_feeds(
    spark, books, tmp_path
):
    stale_changes = [
        make_change(
            1, "I", Line(journal="only in this feed", account="new", amount=5.0)
        )
    ]
    previous_feed = tables.write(
        tmp_path / "earlier.parquet", "ledger_feed", stale_changes
    )
    output_dir = f"{tmp_path}/out"
    for feed in (previous_feed, books.path("ledger_feed"), books.path("ledger_feed")):
        changed_df = updating.refresh_completeness(
            spark, books.gl, books.tb, feed, output_dir
        )
    recompute_sql = f"""
        with {sql.UPDATED_LEDGER_CTE}, {sql.ENTRIES_CTE.replace("general_ledger", "updated")}
        select {sql.KEY}, {sql.FIGURES} from entries where {sql.KEY_NOT_NULL} group by all"""
    assert_matches_sql(changed_df, books.folder, deliveries.COMPLETENESS_REFRESH_SQL)
    assert_matches_sql(
        updating.read_completeness_report(spark, output_dir),
        books.folder,
        recompute_sql,
    )


def test_cli_writes_named_query_result(spark, odd_books, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "tb_by_account",
            "--books",
            odd_books,
            "--output",
            str(tmp_path),
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/tb_by_account.parquet")
    assert_matches_sql(result_df, odd_books, reports.TB_BY_ACCOUNT_SQL)
