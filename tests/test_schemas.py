"""Test that a schema mismatch in any input file raises instead of producing a clean audit."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import tables
from tests.comparing import collect_rows
from tests.tables import Balance, Line, make_change
from tickmark.jobs import audit, loading, resumable, stack, updating
from tickmark.plans import deliveries, reports
from tickmark.plans.books import Books
from tickmark.sources import folders, footers, readers
from tickmark.sources.schemas import SchemaMismatch

SCHEMA_MUTATIONS = {
    "renamed": lambda table: table.rename_columns({table.column_names[-2]: "amount"}),
    "reordered": lambda table: table.select(table.column_names[::-1]),
    "retyped": lambda table: table.set_column(3, table.column_names[3], pa.array([1])),
    "extra": lambda table: table.append_column("note", pa.array(["x"])),
    "missing": lambda table: table.drop_columns(table.column_names[-2]),
}
VALID_TABLES = {
    "general_ledger": tables.create_arrow_table("general_ledger", [Line(amount=500.0)]),
    "trial_balance": tables.create_arrow_table("trial_balance", [Balance()]),
}


def write_tables_with_bad_file(folder, bad_table, bad_file_index, mutate_schema):
    """Write both tables as three files each, applying a schema mutation to a single file."""
    for name, table in VALID_TABLES.items():
        (folder / f"{name}.parquet").mkdir()
        for index in range(3):
            content = (
                mutate_schema(table)
                if (name, index) == (bad_table, bad_file_index)
                else table
            )
            pq.write_table(
                content, folder / f"{name}.parquet" / f"{index} [50%].parquet"
            )


@pytest.mark.parametrize("spoil", SCHEMA_MUTATIONS.values(), ids=SCHEMA_MUTATIONS)
@pytest.mark.parametrize("file", [0, 2], ids=["first", "later"])
@pytest.mark.parametrize("name", VALID_TABLES)
def test_schema_mismatch_fails_every_job_before_writing(
    spark, tmp_path, name, file, spoil
):
    write_tables_with_bad_file(tmp_path, name, file, spoil)
    books = Books(spark, str(tmp_path))
    output_dir = f"{tmp_path}/out"
    existing_file = Path(
        tables.write(Path(output_dir, audit.UNBALANCED, "old"), "general_ledger", [])
    )
    is_ledger = name == "general_ledger"
    validate = deliveries.validate_gl if is_ledger else deliveries.validate_tb
    report = reports.unbalanced_journals if is_ledger else reports.tb_by_account
    jobs = [
        lambda: audit.run(spark, books.gl, books.tb, output_dir, audit.VALIDATED),
        lambda: resumable.run(spark, books.gl, books.tb, output_dir),
        lambda: stack.run(spark, books.gl, books.tb, output_dir, 2),
        lambda: validate(spark, books.folder),
        lambda: report(spark, books.folder),
    ]
    if is_ledger:
        jobs.append(
            lambda: loading.quarantine(spark, books.gl, books.path("chart"), output_dir)
        )
    for job in jobs:
        with pytest.raises(SchemaMismatch):
            job()
    assert set(Path(output_dir).rglob("*")) == {existing_file, existing_file.parent}

    expected = {name: (books.path(name), deliveries.EXPECTED_SCHEMAS[name])}
    checks = loading.check_schemas(spark, expected).collect()
    assert not any(row.table_ok for row in checks) and not all(
        row.column_ok for row in checks
    )


def test_schemas_of_many_files_are_compared_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "FEW_FILES", 2)
    write_tables_with_bad_file(
        tmp_path, "trial_balance", 1, SCHEMA_MUTATIONS["reordered"]
    )
    books = Books(spark, str(tmp_path))
    assert len(footers.distinct_schemas(spark, f"{books.gl}/*.parquet")) == 1
    with pytest.raises(SchemaMismatch, match="column 1"):
        books.balance()


def test_schemas_are_validated_on_hadoop_only_filesystems(spark, tmp_path):
    write_tables_with_bad_file(
        tmp_path, "trial_balance", 1, SCHEMA_MUTATIONS["missing"]
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.books.link./in", tmp_path.as_uri()
    )
    books = Books(spark, "viewfs://books/in")
    assert books.ledger().count() == 3
    with pytest.raises(SchemaMismatch):
        books.balance()


def test_inferred_schemas_must_match_except_for_column_order(spark, tmp_path):
    ledger = VALID_TABLES["general_ledger"]
    for index, table in enumerate([ledger, SCHEMA_MUTATIONS["reordered"](ledger)]):
        pq.write_table(table, tmp_path / f"{index}.parquet")
    assert (
        collect_rows(readers.read_with_inferred_schema(spark, str(tmp_path)))
        == [Line(amount=500.0)] * 2
    )
    pq.write_table(SCHEMA_MUTATIONS["missing"](ledger), tmp_path / "2.parquet")
    with pytest.raises(SchemaMismatch, match="gl_local_amount"):
        readers.read_with_inferred_schema(spark, str(tmp_path))


def test_read_ledger_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        readers.read_ledger(spark, str(tmp_path))


def test_upsert_rejects_feed_without_amount_column(spark, tmp_path):
    gl = tables.write(tmp_path / "gl.parquet", "general_ledger", [Line()])
    feed = tables.create_arrow_table(
        "ledger_feed", [make_change(1, "U", Line())]
    ).drop_columns("gl_local_amount")
    pq.write_table(feed, tmp_path / "feed.parquet")
    with pytest.raises(SchemaMismatch, match="expected gl_local_amount double"):
        updating.upsert_ledger(spark, gl, f"{tmp_path}/feed.parquet", f"{tmp_path}/out")


def test_schema_check_reports_legacy_ledger_mismatches(spark, odd_books):
    rows = collect_rows(deliveries.schema_check(spark, odd_books))
    assert len(rows) == 3 * 8 + 2 * 5
    assert {row[0] for row in rows if not row[7]} == {"legacy_ledger"}
    assert [row[1] for row in rows if not row[6]] == [2, 3, 4, 5, 7, 8]
    amount_mismatch = (
        "gl_local_amount",
        "double",
        "gl_local_amount",
        "decimal(18,2)",
        False,
        False,
    )
    assert ("legacy_ledger", 7, *amount_mismatch) in rows
