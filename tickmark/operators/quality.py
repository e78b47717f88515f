"""Ledger data quality checks: control totals, invalid lines, duplicates and numbering gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.functions.keys import all_not_null, is_blank, journal_id, alias_columns
from tickmark.operators.joins import Groups
from tickmark.operators.ordering import with_maxima_before
from tickmark.sources.schemas import (
    ACCOUNT,
    LINE_KEY,
    AMOUNT,
    DATE,
    DOCUMENT,
    JOURNAL,
    LEDGER_SCHEMA,
    LINE,
    UNIT,
    UNIT_YEAR,
    YEAR,
)


def compute_control_totals(ledger: DataFrame) -> DataFrame:
    """Compute line and journal counts and debit and credit totals per unit and year.

    Lines are also counted by amount category. Null keys form their own groups.
    """
    return ledger.groupBy(*alias_columns([UNIT, YEAR], UNIT_YEAR)).agg(
        F.count("*").alias("line_count"),
        F.expr(f"count_if({AMOUNT} is null) as null_lines"),
        F.expr(f"count_if({AMOUNT} = 0) as zero_lines"),
        F.count_if((F.col(AMOUNT) != 0) & (F.abs(AMOUNT) <= money.EPSILON)).alias(
            "tiny_lines"
        ),
        F.count_if(~money.is_finite(AMOUNT)).alias("nonfinite_lines"),
        F.count_distinct(JOURNAL).alias("journal_count"),
        money.finite_sum(money.debits(AMOUNT)).alias("debit_total"),
        money.finite_sum(money.credits(AMOUNT)).alias("credit_total"),
    )


def with_rebuilt_id(ledger: DataFrame) -> DataFrame:
    """Rebuild each line's journal id from its unit, document number and year."""
    return ledger.withColumn(JOURNAL, _rebuild_journal_id())


def find_id_mismatches(ledger: DataFrame) -> DataFrame:
    """Find stored journal ids that are missing, differ from the rebuilt id, or can't be rebuilt."""
    mismatch_type = (
        F.when(F.isnull("expected_id"), "unbuildable")
        .when(F.isnull("stored_id"), "missing")
        .otherwise("different")
    )
    return (
        ledger.select(
            F.col(JOURNAL).alias("stored_id"),
            _rebuild_journal_id().alias("expected_id"),
            AMOUNT,
        )
        .filter("(stored_id = expected_id) is not true")
        .groupBy("stored_id", "expected_id")
        .agg(
            mismatch_type.alias("problem"),
            F.count("*").alias("line_count"),
            money.finite_sum(AMOUNT).alias("total"),
        )
    )


def conform_legacy_ledger(legacy_ledger: DataFrame) -> DataFrame:
    """Cast a legacy export (typed years, dates and amounts; no journal id) to the ledger schema."""
    columns = [
        F.col(field.name).cast(field.dataType).alias(field.name)
        for field in LEDGER_SCHEMA
    ]
    return with_rebuilt_id(legacy_ledger).select(columns)


def with_quarantine_reason(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Add a quarantine `reason` to each line, null for valid lines."""
    known_accounts = chart.selectExpr(f"account_number as {ACCOUNT}", "true as listed")
    has_missing_key = F.greatest(
        *[is_blank(name) for name in (UNIT, YEAR, ACCOUNT, JOURNAL, LINE)]
    )
    reason = (
        F.when(has_missing_key, "missing_key")
        .when(money.is_null_or_non_finite(AMOUNT), "bad_amount")
        .when(dates.parse_date(DATE).isNull(), "bad_date")
        .when(F.isnull("listed"), "unknown_account")
    )
    validated_df = (
        Groups.of(known_accounts, [ACCOUNT])
        .look_up(ledger)
        .withColumn("reason", reason)
    )
    return validated_df.select(*ledger.columns, "reason")


def repeated_lines(ledger: DataFrame) -> DataFrame:
    """Find duplicate line keys and the amount by which exact duplicates inflate the ledger.

    Nearly every key is unique, so partial aggregation saves nothing. A first pass shuffles only key
    hashes, and full rows are compared only where a hash occurs more than once.
    """
    lines = ledger.filter(all_not_null(LINE_KEY)).withColumn(
        "digest", F.xxhash64(*LINE_KEY)
    )
    duplicate_hashes = Groups.of(
        lines.groupBy("digest").count().filter("count > 1"), ["digest"], "count"
    )
    return (
        duplicate_hashes.candidates(lines)
        .groupBy(*ledger.columns)
        .agg(F.count("*").alias("times"))
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("times").alias("copies"),
            F.count("*").alias("versions"),
            money.finite_sum(AMOUNT, times="times - 1").alias("excess_amount"),
        )
        .filter("copies > 1")
    )


def find_numbering_gaps(ledger: DataFrame) -> DataFrame:
    """Find ranges of missing document numbers between existing ones, per unit and year.

    Numbers are packed into 64-bit bitmaps, which shrinks the shuffle by up to a factor of 64.
    """
    document_number = F.when(
        F.col(DOCUMENT).rlike(r"\A[0-9]{1,18}\z"), F.col(DOCUMENT)
    ).cast("long")
    numbers_expr = "filter(sequence(word << 6, (word << 6) + 63), n -> getbit(bits, int(n & 63)) = 1)"
    bitmaps = (
        ledger.filter(all_not_null([UNIT, YEAR]))
        .select(
            *alias_columns([UNIT, YEAR], UNIT_YEAR), document_number.alias("number")
        )
        .groupBy(*UNIT_YEAR, F.expr("number >> 6 as word"))
        .agg(F.expr("bit_or(1L << int(number & 63)) as bits"))
        .filter("bits is not null")
    )
    explode_expr = "posexplode(numbers) as (position, number)"
    return (
        with_maxima_before(
            bitmaps, UNIT_YEAR, ["word"], before=F.expr(f"array_max({numbers_expr})")
        )
        .withColumn("numbers", F.expr(numbers_expr))
        .selectExpr("*", explode_expr)
        .selectExpr(
            *UNIT_YEAR,
            "coalesce(get(numbers, position - 1), before) + 1 as first_missing",
            "number - 1 as last_missing",
        )
        .withColumn("missing_count", F.expr("last_missing - first_missing + 1"))
        .filter("missing_count > 0")
    )


def _rebuild_journal_id() -> Column:
    return journal_id(UNIT, DOCUMENT, F.col(YEAR).cast("string"))
