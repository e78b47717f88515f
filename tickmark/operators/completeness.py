"""Completeness report: check that opening balance plus ledger activity equals ending balance."""

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions import money
from tickmark.functions.keys import all_not_null
from tickmark.operators import totals
from tickmark.operators.totals import FIGURES, REPORT_FIGURES
from tickmark.sources.schemas import ACCOUNT_KEY

REPORT_ORDER = ACCOUNT_KEY
_PARTS = [*money.PART_COLUMNS, "rest"]


@dataclass(frozen=True)
class Reconciliation:
    """Options for handling unmatched accounts and invalid amounts during reconciliation.

    `ledger_only`: whether accounts without a balance row keep their key, get a null key, or are
    omitted.
    `missing`: whether missing values are shown as 0, shown as null but treated as 0, or left
    unknown, which also makes the difference null.
    `nan`: whether a NaN amount propagates to its sum, sets the sum to 0, or is skipped.
    `null_keys`: whether keys that contain a null are reported. They never match the other table.
    `in_cents`: whether each sum is rounded to cents before the difference is computed.
    """

    ledger_only: Literal["keyed", "unkeyed", "omitted"] = "keyed"
    missing: Literal["zero", "blank", "unknown"] = "zero"
    nan: Literal["propagates", "zeroes", "skipped"] = "propagates"
    null_keys: bool = True
    in_cents: bool = False

    def sums(self, amount: str, figure: str) -> list[Column]:
        """Sum finite amounts exactly into `money.PART_COLUMNS`, and non-finite ones into `rest`."""
        non_finite_total = money.non_finite_sum(
            money.nan_to_zero(amount) if self.nan == "skipped" else amount
        )
        aggregates = [*money.sum_parts(amount, self.in_cents), non_finite_total]
        if self.nan == "zeroes":
            aggregates = [F.when(~F.isnan(non_finite_total), agg) for agg in aggregates]
        return [agg.alias(f"{figure}_{part}") for agg, part in zip(aggregates, _PARTS)]


COALESCED = Reconciliation()
ROUNDED = replace(COALESCED, in_cents=True)
FULL = Reconciliation(ledger_only="unkeyed", nan="zeroes")
UNFILLED = Reconciliation(
    ledger_only="unkeyed", missing="unknown", nan="skipped", null_keys=False
)
BALANCE_ACCOUNTS = Reconciliation(ledger_only="omitted", missing="blank")


def aggregate_ledger_by_account(ledger: DataFrame) -> DataFrame:
    """Return `line_count` and `activity` per account, including null keys.

    `activity` is null if all of the account's amounts are null.
    """
    return totals.aggregate_ledger(ledger, how=_sum_or_null)


def aggregate_balance_by_account(balance: DataFrame) -> DataFrame:
    """Return `row_count` and the opening and ending balances per account, including null keys.

    A balance is null if it is null in all of the account's rows.
    """
    return totals.aggregate_balance(balance, how=_sum_or_null)


def reconcile(
    ledger: DataFrame, balance: DataFrame, options: Reconciliation = COALESCED
) -> DataFrame:
    """Return opening, activity, ending and `difference` for every account, reconciled or not."""
    return format_report(join_account_totals(ledger, balance, options), options)


def join_account_totals(
    ledger: DataFrame, balance: DataFrame, options: Reconciliation
) -> DataFrame:
    """Full outer join both tables' account totals, keeping the keys and adding `has_balance`."""
    sides = [
        totals.aggregate_ledger(ledger, how=options.sums),
        totals.aggregate_balance(balance, how=options.sums),
    ]
    if not options.null_keys:
        sides = [side.filter(all_not_null(ACCOUNT_KEY)) for side in sides]

    figure_parts = [[f"{name}_{part}" for part in _PARTS] for name in FIGURES]
    figure_parts.append(
        ["({} + {} - {})".format(*operands) for operands in zip(*figure_parts)]
    )
    has_balance = "row_count > 0"
    has_lines = "line_count > 0"
    non_null_conditions = {
        "zero": ["true"] * 4,
        "blank": [has_balance, has_lines, has_balance, "true"],
        "unknown": [
            has_balance,
            has_lines,
            has_balance,
            f"{has_balance} and {has_lines}",
        ],
    }
    figure_exprs = [
        f"if({condition}, {money.combine_parts(*parts)} + {non_finite}, null) as {name}"
        for name, (*parts, non_finite), condition in zip(
            REPORT_FIGURES, figure_parts, non_null_conditions[options.missing]
        )
    ]
    return totals.join_totals(*sides).selectExpr(
        *ACCOUNT_KEY, *figure_exprs, f"{has_balance} has_balance"
    )


def format_report(accounts: DataFrame, options: Reconciliation) -> DataFrame:
    """Select report columns from `join_account_totals` output, applying `options.ledger_only`."""
    if options.ledger_only == "omitted":
        accounts = accounts.filter("has_balance")
    keys = ACCOUNT_KEY
    if options.ledger_only == "unkeyed":
        keys = [f"if(has_balance, {name}, null) as {name}" for name in ACCOUNT_KEY]
    return accounts.selectExpr(*keys, *REPORT_FIGURES)


def _sum_or_null(amount: str, figure: str) -> list[Column]:
    return [F.when(F.count(amount) > 0, money.propagating_sum(amount)).alias(figure)]
