"""Exact arithmetic on amounts that are stored as doubles.

Floating-point sums depend on the order of addition, so a journal that is off by exactly half a cent
would be reported nondeterministically. This module first rounds every amount to six decimal
places (HALF_UP, ties away from zero) and then sums exactly.

Summing Spark decimals is also exact, but halves scan throughput. Instead, each amount is split into
millions, units and millionths, which are summed as 64-bit integers and recombined once per group.
This supports trillions of rows without overflow. An amount or a total of 1e22 or more raises an
error, whether or not the session is in ANSI mode.

Amounts are passed as SQL expression strings, usually just a column name.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,6)"
PART_COLUMNS = ["millions", "units", "millionths"]

# Audit thresholds: the smallest amount that rounds to a cent, and the largest treated as noise.
HALF_CENT = Decimal("0.005")
EPSILON = 0.00001


def is_finite(amount: str) -> Column:
    """Return whether the amount is finite: false for NaN and infinities, null for null."""
    return F.expr(_is_finite(amount))


def is_null_or_non_finite(amount: str) -> Column:
    """Return whether the amount is null, NaN or infinite."""
    return F.expr(f"{_is_finite(amount)} is not true")


def to_decimal(amount: str) -> Column:
    """Convert an amount to a decimal with scale 6. Null, NaN and infinities become 0."""
    return F.expr(
        f"case when {_is_safe_to_round(amount)} then bigint(rint({amount} * 1e6)) * 0.000001BD"
        f" when {_is_finite(amount)} then {_as_money(amount)} else 0 end"
    )


def round_amount(amount: str) -> Column:
    """Return `to_decimal` as the nearest double, for comparing and hashing rather than summing."""
    return F.expr(
        f"case when {_is_safe_to_round(amount)} then rint({amount} * 1e6) / 1e6"
        f" when {_is_finite(amount)} then double({_as_money(amount)}) else 0D end"
    )


def exact_sum(amount: str, times: str = "1") -> Column:
    """Sum amounts exactly as a decimal. Null, NaN and infinite amounts count as 0.

    `times` is an integer SQL expression that multiplies each rounded amount.
    """
    return F.expr(_as_decimal(*_part_sum_exprs(amount, times)))


def sum_parts(amount: str, in_cents: bool = False) -> list[Column]:
    """Return `exact_sum` as integer `PART_COLUMNS`, which add and subtract faster than decimals."""
    parts = _part_sum_exprs(amount, "1")
    if in_cents:
        total = f"round({_as_decimal(*parts)}, 2)"
        parts = [f"{total} div 1000000", "0L", f"bigint({total} % 1000000 * 1000000)"]
    return [F.expr(part) for part in parts]


def finite_sum(amount: str, times: str = "1") -> Column:
    """Sum amounts as `exact_sum` does and return the nearest double."""
    return F.expr(combine_parts(*_part_sum_exprs(amount, times)))


def non_finite_sum(amount: str) -> Column:
    """Sum the non-finite amounts that `exact_sum` ignores, giving NaN, an infinity or 0."""
    return F.expr(f"sum(if(not {_is_finite(amount)}, {amount}, 0D))")


def propagating_sum(amount: str) -> Column:
    """Sum amounts exactly and return a double, propagating NaN and infinities."""
    return finite_sum(amount) + non_finite_sum(amount)


def debits(amount: str) -> str:
    """Return SQL for the amount if positive and 0 otherwise, for use with the sum functions."""
    return f"greatest({amount}, 0D)"


def credits(amount: str) -> str:
    """Return SQL for the amount if negative and 0 otherwise, for use with the sum functions."""
    return f"least({amount}, 0D)"


def nan_to_zero(amount: str) -> str:
    """Return SQL that replaces a NaN amount with 0, for use with the sum functions."""
    return f"nanvl({amount}, 0D)"


def is_off(total: Column | str) -> Column:
    """Return whether a total is nonzero when rounded to cents (HALF_UP). True for NaN."""
    return F.abs(total) >= HALF_CENT


def in_cents(total: Column | str) -> Column:
    """Round a decimal total to cents (HALF_UP)."""
    return F.round(total, 2)


def as_doubles(*col_names: str) -> list[Column]:
    """Cast decimal columns to doubles for reporting, preserving their names."""
    return [F.expr(f"double({name}) as {name}") for name in col_names]


def combine_parts(millions: str, units: str, millionths: str) -> str:
    """Return SQL that combines the `PART_COLUMNS` values into the nearest double.

    If the total in millionths fits in a double's 53-bit significand, one division rounds correctly.
    """
    fits_in_double = (
        f"abs({millions}) < 3e3 and abs({units}) < 3e9 and abs({millionths}) < 3e15"
    )
    fast_path = f"(({millions} * 1000000 + {units}) * 1000000 + {millionths}) / 1e6"
    return f"if({fits_in_double}, {fast_path}, double({_as_decimal(millions, units, millionths)}))"


def _is_finite(amount: str) -> str:
    return f"(abs({amount}) < double('Infinity'))"


def _is_safe_to_round(amount: str) -> str:
    """Return a SQL predicate for whether floating-point rounding to millionths is reliable.

    Below 1e9, a double is within an eighth of a millionth of the decimal it represents, so rounding
    is safe unless the amount is near a tie. Only the few remaining rows need Spark's slower
    string-based decimal conversion.
    """
    return f"abs({amount}) < 1e9 and abs({amount} * 1e6 - rint({amount} * 1e6)) < 0.25D"


def _as_money(expr: str) -> str:
    return f"coalesce(try_cast({expr} as {MONEY_TYPE}), raise_error('money overflow: 1e22 or more'))"


def _split_amount(amount: str) -> tuple[str, str, str]:
    """Return SQL that splits a finite amount into millions, units and millionths (null means 0).

    At 1e15 and above, a double's integer part may differ from the decimal it represents, so these
    rare amounts are cast to decimal first.
    """
    integer_part = f"bigint({amount})"
    in_safe_range = f"abs({amount}) < 1e15"
    remainder = f"(try_cast({amount} as {MONEY_TYPE}) - if({in_safe_range}, {integer_part}, 0)) % 1000000"
    return (
        f"case when {in_safe_range} then {integer_part} div 1000000"
        f" when {_is_finite(amount)} then {_as_money(amount)} div 1000000 end",
        f"if({in_safe_range}, {integer_part} % 1000000, null)",
        f"if({_is_safe_to_round(amount)}, bigint(rint({amount} * 1e6)) - {integer_part} * 1000000,"
        f" bigint({remainder} * 1000000))",
    )


def _part_sum_exprs(amount: str, times: str) -> list[str]:
    factor = "" if times == "1" else f" * ({times})"
    return [f"coalesce(sum({part}{factor}), 0L)" for part in _split_amount(amount)]


def _as_decimal(millions: str, units: str, millionths: str) -> str:
    return _as_money(f"{millions} * 1000000BD + {units} + {millionths} * 0.000001BD")
