"""Column expressions that build, normalize and validate journal and account keys."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def journal_id(
    unit: Column | str, document: Column | str, year: Column | str
) -> Column:
    """Concatenate unit, document number and fiscal year with '-'. Return null if any is null."""
    separator = F.lit("-")
    return F.concat(unit, separator, document, separator, year)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the columns are non-null."""
    return F.expr(" and ".join(f"{name} is not null" for name in columns))


def alias_columns(exprs: Iterable[str], aliases: Iterable[str]) -> list[Column]:
    """Alias each column or SQL expression with the name at the same position in `aliases`."""
    return [
        F.expr(f"{expr} as {alias}") for expr, alias in zip(exprs, aliases, strict=True)
    ]


def is_blank(col_name: str) -> Column:
    """Return whether the string is null, empty or only spaces."""
    return F.col(col_name).isNull() | (F.trim(col_name) == "")


def normalize_text(col_name: str) -> Column:
    """Trim spaces and uppercase ASCII letters, returning null if the result is empty.

    Non-ASCII letters are left unchanged because their case folding is locale-dependent and can
    merge distinct keys.
    """
    uppercased = F.translate(
        F.trim(col_name), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.nullif(uppercased, F.lit(""))


def null_safe_key(expr: str) -> Column:
    """Encode a string as a non-null key, so that nulls compare equal in joins and hashes."""
    return F.expr(f"coalesce('=' || {expr}, '')")
