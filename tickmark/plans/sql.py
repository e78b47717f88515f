"""Pieces of DuckDB SQL that the statements beside the queries share."""

LEDGER_COLUMNS = """gl_business_unit_code, gl_doc_number, gl_fiscal_year, gl_line_number,
    gl_effective_date, gl_account_number, gl_local_amount, gl_journal_id"""
LINE_COLUMNS = """gl_journal_id, gl_line_number, gl_effective_date, gl_account_number,
    gl_local_amount"""
KEY = "business_unit_code, fiscal_year, account_number"
KEY_NOT_NULL = "business_unit_code || fiscal_year || account_number is not null"


def exact_amount(amount: str) -> str:
    """An amount rounded to six decimals; null, NaN and infinities give 0."""
    return f"case when isfinite({amount}) then {amount}::varchar::decimal(28, 6) else 0 end"


def non_finite(amount: str) -> str:
    """What `exact` leaves out."""
    return f"case when not isfinite({amount}) then {amount} else 0 end"


def select_lines(table: str) -> str:
    """Ledger rows with the report's key names, an exact `amount`, its `rest` and a valid `day`."""
    return f"""
    select *, gl_business_unit_code as business_unit_code, gl_fiscal_year as fiscal_year,
        gl_account_number as account_number,
        {exact_amount("gl_local_amount")} as amount, {non_finite("gl_local_amount")} as rest,
        case when regexp_full_match(gl_effective_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            then try_cast(gl_effective_date as date) end as day
    from {table}"""


def select_balances(table: str) -> str:
    """Trial balance rows with the report's key names and exact amounts."""
    return f"""
    select *, tb_business_unit_code as business_unit_code, tb_fiscal_year as fiscal_year,
        tb_account_number as account_number,
        {exact_amount("tb_amount_opening_balance")} as opening,
        {non_finite("tb_amount_opening_balance")} as opening_rest,
        {exact_amount("tb_amount_ending_balance")} as ending,
        {non_finite("tb_amount_ending_balance")} as ending_rest
    from {table}"""


LINES_CTE = f"lines as ({select_lines('general_ledger')})"
BALANCES_CTE = f"balances as ({select_balances('trial_balance')})"

# Follows LINES.
JOURNALS_CTE = """journals as (
    select gl_journal_id, sum(amount) as total, min(business_unit_code) as business_unit_code,
        min(fiscal_year) as fiscal_year
    from lines where gl_journal_id is not null group by all
), unbalanced as (from journals where abs(total) >= 0.005)"""

ENTRIES_CTE = f"""{LINES_CTE}, {BALANCES_CTE}, entries as (
    select {KEY}, 0::decimal(28, 6) as opening, amount, 0::decimal(28, 6) as ending,
        true as is_line, gl_journal_id
    from lines
    union all
    select {KEY}, opening, 0, ending, false, null from balances
)"""

# Aggregates over `entries`.
FIGURES = """sum(opening)::double as opening_balance, sum(amount)::double as activity,
    sum(ending)::double as ending_balance, sum(opening + amount - ending)::double as difference"""

UNRECONCILED_CTE = f"""{ENTRIES_CTE}, failing as (
    select {KEY}, sum(opening + amount - ending) as difference
    from entries where {KEY_NOT_NULL} group by all having abs(difference) >= 0.005
)"""

# The ledger after the feed, with the change that supplied each line.
UPDATED_LEDGER_CTE = f"""winners as (
    from ledger_feed
    where change_type in ('I', 'U', 'D') and gl_journal_id || gl_line_number is not null
    qualify row_number() over (
        partition by gl_journal_id, gl_line_number order by change_id desc) = 1
), updated as (
    select {LEDGER_COLUMNS}, null::bigint as last_change_id
    from general_ledger anti join winners using (gl_journal_id, gl_line_number)
    union all
    select {LEDGER_COLUMNS}, change_id from winners where change_type != 'D'
), new_lines as ({select_lines("updated")})"""
