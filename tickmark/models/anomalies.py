"""Unsupervised anomaly scoring of journals against the other journals in their business unit.

Each score is a surprisal in bits: 1 for a feature value shared by half of the unit's journals, 10
for one in a thousand. Frequencies are counted per journal rather than per line, so a single very
large journal does not skew its unit's baseline.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.operators.joins import Groups
from tickmark.sources import scratch
from tickmark.sources.schemas import ACCOUNT, AMOUNT, DATE, JOURNAL, UNIT, YEAR

# A journal's timing category is the maximum over its lines: a weekday (0 to 6) or one of these.
UNDATED, OUT_OF_YEAR = 7, 8

# Log amounts are quantized to integer steps so that their sums are order-independent. The variance
# floor prevents infinite scores when a unit's amounts are all equal.
STEPS_PER_DECADE = 20
MIN_VARIANCE = 4

SCORE_COMPONENTS = ["account", "amount", "timing"]


def compute_anomaly_scores(ledger: DataFrame) -> DataFrame:
    """Return three component scores per journal, their sum and the highest-scoring component.

    `account_score`: how rarely the unit uses the journal's rarest account and debit/credit pair.
    `amount_score`: how far its largest amount deviates from the unit's typical size, plus how rare
    its round or non-round amount is in the unit. `timing_score`: how rarely the unit posts on that
    day of the week, outside the fiscal year or without a valid date.
    """
    journals = scratch.checkpoint(_extract_journal_features(ledger))
    timing_counts = ", ".join(
        f"count_if(timing = {timing})" for timing in range(OUT_OF_YEAR + 1)
    )
    unit_stats = journals.groupBy("unit").agg(
        F.count("*").alias("journals"),
        F.expr("count_if(is_round) as round_journals"),
        F.expr(f"array({timing_counts}) as timings"),
        F.expr("sum(size) / count(size) as mean"),
        F.expr("sum(size * size) / count(size) as mean_square"),
    )
    variance = f"greatest(mean_square - mean * mean, {MIN_VARIANCE})"
    size_score = f"coalesce(pow(size - mean, 2) / (2 * {variance}), 0) / {math.log(2)}D"
    same_roundness_count = "if(is_round, round_journals, journals - round_journals)"
    scores = {
        "account_score": "log2(greatest(journals / rarest_usage, 1))",
        "amount_score": f"{size_score} + log2(journals / {same_roundness_count})",
        "timing_score": "log2(journals / timings[timing])",
    }
    score_structs = ", ".join(
        f"struct({name}_score as score, '{name}' as name)" for name in SCORE_COMPONENTS
    )
    return (
        Groups.of(unit_stats, ["unit"], "journals")
        .look_up(journals)
        .withColumns({name: F.expr(sql) for name, sql in scores.items()})
        .selectExpr(
            JOURNAL,
            "business_unit_code",
            "line_count",
            *scores,
            f"{' + '.join(scores)} as anomaly_score",
            f"greatest({score_structs}).name as main_reason",
        )
    )


def _extract_journal_features(ledger: DataFrame) -> DataFrame:
    """Return one feature row per journal.

    A journal that spans several units is assigned to the unit of its most frequently used
    (unit, account, sign) combination.
    """
    timing = (
        f"case when day is null then {UNDATED}"
        f" when not startswith({DATE}, {YEAR}) then {OUT_OF_YEAR} else weekday(day) end"
    )
    postings = scratch.checkpoint(
        ledger.filter(F.col(JOURNAL).isNotNull())
        .withColumns(
            {"amount": money.round_amount(AMOUNT), "day": dates.parse_date(DATE)}
        )
        .groupBy(
            JOURNAL,
            UNIT,
            F.xxhash64(UNIT, ACCOUNT, F.signum("amount")).alias("posting"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.expr("max(abs(amount)) as magnitude"),
            F.expr(f"max({timing}) as timing"),
        )
    )
    posting_counts = postings.groupBy("posting").agg(F.count("*").alias("usage"))
    return (
        Groups.of(posting_counts, ["posting"], "usage")
        .look_up(postings)
        .groupBy(JOURNAL)
        .agg(
            F.expr(f"max(struct(usage, {UNIT} as code)).code as business_unit_code"),
            F.sum("lines").alias("line_count"),
            F.expr("min(usage) filter (where magnitude > 0) as rarest_usage"),
            F.expr(f"floor(log10(max(magnitude)) * {STEPS_PER_DECADE}) as size"),
            F.expr("max(magnitude) > 0 and max(magnitude) % 100 = 0 as is_round"),
            F.max("timing").alias("timing"),
        )
        .withColumn("unit", F.xxhash64("business_unit_code"))
    )
