"""Supervised risk scoring that predicts irregular journals from auditors' review labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions import dates, money
from tickmark.operators.joins import Groups
from tickmark.sources import scratch
from tickmark.sources.schemas import ACCOUNT, AMOUNT, DATE, JOURNAL, YEAR

# Model features, aggregated over a journal's lines. These are common indicators of manual override.
FEATURES = {
    "size": "log1p(max(magnitude))",
    "length": "log(count(*))",
    "is_round": "max(magnitude) > 0 and max(magnitude) % 100 = 0",
    "account_rarity": "max(rarity)",
    "on_weekend": "bool_or(weekday(day) >= 5)",
    "at_month_end": "bool_or(day = last_day(day))",
    "is_misdated": f"bool_or(day is null or not startswith({DATE}, {YEAR}))",
}

REGULARIZATION = 0.001


def compute_risk_scores(
    ledger: DataFrame, reviews: DataFrame, reviewed_before: date
) -> DataFrame:
    """Estimate the probability that an auditor would flag each journal as irregular.

    A logistic regression is trained on each journal's latest label before `reviewed_before`. It is
    then applied as a column expression, so scoring needs no Python UDF.
    """
    journals = scratch.checkpoint(extract_journal_features(ledger))
    training_df = journals.join(get_latest_labels(reviews, reviewed_before), JOURNAL)
    return journals.select(
        JOURNAL, "line_count", _fit_probability_model(training_df).alias("risk_score")
    )


def extract_journal_features(ledger: DataFrame) -> DataFrame:
    """Return `line_count` and the `FEATURES` per journal. Values are never null or NaN."""
    lines = ledger.filter(F.col(JOURNAL).isNotNull()).select(
        JOURNAL,
        YEAR,
        DATE,
        AMOUNT,
        F.xxhash64(ACCOUNT, F.signum(AMOUNT)).alias("posting"),
    )
    posting_counts = Groups.of(lines.groupBy("posting").count(), ["posting"], "count")
    return (
        posting_counts.look_up(lines)
        .withColumns(
            {
                "magnitude": F.abs(money.round_amount(AMOUNT)),
                "day": dates.parse_date(DATE),
            }
        )
        .withColumn(
            "rarity",
            F.expr(f"if(magnitude > 0, log({posting_counts.covered_rows} / count), 0)"),
        )
        .groupBy(JOURNAL)
        .agg(
            F.count("*").alias("line_count"),
            *[
                F.expr(f"coalesce(double({sql}), 0D) as {name}")
                for name, sql in FEATURES.items()
            ],
        )
    )


def get_latest_labels(reviews: DataFrame, reviewed_before: date) -> DataFrame:
    """Return each journal's latest conclusive review result before `reviewed_before` as `label`."""
    return (
        reviews.filter(
            F.col("is_irregular").isin(0, 1) & (F.col("reviewed_on") < reviewed_before)
        )
        .groupBy(JOURNAL)
        .agg(F.max_by("is_irregular", "review_id").alias("label"))
    )


def _fit_probability_model(training_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    checkpointed_df, counts = scratch.materialize_with_metrics(
        scratch.checkpoint,
        training_df.select("label", *FEATURES),
        reviewed="count(*)",
        irregular="count_if(label = 1)",
    )
    if counts["irregular"] in (0, counts["reviewed"]):
        return F.lit((counts["irregular"] + 1) / (counts["reviewed"] + 2))
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(checkpointed_df)
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(assembled_df)
    # Round away floating-point noise from task aggregation order so that scores are reproducible.
    terms = [
        F.col(n) * round(float(w), 6)
        for n, w in zip(FEATURES, model.coefficients.toArray())
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 6)))))
