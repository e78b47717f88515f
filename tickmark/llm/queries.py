"""Predefined queries that each apply one operator to a folder of tables and summarize the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark import session
from tickmark.llm import (
    bpe,
    decontamination,
    documents,
    html_extraction,
    language_id,
    line_dedup,
    lm_scoring,
    pii,
    simhash,
    substring_dedup,
)
from tickmark.sources import folders


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` table from `folder`."""
    session.set_defaults(spark, session.REQUIRED)
    return spark.read.parquet(folders.join_path(folder, f"{name}.parquet"))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate line runs and deduplicated text."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extracted article text and its length for each web page."""
    articles_df = html_extraction.extract_articles(read_table(spark, folder, "pages"))
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-grams seen in earlier documents, and hash the remainder."""
    deduped_df = substring_dedup.remove_repeated_substrings(
        read_table(spark, folder, "documents")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups_df = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using filters trained on 75% of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = documents.in_fold(4, 2)
    predictions_df = language_id.identify_languages(
        docs, language_id.fit(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts, a hash of its plain-text spans and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return pii.find_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[count_plain_spans(kind).alias(f"n_{kind}") for kind in pii.PII_TYPES],
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document using language models trained on 90% of the documents."""
    return lm_scoring.score(
        read_table(spark, folder, "documents"), documents.in_fold(10, 0)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination counts and a hash of the matched item ids."""
    tables = [read_table(spark, folder, name) for name in ("documents", "benchmark")]
    return decontamination.detect_contamination(*tables).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
