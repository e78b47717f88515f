"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeat, so documents are split at unique lines and the suffix
array is built only over the remaining segments of repeated lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmark.llm import documents, skew, suffix_array
from tickmark.llm.documents import DOC_KEY
from tickmark.sources import scratch

WHITESPACE_CHARS = " \t\r\f\v"


def repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed`, the removed `runs` and remaining `text` per row.

    Lines are split on line feeds and compared exactly. A run is removed if the same line sequence
    starts earlier, in this document or one with a smaller id, and the maximal run has at least
    `min_lines` lines and `min_chars` characters, excluding whitespace around each line. The
    defaults match any run containing text, so blank lines are removed only as part of a duplicated
    passage. Each run has a zero-based `first_line` and an `n_lines`.

    Null and empty texts have no lines and are unchanged. Rows with the same id and text are treated
    as one document and get the same result. Rows sharing only an id are ordered by text hash, and
    null ids sort last. Other columns are ignored.
    """
    line_count_expr = "size(split(nullif(row.text, ''), '\\n'))"
    return _deduplicate_lines(docs, min_lines, min_chars).selectExpr(
        "bigint(row.doc_id) as doc_id",
        f"bigint(greatest({line_count_expr}, 0)) as n_lines",
        "bigint(size(removed)) as n_removed",
        "runs",
        "text",
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove the runs found by `repeated_lines` from each text, preserving all columns.

    Rows left with only whitespace after removal are dropped. Null and empty texts are kept
    unchanged.
    """
    deduped_df = _deduplicate_lines(docs, min_lines, min_chars).filter(
        r"size(runs) = 0 or text rlike '\\S'"
    )
    return deduped_df.select(
        F.col("row").withField("text", deduped_df.text).alias("row")
    ).select("row.*")


def _deduplicate_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each `row` with its duplicate `runs`, `removed` line numbers and remaining `text`."""
    runs_df = _find_duplicate_runs(
        _find_candidate_segments(docs, min_lines, min_chars), min_lines, min_chars
    )
    kept_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    deduped_text = f"transform(array(split(row.text, '\\n')), lines -> array_join({kept_lines}, '\\n'))[0]"
    return (
        documents.pack_rows(docs)
        .join(runs_df, DOC_KEY, "left")
        .selectExpr(
            "row",
            "coalesce(runs, array()) as runs",
            "coalesce(removed, array()) as removed",
            f"if(runs is null, row.text, {deduped_text}) as text",
        )
    )


def _find_candidate_segments(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Find contiguous segments of repeated lines that are long enough to contain a duplicate run.

    Segments are numbered in corpus order. `symbols` holds the line ids, and `ends` the cumulative
    character count at each line boundary.
    """
    digest = F.struct(
        F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low")
    )
    char_count = F.length(F.btrim("line", F.lit(WHITESPACE_CHARS)))
    lines_df = scratch.table(
        docs.select(
            *documents.doc_key_columns(),
            F.split(F.nullif("text", F.lit("")), "\n").alias("lines"),
        )
        .select(*DOC_KEY, F.posexplode("lines").alias("number", "line"))
        .select(*DOC_KEY, "number", digest.alias("digest"), char_count.alias("chars"))
    )
    line_ids_df = (
        lines_df.groupBy("digest.high", "digest.low")
        .agg(F.count("*").alias("uses"))
        .filter("uses > 1")
        .sortWithinPartitions("high", "low")
        .selectExpr(
            "struct(high, low) as digest",
            "uses",
            "monotonically_increasing_id() symbol",
        )
    )
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("number")
    return scratch.table(
        skew.salted_join(lines_df, line_ids_df, "digest", [*DOC_KEY, "number"])
        .repartition(*DOC_KEY)
        .select(*DOC_KEY, "number", "symbol", "chars")
        .distinct()
        .withColumn("gaps_before", F.col("number") - F.row_number().over(doc_window))
        .withColumn("total", F.sum("chars").over(doc_window))
        .groupBy(*DOC_KEY, "gaps_before")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(number, symbol, chars, total))) as lines"
            )
        )
        .selectExpr(
            *DOC_KEY,
            "lines[0].number as first_line",
            "lines.symbol as symbols",
            "array_prepend(lines.total, lines[0].total - lines[0].chars) as ends",
        )
        .filter(
            f"size(symbols) >= {min_lines} and element_at(ends, -1) - ends[0] >= {min_chars}"
        )
        .orderBy(*DOC_KEY, "first_line")
        .withColumn("sequence", F.monotonically_increasing_id())
    )


def _find_duplicate_runs(
    segments_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the `runs` that meet the thresholds and their line numbers, per affected document."""
    prev_end = F.lag("end", default=0).over(
        Window.partitionBy(*DOC_KEY).orderBy("first_line")
    )
    return scratch.table(
        suffix_array.find_maximal_repeats(segments_df)
        .join(segments_df, "sequence")
        .filter(
            f"matched >= {min_lines} and ends[offset + matched] - ends[offset] >= {min_chars}"
        )
        .selectExpr(*DOC_KEY, "first_line + offset as first_line", "matched as n_lines")
        .withColumn("end", F.col("first_line") + F.col("n_lines"))
        .withColumn("new_from", F.greatest("first_line", prev_end))
        .groupBy(*DOC_KEY)
        .agg(
            F.expr("sort_array(collect_list(struct(first_line, n_lines))) as runs"),
            F.expr("flatten(collect_list(sequence(new_from, `end` - 1))) as removed"),
        )
    )
