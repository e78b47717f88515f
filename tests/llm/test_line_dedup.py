import random
import string
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, create_docs_df, prose, with_edge_case_rows
from tickmark import session
from tickmark.llm import documents, line_dedup, suffix_array

# Use many partitions and tiny batches so that ties and intervals cross their boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def longest_previous_matches(sequences):
    """Return the length of each suffix's longest common prefix with any earlier suffix."""
    suffixes_by_symbol, match_lengths = {}, []
    for symbols in sequences:
        match_lengths.append([])
        for offset, symbol in enumerate(symbols):
            earlier_suffixes = suffixes_by_symbol.setdefault(symbol, [[]])
            match_lengths[-1].append(
                max(
                    len(commonprefix([symbols[offset:], other]))
                    for other in earlier_suffixes
                )
            )
            earlier_suffixes.append(symbols[offset:])
    return match_lengths


def expected_rows(docs, min_lines=1, min_chars=1):
    rows = docs.select(*documents.doc_key_columns(), "doc_id", "text").collect()
    distinct_rows = sorted(set(rows))
    doc_lines = [row.text.split("\n") if row.text else [] for row in distinct_rows]
    for row, lines, match_lengths in zip(
        distinct_rows, doc_lines, longest_previous_matches(doc_lines)
    ):
        removed, runs = set(), []
        for offset, length in enumerate(match_lengths):
            num_chars = sum(
                len(line.strip(string.whitespace))
                for line in lines[offset : offset + length]
            )
            if (
                length >= min_lines
                and num_chars >= min_chars
                and offset + length - 1 not in removed
            ):
                runs.append((offset, length))
                removed.update(range(offset, offset + length))
        deduped_text = row.text and "\n".join(
            line for offset, line in enumerate(lines) if offset not in removed
        )
        yield from [
            (row.doc_id, len(lines), len(removed), runs, deduped_text)
        ] * rows.count(row)


def test_suffix_array_and_earlier_matches_agree_with_brute_force(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 0, 0, 1, 2**40], k=rng.randint(1, 8)) for _ in range(60)
    ]
    sequences += [[0] * 8, [0, 1] * 4, *[[1, 0, 0]] * 60]
    sequences_df = spark.createDataFrame(
        list(enumerate(sequences)), "sequence long, symbols array<long>"
    )
    sorted_suffixes = sorted(
        symbols[offset:] for symbols in sequences for offset in range(len(symbols))
    )
    with session.defaults(spark, SMALL_BATCH_CONF):
        suffixes_df = spark.createDataFrame(
            suffix_array.build_suffix_array(sequences_df).toArrow()
        )
        matches = to_multiset(suffix_array.find_earlier_matches(suffixes_df))
    actual = [
        (*r[:2], sequences[r.sequence][r.offset :], r.lcp)
        for r in suffixes_df.collect()
    ]
    assert sorted(actual) == [
        (position, suffix[0], suffix, len(commonprefix([suffix, previous])))
        for position, (suffix, previous) in enumerate(
            zip(sorted_suffixes, [[], *sorted_suffixes])
        )
    ]
    assert matches == to_multiset(
        (sequence_id, offset, length)
        for sequence_id, lengths in enumerate(longest_previous_matches(sequences))
        for offset, length in enumerate(lengths)
    )


@pytest.mark.parametrize("least", [{}, {"min_chars": 30}])
def test_edge_case_rows_match_brute_force(spark, salted, least):
    rng = random.Random(2)
    common_lines = [
        "Yes.",
        "No.",
        "",
        "ten letters",
        *[prose(seed, 8) for seed in range(4)],
    ]
    texts = [
        "\n".join([prose(-i, 9), *rng.choices(common_lines, k=6)])
        for i in range(10, 40)
    ]
    texts += [
        "again and again\n" * 30,
        "\n".join(prose(100, 3000).split()),
        prose(101, 30_000),
    ]
    docs = create_docs_df(spark, with_edge_case_rows(texts))
    assert to_multiset(line_dedup.repeated_lines(docs, **least)) == to_multiset(
        expected_rows(docs, **least)
    )


def test_removes_short_duplicate_lines_and_preserves_paragraph_breaks(spark):
    # The documents and their copyright notice are synthetic test data.
    template = "a{0}\nAll rights reserved.\nb{0}\n\nc{0}\n*\nd{0}\n\t\r\ne{0}"
    deduped_text = "a2\nb2\n\nc2\nd2\n\t\r\ne2"
    docs = create_docs_df(spark, [(1, template.format(1)), (2, template.format(2))])
    expected = [
        (1, 9, 0, [], template.format(1)),
        (2, 9, 2, [(1, 1), (5, 1)], deduped_text),
    ]
    assert to_multiset(line_dedup.repeated_lines(docs)) == to_multiset(expected)
    deduped_df = line_dedup.remove_repeated_lines(docs).select("doc_id", "text")
    assert to_multiset(deduped_df) == to_multiset(
        [(1, template.format(1)), (2, deduped_text)]
    )


def test_keeps_duplicates_below_min_lines_and_drops_emptied_documents(spark):
    first, second = prose(1, 10), prose(2, 10)
    rows = [
        (1, f"{first}\n{second}"),
        (2, f"{first}\n{second}"),
        (3, f"new\n{first}\n{second}"),
    ]
    docs = create_docs_df(spark, [*rows, (4, f"{second}\nmore"), (5, None), (6, "")])
    deduped_df = line_dedup.remove_repeated_lines(
        docs.withColumn("runs", F.lit(1)), min_lines=2
    )
    assert deduped_df.columns == [*docs.columns, "runs"]
    expected = [rows[0], (3, "new"), (4, f"{second}\nmore"), (5, None), (6, "")]
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.repeated_lines(create_docs_df(spark, [])).count() == 0
