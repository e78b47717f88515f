import re
from collections import defaultdict

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    prose,
    read,
    sha256,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tickmark.llm import decontamination, queries


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_hits(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(
                "" if item_id is None else str(item_id)
            )
    sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            matched_ids
        ), contaminated


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_edge_case_rows_match_brute_force(spark, salted):
    long_item = prose(1, 40)
    exact_item = prose(2, 13)
    short_item = prose(3, 6)
    items = [
        (2, long_item),
        (10, long_item),
        (10, long_item),
        (3, exact_item),
        (4, short_item),
        (None, "two, words!"),
    ]
    items += [
        (5, "ÉCOLE"),
        (6, None),
        (7, " ... "),
        (8, "la " * 20),
        (9, "in three words"),
    ]
    texts = [
        f"{prose(4, 30)} {long_item.upper()} {prose(5, 30)}".replace(" ", ",\n"),
        " ".join(long_item.split()[5:17]),
        " ".join(long_item.split()[5:18]),
        " ".join(reversed(exact_item.split())),
        f"{prose(6, 247)} {exact_item}",
        f"{exact_item} {prose(6, 248)}",
        f"{short_item}_{short_item}; In three words",
        " ".join(short_item.split()[:5]),
        " ".join(short_item.split()[1:]),
        "la " * 5_000,
        f"{prose(7, 60_000)} {exact_item}",
    ]
    rows = with_edge_case_rows(texts)
    actual_df = decontamination.detect_contamination(
        create_docs_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert to_multiset(actual_df) == to_multiset(expected_hits(rows, items))


def test_query_matches_brute_force_with_saturated_prefilter(spark, sample, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SCREEN_BITS", 0)
    rows = read(sample, "documents", "doc_id", "text")
    expected = list(expected_hits(rows, read(sample, "benchmark", "item_id", "text")))
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, sample)) == to_multiset(
        (
            doc_id,
            num_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, num_words, hit_positions, item_ids, contaminated in expected
    )


def test_drops_only_contaminated_rows(spark):
    item = prose(1, 20)
    clean_rows = [
        (1, prose(2, 40)),
        (1, prose(2, 40)),
        (2, None),
        (3, f"{item} {prose(3, 900)}"),
    ]
    docs = create_docs_df(spark, [*clean_rows, (1, item), (None, f"so {item}")])
    clean_df = decontamination.decontaminate(
        docs, create_benchmark_df(spark, [(1, item)])
    )
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset(clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "some words")]
    for docs, items in [([], rows), (rows, [])]:
        actual_df = decontamination.detect_contamination(
            create_docs_df(spark, docs), create_benchmark_df(spark, items)
        )
        assert to_multiset(actual_df) == to_multiset(expected_hits(docs, items))
