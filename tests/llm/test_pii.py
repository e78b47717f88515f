"""All addresses and numbers in these tests are synthetic."""

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    read,
    sha256,
    with_edge_case_rows,
)
from tickmark.llm import pii, queries


def extract_digits(found):
    return [int(digit) for digit in re.findall("[0-9]", found)]


def is_card(found):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(found)[::-1])
    ]
    return (
        13 <= len(weighted) <= 19 and sum(v - 9 * (v > 9) for v in weighted) % 10 == 0
    )


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@.+- (0é7_",
    "255",
    "256",
    "007",
    "1.2",
    "b.c",
    "4111 1111",
    "1111 1111",
    " dot ",
    "７",
]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_patterns(text):
    spans = pii.find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] mail [dot] example [dot] org"),
        ("email", "jo @ example.org"),
        ("email", "jo(AT)example.org"),
        ("email", "jo dot doe at example dot org"),
        ("email", "jo at mail.example DOT org"),
        ("email", "jо＠ехаmple．org"),
        ("email", "j\N{ZERO WIDTH SPACE}o@\N{ZERO WIDTH SPACE}example.org"),
        ("email", "jo AT example.org"),
        ("email", "jo_at_example_dot_org"),
        ("email", "jo%40example.org"),
        ("email", "jo&#64;example&#46;org"),
        ("ip", "192 dot 0 dot 2 dot 44"),
        ("ip", "192[.]0[.]2[.]44"),
        ("ip", "one nine two dot zero dot two dot four"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four" + ", one" * 15),
        ("card", "4111-1111-1111-one-one-one-One"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "plus one two oh two triple five oh one double four"),
        ("phone", "plus un deux zéro deux cinq cinq cinq zéro un quatre trois"),
        ("phone", "+1 202 fünf fünf fünf null eins vier drei"),
        ("phone", "+1 dos-cero-dos 555 cero, uno, cuatro, tres"),
        ("phone", "+𝟏 (٢٠٢) 555–0143"),
    ],
)
def test_finds_obfuscated_pii_at_source_offsets(kind, disguise):
    prefix = "😀 Of the two\N{ZERO WIDTH SPACE}, one [dot] is: "
    expected = pii.Span(kind, len(prefix), len(prefix + disguise), disguised=True)
    assert pii.find_spans(f"{prefix}{disguise}; or nine") == [expected]


@pytest.mark.parametrize(
    "text",
    [
        "We meet at noon. The site is hosted at example.org, on the dot of two.",
        "Someone counted one, two, three; the dot com years were 1995 - 2000.",
        "VISIT US AT EXAMPLE.ORG, or open look_at_this.txt.",
        "Oh, un deux trois: la version 1.2.3.un est double.",
        "Привет, это обычный текст.",
    ],
)
def test_ordinary_prose_has_no_spans(text):
    assert pii.find_spans(text) == []


OBFUSCATED_FRAGMENTS = [
    *" ,-.+1а＠𝟏",
    *[
        "one",
        "Two",
        "PLUS ",
        "zéro",
        "fünf",
        "double ",
        "oh ",
        "un ",
        "jo",
        "org",
        "555 0143",
    ],
    *[" at ", " AT ", "_at_", "(at)", "%40", " dot ", "[.]", "&#46;"],
]


def test_cue_prefilter_has_no_false_negatives():
    rng = random.Random(1)
    texts = ["".join(rng.choices(OBFUSCATED_FRAGMENTS, k=8)) for _ in range(20_000)]
    for transducer in pii._build_transducers():
        changed = {i for i, text in enumerate(texts) if transducer.apply(text)[1].edits}
        assert changed and changed <= set(transducer.cued(texts))


def test_common_word_after_number_is_not_parsed_as_digit():
    assert pii.find_spans("+1 202 555 0143 un jour") == [pii.Span("phone", 0, 15)]


@pytest.mark.parametrize(
    "piece",
    [
        "a",
        "9",
        "9.",
        "@",
        "a@",
        "+1",
        " at ",
        "one ",
        "(",
        "а",
        "double ",
        "un ",
        "_at_",
    ],
)
def test_long_repetitive_input_takes_linear_time(piece):
    start_time = time.process_time()
    pii.find_spans(piece * 100_000)
    assert time.process_time() - start_time < 10


def test_find_pii_matches_reference_on_edge_cases(spark):
    rows = with_edge_case_rows(
        ["a@b.c", "10.0.0.1", "+1 202 555 0143", "x " * 100_000 + "a@b.c"]
    )
    expected = [
        (i, [(*span, False) for span in reference_spans(text)]) for i, text in rows
    ]
    assert to_multiset(pii.find_pii(create_docs_df(spark, rows))) == to_multiset(
        expected
    )
    assert pii.find_pii(create_docs_df(spark, [])).count() == 0


def test_redaction_replaces_overlapping_spans_once(spark):
    docs_df = create_docs_df(
        spark, [(1, "Mail jo [at] example.org or root@10.0.0.1."), (2, None), (3, "")]
    )
    redacted_df = pii.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(1, "Mail <email> or <email>."), (2, None), (3, "")]
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(expected)


def test_query_counts_and_hashes_plain_spans(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample).collect()
    }
    for doc_id, text in read(sample, "documents", "doc_id", "text"):
        spans, row = reference_spans(text), rows_by_id[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in pii.PII_TYPES
        ]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
