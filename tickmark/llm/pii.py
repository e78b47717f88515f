"""Detect email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detection runs on the raw text, and again after a cascade of transducers has normalized homoglyphs,
spelled-out digits and spelled-out "at" and "dot". Each transducer records its edits so that spans
in the normalized text can be mapped back to source offsets.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.llm import documents, tasks

PII_TYPES = ["email", "ip", "card", "phone"]
SPANS_SCHEMA = "spans array<struct<kind string, start int, end int, disguised boolean>>"

# Email matching is anchored at the "@", and IP matching at the start of a number. This gives the
# same matches as trying every position, without quadratic time on long runs of letters or digits.
EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
NUMERIC_RUN = re.compile(r"[0-9+][\x20().0-9+-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Maps Cyrillic and Greek letters and Unicode punctuation to the ASCII characters they resemble.
HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТХаеорсухѕіјΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ‐‑‒–—−。",
    "ABEKMHOPCTXaeopcyxsijABEZHIKMNOPTYXaivop------.",
)
# The soft hyphen and the zero-width characters.
INVISIBLE_CODE_POINTS = [0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF]
DIGIT_WORDS = [
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
]
SPELLED_SYMBOLS = {word: str(digit) for digit, word in enumerate(DIGIT_WORDS)} | {
    "plus": "+"
}
# French, German and Spanish digit words, plus the spoken English "oh" for zero. Some are also
# common words, so they only match within a run of digit words.
NON_ENGLISH_DIGIT_WORDS = [
    "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
    ["oh"],
]
DICTATED_DIGITS = {
    word: str(digit)
    for words in [DIGIT_WORDS, *NON_ENGLISH_DIGIT_WORDS]
    for digit, word in enumerate(words)
}
# Number of times to repeat the digit that follows each word.
REPEAT_COUNTS = {"double": 2, "triple": 3}


class Span(NamedTuple):
    """The type and code point offsets of a PII match. `end` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `spans` per row, with spans sorted in `PII_TYPES` order, then by start.

    Plain-text spans are the leftmost non-overlapping matches of each type that pass validation: IP
    octets up to 255, 13 to 19 card digits with a valid Luhn checksum, or 9 to 15 phone digits after
    a plus sign. Matches found only in the normalized text are flagged as `disguised`. Null and
    empty texts have no spans. Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    texts_df = documents.texts(docs)
    return tasks.map_column(
        texts_df,
        "text",
        lambda batch: [find_spans_batch(batch.to_pylist())],
        SPANS_SCHEMA,
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII match with a type placeholder such as `<email>`. Null texts stay null."""
    tasks.prepare_session(docs.sparkSession)

    @F.arrow_udf("string")
    def redact_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        return pa.array(map(_redact_spans, texts, find_spans_batch(texts)), pa.string())

    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), redact_batch(documents.text()))
    )


def find_spans(text: str) -> list[Span]:
    """Return the plain-text and obfuscated PII spans in a single text."""
    return find_spans_batch([text])[0]


def find_spans_batch(texts: list[str]) -> list[list[Span]]:
    """Return the PII spans of each text, running the whole batch through each transducer."""
    normalized_texts = list(texts)
    alignments = [[] for _ in texts]
    for transducer in _build_transducers():
        for i in transducer.cued(normalized_texts):
            normalized_texts[i], alignment = transducer.apply(normalized_texts[i])
            if alignment.edits:
                alignments[i].append(alignment)
    return list(map(_source_spans, texts, normalized_texts, alignments))


@dataclass(frozen=True)
class Alignment:
    """A transducer's edits in order, as (output start, output end, source start, source end)."""

    edits: list[tuple[int, int, int, int]]

    def source_of(self, offset: int) -> tuple[int, int]:
        """Map the output character at `offset` to its span in the source."""
        n_prior = bisect_right(self.edits, offset, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[n_prior - 1] if n_prior else (0, 0, 0, 0)
        )
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites text by replacing each `pattern` match with the result of `emit`, possibly empty.

    `cue` is a prefilter: a looser regex without lookarounds that matches every text `pattern` does.
    Arrow evaluates it with a finite automaton, which is much faster than searching for `pattern`.
    """

    pattern: re.Pattern
    emit: Callable[[re.Match], str]
    cue: str

    def cued(self, texts: list[str]) -> list[int]:
        """Return the indices of texts that match the prefilter, which `apply` may change."""
        mask = pc.match_substring_regex(
            pa.array(texts, pa.string()), self.cue, ignore_case=True
        )
        return pc.indices_nonzero(mask).to_pylist()

    def apply(self, text: str) -> tuple[str, Alignment]:
        edits, shift = [], 0

        def replace_match(match: re.Match) -> str:
            nonlocal shift
            replacement, start = self.emit(match), match.start() + shift
            edits.append((start, start + len(replacement), *match.span()))
            shift += len(replacement) - len(match[0])
            return replacement

        return self.pattern.sub(replace_match, text), Alignment(edits)


@cache
def _build_transducers() -> list[Transducer]:
    """Build the normalization cascade.

    A bare "at" is a common word, so it only matches before an obfuscated dot.
    """
    ascii_map = _build_homoglyph_map()
    digit = "|".join(DIGIT_WORDS)
    bracketed = r" ?[\[({{<] ?(?:{}) ?[\])}}>] ?".format
    dot = rf"{bracketed('dot|[.]')}| dot |_dot_|&#46;"
    bare_at = rf"(?: at |_at_)(?=[a-z0-9.-]{{1,253}}(?:{dot})[a-z])"
    uppercase_at = r"(?-i: AT (?<=[a-z0-9] AT )(?=[a-z0-9]))"
    at_signs = rf"{bracketed('at|@')}| @ |%40|&#64;"
    at = f"{at_signs}|{bare_at}|{uppercase_at}"
    dictated_digit = (
        rf"(?:(?:{'|'.join(REPEAT_COUNTS)}) )?(?:{'|'.join(DICTATED_DIGITS)})\b"
    )
    spelled_symbol = rf"\b(?:(?:{digit})\b|plus(?= (?:[0-9]|(?:{digit})\b)) )"
    digit_separator = r"(?<=\b[0-9]),? (?=[0-9]\b)"
    dictated_run = rf"\b{dictated_digit}(?:(?:,? |-){dictated_digit}){{2,}}"
    at_prefilter = rf"{at_signs}|(?: at |_at_)[a-z0-9.-]+(?:{dot})|(?-i: AT )"
    homoglyph = _build_char_class(ascii_map)
    flags = re.ASCII | re.IGNORECASE
    return [
        Transducer(
            re.compile(homoglyph),
            lambda match: match[0].translate(ascii_map),
            homoglyph,
        ),
        Transducer(
            re.compile(f"{dictated_run}+", flags), _parse_dictated_digits, dictated_run
        ),
        Transducer(
            re.compile(spelled_symbol, flags),
            lambda match: SPELLED_SYMBOLS[match[0].lower().strip()],
            rf"\b(?:(?:{digit})\b|plus [0-9])",
        ),
        Transducer(re.compile(at, flags), lambda _: "@", at_prefilter),
        Transducer(re.compile(dot, flags), lambda _: ".", dot),
        Transducer(
            re.compile(digit_separator, flags), lambda _: "", r"\b[0-9],? [0-9]\b"
        ),
    ]


def _parse_dictated_digits(run: re.Match) -> str:
    words = re.split("[, -]+", run[0].lower())
    repeats = [REPEAT_COUNTS.get(word, 1) for word in ["", *words]]
    return "".join(
        DICTATED_DIGITS.get(word, "") * count for word, count in zip(words, repeats)
    )


def _build_homoglyph_map() -> dict[int, str]:
    """Map homoglyphs to ASCII and invisible characters to the empty string.

    Mappings for full-width forms, styled forms and non-ASCII digits are derived from Unicode data.
    """
    derived = {}
    for code_point in range(0x80, 0x20000):
        char = chr(code_point)
        normalized = str(unicodedata.decimal(char, unicodedata.normalize("NFKC", char)))
        if len(normalized) == 1 and normalized.isascii():
            derived[code_point] = normalized
    explicit = {code_point: chr(target) for code_point, target in HOMOGLYPHS.items()}
    return derived | explicit | dict.fromkeys(INVISIBLE_CODE_POINTS, "")


def _build_char_class(code_points: dict[int, str]) -> str:
    """Build a regex character class matching `code_points` and all non-BMP characters.

    A single non-BMP range is much faster to match than listing those characters individually.
    """
    bmp_chars = "".join(
        chr(code_point) for code_point in code_points if code_point <= 0xFFFF
    )
    return f"(?-i:[{bmp_chars}\U00010000-\U0001ffff])"


def _source_spans(
    text: str, normal_form: str, alignments: list[Alignment]
) -> list[Span]:
    spans = set(_detect_spans(text))
    for kind, start, end, _ in _detect_spans(normal_form) if alignments else []:
        for alignment in reversed(alignments):
            start = alignment.source_of(start)[0]
            end = alignment.source_of(end - 1)[1]
        if Span(kind, start, end) not in spans:
            spans.add(Span(kind, start, end, disguised=True))
    return sorted(spans, key=lambda span: (PII_TYPES.index(span.kind), span))


def _detect_spans(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start()
    detectors = [
        ("ip", IP, _is_ip),
        ("card", CARD, _is_card),
        ("phone", PHONE, _is_phone),
    ]
    for run in NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, *run.span())
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(char) for char in reversed(found) if char.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
