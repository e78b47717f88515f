import os
import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    prose,
    read,
    sha256,
    with_edge_case_rows,
)
from tickmark.llm import arrays, bpe, queries
from tickmark.llm.token_automaton import Merge, TokenAutomaton


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return tokenizers.Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    with open(tokenizer_file, "rb") as file:
        return bpe.Tokenizer(file.read(), bpe.character_kinds())


def reference_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


TEXT_FRAGMENTS = [
    *"'' \n\t\x1c\x85\xa0stmdeS0²=.é日",
    "re",
    "ll",
    "ve",
    "  ",
    "aaa",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_reference_and_round_trips(library, tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(library, text) for text in texts
    ]
    assert tokenizer.decode(ids, offsets) == texts


def test_concatenated_vocabulary_encoding_matches_reference(library, tokenizer):
    rng = random.Random(1)
    text = library.decode(rng.sample(range(50_257), 50_257), skip_special_tokens=False)
    texts = [
        text,
        text.replace(" ", ""),
        "".join(rng.choices(TEXT_FRAGMENTS, k=50_000)),
    ]
    texts += [char * count for char in "a0=-. \n" for count in range(1, 140)]
    actual, _ = tokenizer.encode(pa.array(texts))
    assert actual.tolist() == [
        token for text in texts for token in reference_token_ids(library, text)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    candidate_ids = [0, 1]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(candidate_ids, k=2)
        if (token := vocab[left] + vocab[right]) not in vocab and len(token) < 7:
            merges.append(Merge(left, right, len(vocab)))
            candidate_ids.append(len(vocab))
            vocab.append(token)
    words = [
        bytes(word) for size in range(1, 10) for word in product([0, 1], repeat=size)
    ]
    expected = " ".join(word.decode() for word in words)
    for left, right, merged in merges:
        expected = expected.replace(chr(left) + chr(right), chr(merged))
    ids, _ = TokenAutomaton(vocab, merges).encode(
        *arrays.flatten_bytes(pa.array(words))
    )
    assert "".join(map(chr, ids)) == expected.replace(" ", "")


def test_edge_case_rows_round_trip(spark, library, tokenizer_file):
    rows = with_edge_case_rows(
        ["a<|endoftext|>b", "x" * 1_000_000, "it's", prose(1, 50_000)]
    )
    encoded_df = bpe.encode(create_docs_df(spark, rows), tokenizer_file)
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, reference_token_ids(library, text)) for doc_id, text in rows
    )
    assert to_multiset(bpe.decode(encoded_df, tokenizer_file)) == to_multiset(
        (i, text or "") for i, text in rows
    )
    assert bpe.round_trip(create_docs_df(spark, [])).count() == 0


def test_decoding_invalid_id_sequences_matches_reference(spark, library):
    invalid_sequences = [[127, 64], [47249, 99_999, 64], [172, 253, 246, 32]]
    rows = [*enumerate(invalid_sequences), (7, None), (8, [None, 64, -1])]
    tokens_df = spark.createDataFrame(
        rows, "doc_id long, token_ids array<int>"
    ).coalesce(1)
    expected = [*enumerate(map(library.decode, invalid_sequences)), (7, ""), (8, "a")]
    assert to_multiset(bpe.decode(tokens_df)) == to_multiset(expected)


def test_query_digests_match_reference(spark, sample, library):
    def build_expected_row(doc_id, text):
        ids = reference_token_ids(library, text)
        return (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text),
        )

    expected = [
        build_expected_row(*row) for row in read(sample, "documents", "doc_id", "text")
    ]
    assert to_multiset(queries.token_round_trips(spark, sample)) == to_multiset(
        expected
    )


def test_rejects_non_byte_level_vocabulary():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb"
    ) as file:
        with pytest.raises(ValueError, match="byte-level"):
            bpe.Tokenizer(file.read(), bpe.character_kinds())
