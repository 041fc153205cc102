"""Tests that BPE with forced boundaries matches the token IDs and decoded text of the `tokenizers` library."""

import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchmart.llm.bpe import Codec, decode_token_ids, round_trip, token_ids
from matchmart.llm.queries import default_vocabulary, read_corpus_table, token_digests
from matchmart.llm.vocabulary import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"as1 \n\t!é€😀\0\xa0\u2003\x1c'",
    "  ",
    "'s",
    "'ll",
    "'re",
    "'T",
    "the",
    "<|endoftext|>",
    "<|",
    "٣",
]


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def assert_same_ids(codec, reference_tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        ids.tolist() for ids in codec.encode([text.encode() for text in texts])
    ] == expected


def test_matches_reference_on_mixed_whitespace_apostrophes_and_special_tokens(
    codec, library
):
    rng = random.Random(1)
    assert_same_ids(
        codec,
        library,
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9)))
            for _ in range(20_000)
        ],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(), min_size=1))
def test_matches_reference_on_arbitrary_text(codec, library, texts):
    assert_same_ids(codec, library, texts)


def test_matches_reference_across_unicode_versions(codec, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000, 7)]
    assert_same_ids(
        codec,
        library,
        [f"a{chr(code_point)}'s {chr(code_point)}" for code_point in code_points],
    )


def test_matches_reference_on_long_fragments(codec, library):
    long_word = random_text(1, 5000).replace(" ", "")
    assert_same_ids(
        codec,
        library,
        [
            long_word,
            *(char * length for char in "a=0 \n" for length in (63, 64, 65, 20_001)),
        ],
    )


def test_splits_word_at_byte_pair_absent_from_vocabulary(codec, vocabulary):
    assert not any(b"qj" in token for token in vocabulary.tokens)
    fragments, offsets = codec.fragments(["theqjump now"])
    assert fragments[offsets[0] + 1 : offsets[1]].to_pylist() == [
        b"theq",
        b"jump",
        b" now",
    ]


def test_round_trip_handles_edge_cases(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, random_text(2, 200_000)]
    df = with_conflicting_columns(documents(spark, texts))
    actual_rows = round_trip(df.union(df), vocabulary).collect()
    assert len(actual_rows) == 2 * len(texts)
    for row in actual_rows:
        assert row.decoded == (texts[row.doc_id] or "")
        assert (
            row.token_ids == library.encode(row.decoded, add_special_tokens=False).ids
        )
    assert round_trip(documents(spark, []), vocabulary).isEmpty()


def test_encodes_and_decodes_separately(spark, vocabulary, library):
    ids = (
        documents(spark, ["a 😀"])
        .select(token_ids("text", vocabulary))
        .first()
        .token_ids
    )
    df = table(
        spark,
        enumerate([ids, ids[:-1], None, [], [None, 10**6, -5, ids[0]]]),
        "id int, ids array<int>",
    )
    decoded = dict(df.select("id", decode_token_ids("ids", vocabulary)).collect())
    assert decoded == {0: "a 😀", 1: library.decode(ids[:-1]), 2: "", 3: "", 4: "a"}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_token_digests_match_reference_on_sample(spark, sample, library):
    actual_by_id = index_by_id(token_digests(spark, sample))
    for row in read_corpus_table(spark, sample, "documents").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = (
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )
        assert actual_by_id[row.doc_id] == (row.doc_id, len(ids), *digests)
