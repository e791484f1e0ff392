"""Tests for BPE encoding against tiktoken and token counts against the tokenizers library."""

import base64
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm.byte_bpe import (
    RANKS_FILE,
    ByteBpe,
    bpe_round_trip,
    decode,
    encode,
    get_tokenizer_path,
)
from reelmart.llm.token_counts import (
    TOKENIZER_FILE,
    TokenCounter,
    count_tokens,
    document_token_counts,
)
from reelmart.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    sample_table,
)

# Pre-tokenization regex used with the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_FRAGMENTS = [
    *"'srevlmdta 1.\n\t\u00a0\u3000é😀<",
    "  ",
    " the",
    "<|endoftext|>",
    "<|end",
    "-" * 20,
]
BATCHES = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
    ).map("".join),
    min_size=1,
    max_size=8,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text("long", 200_000)]


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(name, monkeypatch):
    monkeypatch.setattr("reelmart.llm.byte_bpe._MEMORY_BYTES", 2000)
    tokenizer = ByteBpe(get_tokenizer_path(name))
    reference = build_tiktoken_encoding(name)

    @HYPOTHESIS_SETTINGS
    @given(BATCHES)
    def check(texts):
        (ids,) = tokenizer.encode(pa.array(texts), offsets=False)
        assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
        assert tokenizer.decode(ids)[0].to_pylist() == [text.encode() for text in texts]

    check()


def test_round_trips_edge_case_long_and_duplicate_texts(spark, vocabulary):
    docs_df = documents(spark, TEXTS).withColumns(
        {"token_ids": F.lit("old"), "a.b": F.lit(1)}
    )
    result_df = decode(encode(docs_df, vocabulary), vocabulary)
    reference = build_tiktoken_encoding(RANKS_FILE)
    assert collect_sorted(result_df, "token_ids", "decoded_text", "a.b") == [
        (reference.encode_ordinary(text or ""), text or "", 1) for text in TEXTS
    ]


def test_offsets_match_tokenizers_library(spark, vocabulary, library):
    texts = [text for text in EDGE_CASE_TEXTS[1:] if "<|" not in text]
    actual = collect_sorted(
        encode(documents(spark, texts), vocabulary), "token_starts", "token_ends"
    )
    assert [list(zip(*row)) for row in actual] == [
        library.encode(text).offsets for text in texts
    ]


def test_partial_utf8_is_buffered_at_end_and_replaced_elsewhere(spark, vocabulary):
    letter_id, *emoji_ids = build_tiktoken_encoding(RANKS_FILE).encode_ordinary("a😀")
    sequences = [
        [letter_id, emoji_ids[0]],
        [emoji_ids[1], letter_id],
        [letter_id, None, -1, 10**6],
        None,
    ]
    tokens_df = create_local_df(
        spark, list(enumerate(sequences)), "id int, token_ids array<int>"
    )
    assert collect_sorted(
        decode(tokens_df, vocabulary), "decoded_text", "pending_bytes"
    ) == [
        ("a", "😀".encode()[:3]),
        ("\ufffda", b""),
        ("a" + "\ufffd" * 3, b""),
        ("", b""),
    ]


def test_sample_document_digests_match_reference(spark, small_dir):
    reference = build_tiktoken_encoding(RANKS_FILE)
    texts = sample_table(small_dir, "documents")["text"]
    rows = collect_sorted(
        bpe_round_trip(spark, small_dir), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    for row, text in zip(rows, texts.fill_null("").to_pylist(), strict=True):
        ids = reference.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        assert row == (len(ids), *digests)


@pytest.mark.parametrize(
    ("chunk_length", "max_transitions"), [(1, 10**6), (5, 10**6), (32, 5000)]
)
def test_counts_are_independent_of_chunk_length_and_cache_size(
    library, chunk_length, max_transitions
):
    counter = TokenCounter(None, chunk_length, max_transitions)

    @HYPOTHESIS_SETTINGS
    @given(BATCHES)
    def check(texts):
        assert list(counter.count(pa.array(texts))) == [
            len(library.encode(t)) for t in texts
        ]

    check()


def test_counts_tokens_in_edge_case_long_and_duplicate_texts(spark, library):
    texts = [*TEXTS, "ab" * 100_000 + "a", "=" * 50_001]
    docs_df = documents(spark, texts).withColumn("N_TOKENS", F.lit("old"))
    counts_df = count_tokens(docs_df, TokenCounter())
    assert counts_df.columns == ["doc_id", "text", "n_tokens"]
    assert collect_sorted(counts_df, "n_tokens") == [
        len(library.encode(text or "")) for text in texts
    ]


def test_sample_document_token_counts_match_reference(spark, small_dir, library):
    texts = sample_table(small_dir, "documents")["text"].fill_null("").to_pylist()
    counts = map(len, library.encode_batch(texts))
    expected = [
        (len(text.encode()), count, count > 512) for text, count in zip(texts, counts)
    ]
    result_df = document_token_counts(spark, small_dir)
    assert collect_sorted(result_df, "n_bytes", "n_tokens", "over_limit") == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()
    assert count_tokens(documents(spark, []), TokenCounter()).isEmpty()
