"""Byte-level BPE encoding and decoding, with the `tokenizers` library over Arrow batches.

The library works on characters, so every byte is first mapped to a unique printable character.
Decoding reverses that mapping and concatenates all bytes before decoding them as UTF-8, because a
token may end in the middle of a character.
"""

import base64
import codecs
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from reelmart.llm.arrays import (
    to_binary_array,
    bounds_of,
    flatten_bytes,
    flatten_list,
    to_list_array,
)
from reelmart.llm.frames import read_table, whole_text
from reelmart.llm.tasks import Columns, with_computed_columns
from reelmart.llm.words import UNICODE_SPACES

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CHARACTER = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_NEVER_STARTS_SPACE = np.arange(256) > ord(" ")
_NEVER_STARTS_SPACE[[space[0] for space in UNICODE_SPACES]] = False

_ID_LISTS = pa.list_(pa.int32())
_ENCODE_BYTES = 3 << 20
_WORDS_PER_CALL = 1000
# Each worker caches token ids by word, and clears the cache once it exceeds this size.
_MEMORY_BYTES = 16 << 20


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under the directory set in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a rank file with one base64 token and rank per line.

    Texts are pre-tokenized by the library's byte-level pattern into contractions and runs of
    letters, digits, symbols or whitespace. Each match is encoded independently.
    """

    def __init__(self, ranks_path: str | None = None):
        lines = (
            Path(ranks_path or get_tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
        )
        self._ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(_BYTE_TO_CHARACTER): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array, offsets: bool) -> Columns:
        """Return each text's token ids and, optionally, their start and end character offsets."""
        data, text_bounds = flatten_bytes(texts)
        splits = _find_split_offsets(data, text_bounds)
        words = to_binary_array(data, splits).dictionary_encode()
        ids, word_bounds = flatten_list(
            self._ids_of(words.dictionary).take(words.indices)
        )
        bounds = word_bounds[np.searchsorted(splits, text_bounds)]
        if not offsets:
            return [to_list_array(ids, bounds)]
        n_chars = np.zeros(len(data) + 1, np.int32)
        np.cumsum((data & 0xC0) != 0x80, out=n_chars[1:])
        token_bounds = bounds_of(self._token_lengths[ids])
        base = np.repeat(n_chars[text_bounds[:-1]], np.diff(bounds))
        starts = n_chars[token_bounds[:-1] + 1] - 1 - base
        ends = n_chars[token_bounds[1:]] - base
        return [to_list_array(values, bounds) for values in (ids, starts, ends)]

    def decode(self, id_lists: pa.Array) -> Columns:
        """Return each id list's bytes and the length of any incomplete trailing UTF-8 sequence."""
        ids, bounds = flatten_list(id_lists)
        unknown_id = len(self._token_bytes) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, token_bounds = flatten_bytes(self._token_bytes.take(ids))
        offsets = token_bounds[bounds]
        tails = (
            data[max(start, end - 3) : end] for start, end in zip(offsets, offsets[1:])
        )
        return to_binary_array(data, offsets), [
            _count_incomplete_utf8_bytes(tail) for tail in tails
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding only those missing from the cache."""
        if self._words.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
            self._words, self._word_ids = self._words[:0], self._word_ids[:0]
        indices = np.full(len(words) + 1, -1)
        indices[pc.index_in(self._words, words).fill_null(-1)] = np.arange(
            len(self._words)
        )
        misses = np.flatnonzero(indices[:-1] < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words.take(misses))]
        )
        return self._word_ids.take(indices[:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_pylist()
        batches = (
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast([batch], is_pretokenized=True)[0]
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_bounds = bounds_of(self._token_lengths[ids])
        return to_list_array(
            ids, np.searchsorted(token_bounds, flatten_bytes(words)[1])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """BPE tokenizer that merges any two tokens forming a third, in order of the merged rank."""
        merges = [
            (token[:split], token[split:])
            for token in sorted(self._ranks, key=self._ranks.get)
            for split in range(1, len(token))
            if token[:split] in self._ranks and token[split:] in self._ranks
        ]
        tokenizer = Tokenizer(models.BPE(self._ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return tokenizer

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
        table = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(self._ranks.values()) + 2)
        for token, rank in self._ranks.items():
            table[rank] = token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
        return pa.array(table, pa.large_binary())

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.diff(flatten_bytes(self._token_bytes)[1]).astype(np.int32)


def encode(
    df: DataFrame, tokenizer: ByteBpe, text_column: str = "text", offsets: bool = True
) -> DataFrame:
    """Add `token_ids` and, if `offsets` is set, `token_starts` and `token_ends`.

    Offsets are zero-based, end-exclusive code point positions. A character split across tokens is
    included in each token's span. There are no special tokens. Null or empty text yields no ids.
    Rows are encoded independently from the text column alone, so duplicates are preserved. Existing
    columns with the output names are replaced.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    output_columns = (
        ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]
    )
    return with_computed_columns(
        df,
        lambda texts: tokenizer_bc.value.encode(texts, offsets),
        [whole_text(text_column)],
        ", ".join(f"{name} array<int>" for name in output_columns),
        _ENCODE_BYTES,
    )


def decode(
    df: DataFrame, tokenizer: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, adding `decoded_bytes`, `decoded_text` and `pending_bytes`.

    If the ids end mid-character, as a slice of a longer sequence may, the incomplete bytes go to
    `pending_bytes` instead of the text. Other invalid UTF-8 and null or unknown ids decode to
    U+FFFD. A null list is treated as empty. Existing columns with the output names are replaced.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    decoded_df = with_computed_columns(
        df,
        lambda id_lists: tokenizer_bc.value.decode(id_lists),
        [F.col(ids_column)],
        "decoded_bytes binary, pending_bytes int",
    )
    content = F.col("decoded_bytes")
    n_pending = F.col("pending_bytes")
    n_complete = F.length(content) - n_pending
    return decoded_df.withColumns(
        {
            "decoded_text": F.make_valid_utf8(
                content.substr(F.lit(1), n_complete).cast("string")
            ),
            "pending_bytes": content.substr(n_complete + 1, n_pending),
        }
    )


def encode_and_decode(
    df: DataFrame, tokenizer: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids` as `encode` does, and their `decoded_bytes` as `decode` does.

    Both steps run in one Python worker. Chaining the two functions would need two workers per task,
    each with its own copy of the vocabulary.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(texts: pa.Array) -> Columns:
        (ids,) = tokenizer_bc.value.encode(texts, offsets=False)
        return ids, tokenizer_bc.value.decode(ids)[0]

    schema = "token_ids array<int>, decoded_bytes binary"
    return with_computed_columns(
        df, round_trip_batch, [whole_text(text_column)], schema, _ENCODE_BYTES
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document to show that tokenization is lossless.

    Returns one row per document with its token count and the SHA-256 digests of its token ids and
    decoded bytes.
    """
    ids_string = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), ByteBpe()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def _find_split_offsets(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer always splits, regardless of context.

    These are text boundaries and spaces followed by a non-whitespace character.
    """
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces[_NEVER_STARTS_SPACE[data[spaces + 1]]]] = True
    is_split[text_bounds[text_bounds > 0] - 1] = False
    is_split[text_bounds] = True
    return np.flatnonzero(is_split)


def _count_incomplete_utf8_bytes(tail: np.ndarray) -> int:
    """Count the trailing bytes that form a valid but incomplete UTF-8 sequence."""
    return len(tail) - codecs.utf_8_decode(tail, "replace", False)[1]
