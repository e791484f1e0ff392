"""Exact token counting without materialising tokens, using a parallel scan over a transducer.

Texts are split into fixed-length chunks, and all chunks in a batch run through the transducer in
parallel. Each chunk yields a state map from entry state to exit state and token count. Map
composition is associative, so a prefix scan combines a text's chunks in a logarithmic number of
steps (Ladner and Fischer, 1980).
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.arrays import bounds_of
from reelmart.llm.byte_bpe import get_tokenizer_path
from reelmart.llm.frames import read_table, whole_text
from reelmart.llm.tasks import with_computed_columns
from reelmart.llm.transducer import END, START_STATE, CountingTransducer, Rules

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

# This many preceding characters are almost always enough to determine a chunk's entry state.
_LOOK_BACK = 16
# A state map key packs the chunk index into the high bits and the entry state into these low bits.
_STATE_BITS = 32


class TokenCounter:
    """Token counter matching the byte-level BPE tokenizer defined in a `tokenizers` JSON file.

    `chunk_length` is in code points. To bound memory, a worker clears its cache of compiled
    transitions once it exceeds `max_transitions`. Neither setting affects the counts.
    """

    def __init__(
        self,
        tokenizer_path: str | None = None,
        chunk_length: int = 128,
        max_transitions: int = 500_000,
    ):
        path = Path(tokenizer_path or get_tokenizer_path(TOKENIZER_FILE))
        self._rules = Rules.parse(path.read_text(encoding="utf-8"))
        self._chunk_length = chunk_length
        self._max_transitions = max_transitions

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if len(self._transducer) > self._max_transitions:
            self._transducer.forget()
        chunks, bounds = _split_into_chunks(texts, self._chunk_length)
        keys, successors, counts = self._state_maps(chunks)
        # Every text ends in the start state, so the batch can be scanned as one input. The scan
        # counts the tokens remaining from each key; differences between text starts give the counts.
        remaining = _compose_transitions(np.searchsorted(keys, successors), counts)
        return -np.diff(
            remaining[np.searchsorted(keys, bounds << _STATE_BITS | START_STATE)]
        )

    def _state_maps(
        self, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted state map keys of all chunks, their successors and their token counts.

        Each map covers only candidate entry states: one predicted from the preceding characters,
        plus every exit state of the previous chunk's map, added until none are missing.
        """
        predicted_states, _ = self._run(
            np.full(len(chunks) - 1, START_STATE), chunks[:-1, -_LOOK_BACK:]
        )
        missing_keys = (
            np.arange(len(chunks)) << _STATE_BITS | np.r_[START_STATE, predicted_states]
        )
        maps = np.empty((3, 0), np.int64)
        while len(missing_keys):
            chunk_ids, states = np.divmod(missing_keys, 1 << _STATE_BITS)
            states, counts = self._run(states, chunks[chunk_ids])
            successors = chunk_ids + 1 << _STATE_BITS | states
            maps = np.hstack([maps, [missing_keys, successors, counts]])
            maps = maps[:, np.argsort(maps[0], kind="stable")]
            required_keys = successors[chunk_ids + 1 < len(chunks)]
            found_keys = maps[0].take(
                np.searchsorted(maps[0], required_keys), mode="clip"
            )
            missing_keys = np.unique(required_keys[found_keys != required_keys])
        return tuple(maps)

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        total = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            states, counts = self._transducer.step(states, symbols)
            total += counts
        return states, total

    @cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self._rules)


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text without added BOS or EOS tokens.

    A special token in the text counts as one token. Null and empty texts have zero tokens. Rows are
    counted independently, so duplicates are kept. An existing `n_tokens` is replaced.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    return with_computed_columns(
        docs,
        lambda texts: [broadcast_counter.value.count(texts)],
        [whole_text(text)],
        "n_tokens long",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), TokenCounter()
    ).select(
        "doc_id",
        F.octet_length(whole_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _split_into_chunks(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return chunks of `length` code points, padded with `END`, and each text's chunk bounds."""
    code_points = [
        np.frombuffer(text.encode("utf-32-le"), "<i4") for text in texts.to_pylist()
    ]
    bounds = bounds_of([len(text) // length + 1 for text in code_points])
    symbols = np.full(bounds[-1] * length, END, np.int32)
    for text, start in zip(code_points, bounds * length):
        symbols[start : start + len(text)] = text
    return symbols.reshape(-1, length), bounds


def _compose_transitions(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compose state maps by pointer jumping to count the tokens from each key to the end.

    The result has one extra element for the end of the input.
    """
    end = len(successors)
    successors = np.append(successors, end)
    counts = np.append(counts, 0)
    while successors[0] != end:
        successors, counts = successors[successors], counts + counts[successors]
    return counts
