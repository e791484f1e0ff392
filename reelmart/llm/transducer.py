"""A byte-level BPE tokenizer, compiled into a deterministic transducer that counts tokens.

The transducer consumes code points. Its state holds the input that cannot be tokenized yet, and
each transition emits the number of tokens that the new character finalizes. It composes three
state machines: one matches special tokens, one pre-tokenizes according to the tokenizer's split
pattern, and one applies BPE merges within each pre-token.

The state space is finite, since merges need only bounded lookahead (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), but far too large to enumerate. Transitions are therefore
compiled lazily on first use and cached in a lookup table.
"""

import json
from enum import Enum, auto
from functools import lru_cache
from itertools import permutations
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from tokenizers import pre_tokenizers

from reelmart.llm.arrays import GOLDEN_GAMMA

START_STATE = 0
# End-of-input sentinel. It flushes all pending tokens and returns to the start state.
END = 0x110000

# Contraction suffixes that the split pattern treats as separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_SYMBOL_BITS = 21
_SLOT_BITS = 21
_COUNT_BITS = 16


class _CharacterKind(Enum):
    LETTER = auto()
    NUMBER = auto()
    SPACE = auto()
    OTHER = auto()


class _RunState(NamedTuple):
    """State of the current character run: its kind, pending bytes and lookahead buffer.

    `unsettled` holds the pending bytes in the vocabulary's encoding, one character per byte. `held`
    buffers the last whitespace, which may belong to the next pre-token, or a contraction prefix.
    """

    kind: _CharacterKind | None = None
    unsettled: str = ""
    held: str = ""


class Rules(NamedTuple):
    """The rules that determine token counts: BPE merges in rank order, and special tokens."""

    merges: list[tuple[str, str]]
    specials: list[str]

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Rules":
        """Parse a `tokenizers` JSON config. Raises ValueError unless it is plain byte-level BPE."""
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        splitter = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        specials = [token["content"] for token in added]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or splitter["add_prefix_space"]
            or not splitter.get("use_regex", True)
            or any(map(model.get, unsupported))
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or any(inner in outer for inner, outer in permutations(specials, 2))
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(list(map(tuple, pairs)), specials)


class CountingTransducer:
    """A token-counting transducer with integer state IDs and lazily compiled transitions."""

    def __init__(self, rules: Rules):
        self._specials = rules.specials
        self._ranks = {pair: rank for rank, pair in enumerate(rules.merges)}
        tokens = map("".join, rules.merges)
        self._growable = {
            token[:length] for token in tokens for length in range(1, len(token))
        }
        self._token_ends = lru_cache(1 << 16)(self._merge)
        self.forget()

    def __len__(self) -> int:
        return len(self._transitions)

    def forget(self) -> None:
        """Clear the compiled transitions. Invalidates every state ID except `START_STATE`."""
        self._states = [(_RunState(), "")]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._transitions: dict[int, int] = {}
        self._table = np.full((1 << _SLOT_BITS, 2), -1, np.int64)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = states << _SYMBOL_BITS | symbols
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _SLOT_BITS).view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            entries[misses, 0] = keys[misses]
            entries[misses, 1] = list(map(self._transition, keys[misses].tolist()))
            self._table[slots[misses]] = entries[misses]
        return entries[:, 1] >> _COUNT_BITS, entries[:, 1] & (1 << _COUNT_BITS) - 1

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
            next_state, emitted = self._find_specials(*self._states[state_id], symbol)
            if next_state not in self._numbers:
                self._numbers[next_state] = len(self._states)
                self._states.append(next_state)
            self._transitions[key] = self._numbers[next_state] << _COUNT_BITS | emitted
        return self._transitions[key]

    def _find_specials(
        self, run: _RunState, prefix: str, symbol: int
    ) -> tuple[tuple, int]:
        """Match special tokens, buffering a partial match in `prefix`. A match emits one token."""
        if symbol == END:
            return self._states[START_STATE], self._finish(run, prefix)
        text = prefix = prefix + chr(symbol)
        while prefix and not any(
            special.startswith(prefix) for special in self._specials
        ):
            prefix = prefix[1:]
        if prefix in self._specials:
            return (
                self._states[START_STATE],
                self._finish(run, text.removesuffix(prefix)) + 1,
            )
        run, emitted = self._read(run, text.removesuffix(prefix))
        return (run, prefix), emitted

    def _read(self, run: _RunState, text: str) -> tuple[_RunState, int]:
        total = 0
        for character in text:
            run, emitted = self._cut_pieces(run, character)
            total += emitted
        return run, total

    def _finish(self, run: _RunState, text: str) -> int:
        """Consume `text` as the final input and return the number of remaining tokens."""
        run, emitted = self._read(run, text)
        if run.held.startswith("'"):
            return emitted + self._finish(
                _RunState(_CharacterKind.OTHER, "'"), run.held[1:]
            )
        trailing = _classify_character(run.held)[1] if run.held else ""
        return emitted + len(self._token_ends(run.unsettled + trailing))

    def _cut_pieces(self, run: _RunState, character: str) -> tuple[_RunState, int]:
        kind, encoded = _classify_character(character)
        if run.held.startswith("'"):
            candidate = run.held + character
            if candidate in _CONTRACTIONS:
                return _RunState(), len(self._token_ends(candidate))
            if any(contraction.startswith(candidate) for contraction in _CONTRACTIONS):
                return _RunState(held=candidate), 0
            return self._read(_RunState(_CharacterKind.OTHER, "'"), candidate[1:])
        if kind is run.kind:
            if kind is _CharacterKind.SPACE:
                return self._settle(
                    kind, run.unsettled + _classify_character(run.held)[1], character
                )
            return self._settle(kind, run.unsettled + encoded)

        flushed = len(self._token_ends(run.unsettled))
        if run.held == " ":
            encoded = _classify_character(" ")[1] + encoded
        elif run.held:
            flushed += len(self._token_ends(_classify_character(run.held)[1]))
        if kind is _CharacterKind.SPACE or encoded == "'":
            return _RunState(kind, held=character), flushed
        run, emitted = self._settle(kind, encoded)
        return run, flushed + emitted

    def _settle(
        self, kind: _CharacterKind, encoded: str, held: str = ""
    ) -> tuple[_RunState, int]:
        """Emit the leading tokens of a pre-token that further input cannot change.

        For any continuation, a token boundary falls either at an offset whose suffix is a proper
        prefix of a token, or at the end of `encoded`. The bytes before that boundary are merged
        independently, so the leading tokens common to all candidate boundaries are final.
        """
        offsets = (i for i in range(len(encoded)) if encoded[i:] in self._growable)
        final_ends = commonprefix(
            [self._token_ends(encoded[:i]) for i in (*offsets, len(encoded))]
        )
        return _RunState(
            kind, encoded[final_ends[-1] :] if final_ends else encoded, held
        ), len(final_ends)

    def _merge(self, encoded: str) -> tuple[int, ...]:
        """Apply BPE merges to a complete pre-token and return the end offset of each token."""
        tokens = list(encoded)
        ends = list(range(1, len(encoded) + 1))
        unranked = len(self._ranks)
        while len(tokens) > 1:
            ranks = [
                self._ranks.get(pair, unranked) for pair in zip(tokens, tokens[1:])
            ]
            merge_idx = ranks.index(min(ranks))
            if ranks[merge_idx] == unranked:
                break
            tokens[merge_idx] += tokens.pop(merge_idx + 1)
            del ends[merge_idx]
        return tuple(ends)


@lru_cache(1 << 16)
def _classify_character(character: str) -> tuple[_CharacterKind, str]:
    """Return a character's kind and byte-level encoding.

    Delegates to `tokenizers` so that the result matches that library's Unicode version.
    """
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {
        _CharacterKind.LETTER: "a",
        _CharacterKind.NUMBER: "1",
        _CharacterKind.OTHER: "!",
    }
    kinds = (
        kind for kind, sample in samples.items() if len(split(sample + character)) == 1
    )
    return next(kinds, _CharacterKind.SPACE), split(character)[0][0]
