"""Compile a word-level BPE tokenizer into a deterministic transducer from bytes to token counts.

A state is the suffix of the current word whose tokenization can still change. A transition consumes
one byte and emits the number of tokens it finalizes. The state space is finite but huge, so
transitions are compiled lazily on first use, as in a regex engine.
"""

import json
from collections.abc import Callable
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPACE, LETTER, DIGIT, SYMBOL, APOSTROPHE = range(5)

# Sentinel for a special token; this byte never occurs in valid UTF-8.
SPECIAL = b"\xff"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_SPELLING = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}

# A table entry packs the state and input byte (32 bits), the next state (22) and the count (10).
SLOT_BITS = 22
COUNT_BITS = 10
MAX_STATES = 2**19


class State(NamedTuple):
    """The current word's kind, its pending suffix, and the bytes of an incomplete character."""

    kind: int = SPACE
    pending: str = ""
    partial: bytes = b""


def check_supported(tokenizer: Tokenizer) -> None:
    """Raise unless the tokenizer is byte-level BPE with an end-of-word suffix and ``WORD_PATTERN``."""
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = [
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        *(
            step.get(name)
            for step in steps
            for name in ("add_prefix_space", "use_regex")
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("normalized", "single_word")
        ),
    ]
    actual = [(step["type"], step.get("pattern")) for step in steps]
    expected = [("Split", {"Regex": WORD_PATTERN}), ("ByteLevel", None)]
    if (
        not model.get("end_of_word_suffix")
        or actual != expected
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE tokenizers with word ends can be compiled"
        )


class TransitionRules:
    """Per-byte state transitions derived from the tokenizer's word pattern and BPE merges."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        self._word_end = model["end_of_word_suffix"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        tokens = {token.removesuffix(self._word_end) for token in model["vocab"]}
        self._prefixes = {
            token[: size + 1] for token in tokens for size in range(len(token))
        }
        self._split: Callable[[str], list] = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merged = lru_cache(2**16)(self._merged)
        self._described = lru_cache(2**16)(self._described)

    def step(self, state: State, byte: int) -> tuple[State, int]:
        """Return the next state and the emitted token count. Invalid UTF-8 bytes are skipped."""
        if byte == SPECIAL[0]:
            return State(), self._read(state, " ")[1] + 1
        partial = (state.partial if byte >> 6 == 2 else b"") + bytes([byte])
        if character := partial.decode(errors="ignore"):
            return self._read(state, character)
        return (
            State(state.kind, state.pending, partial if partial[0] >= 0xC0 else b""),
            0,
        )

    def _read(self, state: State, character: str) -> tuple[State, int]:
        (kind, pending, _), emitted = state, 0
        if kind == APOSTROPHE:
            word = pending + character
            if word in CONTRACTIONS:
                return State(), self._final_count(word)
            if any(contraction.startswith(word) for contraction in CONTRACTIONS):
                return State(APOSTROPHE, word), 0
            if pending == "'":
                kind = SYMBOL
            else:
                kind = LETTER
                pending = pending[1:]
                emitted = self._final_count("'")

        new_kind, encoded = self._described(character)
        if new_kind != kind:
            pending, emitted = "", emitted + self._final_count(pending)
            if character == "'":
                return State(APOSTROPHE, encoded), emitted
        if new_kind in (SPACE, DIGIT):
            return State(), emitted + self._final_count(encoded)
        tokens = self._final_tokens(pending + encoded)
        return State(
            new_kind, (pending + encoded)[sum(map(len, tokens)) :]
        ), emitted + len(tokens)

    def _described(self, character: str) -> tuple[int, str]:
        """Return a character's kind and byte-level encoding.

        The tokenizer classifies the character because its Unicode version may differ from Python's.
        """
        if not self._split(character):
            return SPACE, ""
        joins_letter, joins_symbol = (
            len(self._split(prefix + character)) == 1 for prefix in "a!"
        )
        kind = LETTER if joins_letter else SYMBOL if joins_symbol else DIGIT
        return kind, character.encode().decode("latin-1").translate(_SPELLING)

    def _final_tokens(self, pending: str) -> tuple[str, ...]:
        """Return the leading tokens that no continuation of the word can change.

        In any continuation, some token covers the last byte, and the text before it is tokenized
        independently. The token prefix common to all possible starts of that token is thus final.
        """
        if pending in self._prefixes:
            return ()
        starts = [
            start
            for start in range(1, len(pending))
            if pending[start:] in self._prefixes
        ]
        return commonprefix([self._merged(pending[:start], "") for start in starts])

    def _final_count(self, word: str) -> int:
        return len(self._merged(word, self._word_end)) if word else 0

    def _merged(self, word: str, suffix: str) -> tuple[str, ...]:
        tokens = [*word[:-1], word[-1] + suffix]
        no_merge_rank = len(self._ranks)
        while ranks := [
            self._ranks.get(pair, no_merge_rank) for pair in zip(tokens, tokens[1:])
        ]:
            if (min_rank := min(ranks)) == no_merge_rank:
                break
            index = ranks.index(min_rank)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return tuple(tokens)


class Transducer:
    """A vectorized transducer with integer state IDs and a fixed-size hash table of transitions."""

    START = 0

    def __init__(self, tokenizer: Tokenizer):
        self._rules = TransitionRules(tokenizer)
        self._table = np.empty(2**SLOT_BITS, np.int64)
        self._forget()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of a byte matrix from its entry state; return exit states and counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(chunks.T):
            transitions = self._moves(states << 8 | column) & 0xFFFFFFFF
            states = transitions >> COUNT_BITS
            counts += transitions & (2**COUNT_BITS - 1)
        return states, counts

    def trimmed(self, state: int) -> int:
        """Clear the cache if it exceeds ``MAX_STATES``, and return the new ID of ``state``."""
        current_state = self._states[state]
        if len(self._states) > MAX_STATES:
            self._forget()
        return self._number(current_state)

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        """Look up (state, byte) keys. Each key has two slots; evicted entries are recompiled."""
        slots = (keys * 0x61C8864680B583EB >> (64 - SLOT_BITS)) & (2**SLOT_BITS - 1)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries >> 32 != keys)
        entries[misses] = self._table.take(slots[misses] ^ 1)
        misses = misses[entries[misses] >> 32 != keys[misses]]
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            entries[misses] = np.array(
                [self._compiled(key) for key in new_keys.tolist()]
            )[inverse]
            self._table[slots[misses] ^ (self._table[slots[misses]] >= 0)] = entries[
                misses
            ]
        return entries

    def _compiled(self, key: int) -> int:
        state, emitted = self._rules.step(self._states[key >> 8], key & 0xFF)
        return key << 32 | self._number(state) << COUNT_BITS | emitted

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _forget(self) -> None:
        self._table.fill(-1)
        self._states, self._numbers = [State()], {State(): self.START}
