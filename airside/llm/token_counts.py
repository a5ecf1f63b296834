"""Compute exact token counts with a compiled transducer, without materializing tokens.

Texts are split into fixed-size chunks regardless of token boundaries and processed in parallel.
Each chunk yields a map from entry states to exit states and counts. Maps compose associatively,
so a parallel prefix scan yields the running count after every chunk (Ladner and Fischer, 1980).
"""

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from airside.llm.batches import text_udf
from airside.llm.transducer import SPECIAL, Transducer, check_supported

CHUNK_BYTES = 128
CHUNKS_AT_ONCE = 2**13

# Number of trailing bytes of the previous chunk used to predict a chunk's entry state.
LOOK_BACK_BYTES = 16

# Characters below the first combining mark are normalized independently of each other.
FIRST_MARK = 0x300
_BELOW_FIRST_MARK = bytes(range(chr(FIRST_MARK).encode()[0]))


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``, using a ``tokenizers`` file.

    No BOS or EOS tokens are added, a special token's string in the text counts as one token, and
    null text counts as zero. Rows are processed independently, without a shuffle.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    check_supported(tokenizer)
    # Workers reuse broadcast values across tasks, so this also caches the compiled transducer.
    cache = docs.sparkSession.sparkContext.broadcast({"spec": tokenizer.to_str()})

    def count_tokens(texts: list[bytes]) -> np.ndarray:
        if "counter" not in cache.value:
            cache.value["counter"] = TokenCounter(
                Tokenizer.from_str(cache.value["spec"])
            )
        return cache.value["counter"].count(texts)

    return docs.withColumn("n_tokens", text_udf(count_tokens, LongType())("text"))


class TokenCounter:
    """Counts tokens by applying the tokenizer's normalization and running its transducer."""

    def __init__(self, tokenizer: Tokenizer):
        self._transducer = Transducer(tokenizer)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        added = tokenizer.get_added_tokens_decoder().values()
        longest_first = sorted(
            (token.content.encode() for token in added), key=len, reverse=True
        )
        self._specials = re.compile(
            b"|".join(map(re.escape, [*longest_first, SPECIAL]))
        )
        latin = "".join(map(chr, range(FIRST_MARK)))
        self._only_lowers_latin = (
            self._normalize(latin).split() == latin.lower().split()
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        normalized = [
            SPECIAL.join(map(self._normalized, self._specials.split(t))) for t in texts
        ]
        # Pad each text's last chunk with spaces, which reset the transducer to its start state.
        sizes = [len(text) // CHUNK_BYTES + 1 for text in normalized]
        stream = b"".join(
            text.ljust(size * CHUNK_BYTES) for text, size in zip(normalized, sizes)
        )
        chunks = np.frombuffer(stream, np.uint8).reshape(-1, CHUNK_BYTES)

        state = Transducer.START
        running_totals = [np.zeros(1, np.int64)]
        for batch in np.array_split(chunks, len(chunks) // CHUNKS_AT_ONCE + 1):
            maps = build_state_maps(
                self._transducer, batch, self._transducer.trimmed(state)
            )
            state, counts = prefix_scan(maps)
            running_totals.append(running_totals[-1][-1] + counts)
        return np.diff(np.concatenate(running_totals)[np.cumsum(sizes)], prepend=0)

    def _normalized(self, text: bytes) -> bytes:
        use_lower = self._only_lowers_latin and not text.translate(
            None, _BELOW_FIRST_MARK
        )
        return (str.lower if use_lower else self._normalize)(text.decode()).encode()


def build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> list[dict]:
    """For each chunk, map every reachable entry state to its exit state and token count.

    Maps start with one predicted entry state, which is nearly always correct, and grow until every
    exit state of a chunk is an entry state of the next. Results are cached by (content, state).
    """
    start_states = np.full(len(chunks) - 1, Transducer.START)
    predicted = transducer.run(start_states, chunks[:-1, -LOOK_BACK_BYTES:])[0]
    contents = chunks.view(f"V{chunks.shape[1]}").ravel().tolist()
    maps, cache, pending = (
        [{} for _ in contents],
        {},
        list(enumerate([initial_state, *predicted.tolist()])),
    )
    while pending:
        cache_keys = [(contents[i], state) for i, state in pending]
        if misses := {
            key: item for key, item in zip(cache_keys, pending) if key not in cache
        }:
            chunk_indices, states = np.array(list(misses.values())).T
            exit_states, counts = transducer.run(states, chunks[chunk_indices])
            cache.update(zip(misses, zip(exit_states.tolist(), counts.tolist())))
        for (i, state), key in zip(pending, cache_keys):
            maps[i][state] = cache[key]
        successors = {(i + 1, maps[i][state][0]) for i, state in pending}
        pending = [
            (j, state)
            for j, state in successors
            if j < len(maps) and state not in maps[j]
        ]
    return maps


def prefix_scan(maps: list[dict]) -> tuple[int, np.ndarray]:
    """Return the final state and the running token count after each chunk.

    Starts from the first map's only entry state. Each pass composes every map with the one a
    stride before it, then doubles the stride.
    """
    final_states = [state for state, _ in maps[-1].values()]
    next_states = [*map(list, maps[1:]), final_states]
    transitions = [
        (i, slot, next_states[i].index(state), count)
        for i, state_map in enumerate(maps)
        for slot, (state, count) in enumerate(state_map.values())
    ]
    chunk_indices, slots, *values = np.array(transitions).T
    exit_slots, counts = table = np.zeros((2, len(maps), slots.max() + 1), np.int64)
    table[:, chunk_indices, slots] = values

    stride = 1
    while stride < len(maps):
        entry_slots = exit_slots[:-stride].copy()
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_slots, 1
        )
        exit_slots[stride:] = np.take_along_axis(exit_slots[stride:], entry_slots, 1)
        stride *= 2
    return final_states[exit_slots[-1, 0]], counts[:, 0]
