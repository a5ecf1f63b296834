"""Test the transducer's token counts against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from airside.llm import queries, settings, token_counts, transducer
from airside.llm.tables import read_corpus_table
from airside.llm.token_counts import TokenCounter, prefix_scan, with_token_counts
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, generate_text, table
from tests.support import collect_rows

FRAGMENTS = [
    *"'''sStTrevmld  \n\t09!?.-<|>éÉßİΣς½²漢한🙂",
    *"\x00\x1c\x85\xa0\u0301\u1100\u1161\u200b\u212b\ufeff",
    *["'re", "'ll", "'VE", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"],
    *["the", "ing", "international", "ization", "hahaha", "....", "aaaaaaa"],
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], settings.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def reference_token_counts(tokenizer, texts):
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(tokens) for tokens in encoded]


def assert_counts_agree(tokenizer, texts):
    actual = TokenCounter(tokenizer).count([text.encode() for text in texts])
    assert actual.tolist() == reference_token_counts(tokenizer, texts)


def test_counts_match_for_random_edge_case_fragments(tokenizer):
    rng = random.Random(1)
    sizes = [rng.randint(0, max_size) for max_size in (6, 200) for _ in range(1500)]
    assert_counts_agree(
        tokenizer, ["".join(rng.choices(FRAGMENTS, k=size)) for size in sizes]
    )


def test_counts_match_across_unicode_range(tokenizer):
    rng = random.Random(2)
    code_points = [*range(0x3000), *rng.sample(range(0xE000, 0x20000), 8000), 0x10FFFF]
    assert_counts_agree(
        tokenizer, [f"a{chr(cp)}{chr(cp)}b!{chr(cp)}" for cp in code_points]
    )


def test_counts_match_for_multi_chunk_words_and_full_state_table(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNKS_AT_ONCE", 50)
    monkeypatch.setattr(transducer, "MAX_STATES", 500)
    subwords = sorted(
        token for token in tokenizer.get_vocab() if token.isascii() and token.isalpha()
    )
    long_word = "".join(random.Random(3).choices(subwords, k=5000))
    assert_counts_agree(
        tokenizer, [long_word, "x " + "a" * 30_001, "漢字" * 3000, "1" + "ha" * 9001]
    )


def test_prefix_scan_follows_actual_entry_states():
    transitions = [{0: (5, 1)}, {4: (9, 100), 5: (6, 2)}, {9: (0, 100), 6: (7, 4)}]
    final_state, cumulative_counts = prefix_scan(transitions)
    assert (final_state, cumulative_counts.tolist()) == (7, [1, 3, 7])


def test_handles_edge_case_duplicate_and_long_rows(spark, path, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 1000) * 250]
    docs = table(
        spark, [("own", text) for text in texts], "n_tokens string, text string"
    )
    expected = list(zip(reference_token_counts(tokenizer, texts), texts))
    assert collect_rows(with_token_counts(docs, path)) == expected
    assert not with_token_counts(make_docs_df(spark, []), path).collect()


def test_rejects_unsupported_tokenizer(spark, path):
    with pytest.raises(ValueError, match="word ends"):
        with_token_counts(
            make_docs_df(spark, []), path.replace("word_bpe_49k", "byte_bpe_50k")
        )


def test_query_matches_reference_tokenizer_on_sample(spark, sample, tokenizer):
    docs = collect_rows(
        read_corpus_table(spark, sample("sf0.001"), "documents"), "doc_id", "text"
    )
    counts = reference_token_counts(tokenizer, [text for _, text in docs])
    expected = [
        (doc[0], len(doc[1].encode()), n, n > 2048) for doc, n in zip(docs, counts)
    ]
    assert collect_rows(queries.token_counts(spark, sample("sf0.001"))) == expected
