"""End-to-end pipeline tests on a corpus with one case per stage. The toxic word is synthetic."""

from collections import Counter

import corpus_pipeline
from airside.llm.tables import SCHEMAS
from airside.sources.tables import get_table_path
from tests.llm.support import generate_text, table
from tests.support import collect_rows


def run_pipeline(spark, folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        table(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            get_table_path(folder, name)
        )
    return corpus_pipeline.run(spark, str(folder))


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 64) for doc_id in range(200)}
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 64)} blorp" for doc_id in range(200, 260)
    }
    other_dropped_texts = {
        300: clean_texts[1],
        301: clean_texts[2].replace("ka", "KA"),
        302: generate_text("leak", 40),
        303: None,
    }
    texts = (
        clean_texts
        | toxic_texts
        | other_dropped_texts
        | {None: generate_text("nameless", 64)}
    )
    documents = [(doc_id, text, None, "web", None) for doc_id, text in texts.items()]
    labels = [(doc_id, 1, int(doc_id in toxic_texts)) for doc_id in range(50, 240)]

    result_df = run_pipeline(
        spark,
        tmp_path,
        documents=documents * 2,
        labels=labels,
        benchmark=[(1, generate_text("leak", 20))],
    )
    doc_counts = Counter(collect_rows(result_df, "doc_id", "text"))
    assert set(doc_counts) == {
        (doc_id, texts[doc_id]) for doc_id in [*clean_texts, None]
    }
    assert (
        set(doc_counts.values()) == {1, 2} and abs(doc_counts.total() - 1.5 * 201) <= 1
    )
    expected_positions = [divmod(i, 40) for i in range(doc_counts.total())]
    assert sorted(collect_rows(result_df, "slot", "shard")) == expected_positions


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = run_pipeline(spark, tmp_path)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert not result_df.collect()
