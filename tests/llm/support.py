"""Helpers for building small test corpora. All generated text is synthetic."""

import random

from pyspark.sql.types import StructType

from airside.sources.storage import create_literal_df

SYLLABLES = ["ka", "to", "mi", "ren", "sa", "lu", "é", "ño", "Ba", "di", "vor", "ü"]

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉCOLE École école",
    "漢字 かな 🙂 x\x00y",
    "?!",
]


def table(spark, rows, schema="doc_id long, text string"):
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def make_docs_df(spark, texts):
    return table(spark, enumerate(texts))


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def reference_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using brute-force BFS."""
    component_ids = {}
    for start in sorted(nodes):
        frontier = [] if start in component_ids else [start]
        while frontier:
            component_ids.update(dict.fromkeys(frontier, start))
            unvisited = (node for node in nodes if node not in component_ids)
            frontier = [
                node
                for node in unvisited
                if any(has_edge(node, frontier_node) for frontier_node in frontier)
            ]
    return component_ids


def assert_no_python_or_cartesian(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "InArrow", "InPandas", "Cartesian")
    )
