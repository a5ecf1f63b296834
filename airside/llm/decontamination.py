"""Detect benchmark contamination in a training corpus using a positional inverted index."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.postings import build_index, find_phrases, extract_terms, extract_words
from airside.llm.spans import total_span_length, merge_spans
from airside.llm.text import TEXT_KEY, text_key_columns
from airside.operators.lookup import lookup_join
from airside.sources.storage import checkpoint_to_shared_folder, working_folder

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)


def find_benchmark_hits(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Return the key, ``spans`` and ``item_ids`` of each indexed text matching a benchmark window.

    A window is an n-gram of ``window_words`` words from an item's ``text``, or the whole item if it
    is shorter. Items without words have no windows. ``slack`` allows proximity matches, as in
    ``find_phrases``. Item IDs are deduplicated. Items with a null ID contribute to ``spans`` but
    are omitted from ``item_ids``.
    """
    phrases = _build_benchmark_windows(benchmark, window_words)
    matches = checkpoint_to_shared_folder(find_phrases(index, phrases, slack))
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    items = lookup_join(matches, phrases.drop("terms"), ["phrase_id"]).groupBy(
        *TEXT_KEY
    )
    items = checkpoint_to_shared_folder(items.agg(item_ids.alias("item_ids")))
    return checkpoint_to_shared_folder(
        lookup_join(merge_spans(matches, TEXT_KEY), items, TEXT_KEY, nulls_match=True)
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_share: Fraction = CONTAMINATION_THRESHOLD,
    slack: int = 0,
) -> DataFrame:
    """Flag a row as ``contaminated`` if benchmark matches cover at least ``min_share`` of its words.

    Also returns each row's ``doc_id``, ``n_words``, matched word count ``n_hit``, matched ``spans``
    and ``item_ids``, and the original ``row``. Null texts have no words and are never flagged. Rows
    with a duplicate or null ID are evaluated independently on their own text.
    """
    with working_folder(docs.sparkSession, "postings") as index_path:
        hits = find_benchmark_hits(
            build_index(docs, index_path), benchmark, window_words, slack
        )

    keyed_docs = docs.select(*text_key_columns(), F.struct("*").alias("row"))
    spans, item_ids = (F.coalesce(name, F.array()) for name in ("spans", "item_ids"))
    n_words = F.size(extract_words("row.text")).cast("long")
    n_hit = total_span_length(spans)
    overlap_stats = lookup_join(keyed_docs, hits, TEXT_KEY, nulls_match=True).select(
        "doc_id",
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
        "row",
    )
    meets_threshold = (
        F.col("n_hit") * min_share.denominator >= F.col("n_words") * min_share.numerator
    )
    return overlap_stats.withColumn(
        "contaminated", (F.col("n_hit") > 0) & meets_threshold
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags given ``kwargs``; others are unchanged."""
    return (
        detect_contamination(docs, benchmark, **kwargs)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one phrase per distinct window, with the IDs of the items that contain it."""
    items = benchmark.select("item_id", extract_terms("text").alias("words")).filter(
        "size(words) > 0"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    )
    phrases = items.select("item_id", windows.alias("terms")).groupBy("terms")
    phrases = phrases.agg(F.collect_set("item_id").alias("item_ids"))
    return checkpoint_to_shared_folder(phrases).withColumn(
        "phrase_id", F.monotonically_increasing_id()
    )
