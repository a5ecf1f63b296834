"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a Parquet table of postings, partitioned by document and clustered by term within each
file. Building it therefore needs no shuffle, and even the most frequent term's posting list is
spread across all files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.measures import row_count
from airside.llm.text import TEXT_KEY, lower_ascii, text_key_columns
from airside.operators.lookup import lookup_join
from airside.sources.storage import checkpoint_to_shared_folder, stored

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Number of a phrase's rarest terms to intersect before joining the remaining posting lists.
LEADING_TERMS = 2


def extract_words(text: Column | str) -> Column:
    """Split a text into words, preserving case. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def extract_terms(text: Column | str) -> Column:
    """Split a text into index terms, lowercasing ASCII letters only."""
    return F.transform(extract_words(text), lower_ascii)


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write each word's ``term``, text key and zero-based ``position``, and return the table."""
    texts = docs.select(*text_key_columns(), "text")
    words = texts.select(
        *TEXT_KEY, F.posexplode(extract_words("text")).alias("position", "word")
    )
    postings = words.select(
        lower_ascii(F.col("word")).alias("term"), *TEXT_KEY, "position"
    )
    # Spark uses radix sort for a single numeric key, which is much faster than sorting strings.
    return stored(postings.sortWithinPartitions(F.hash("term")), path)


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Find all occurrences of ``phrases``, each given as a unique ``phrase_id`` and its ``terms``.

    Returns ``phrase_id``, the text key, and the word span from ``start`` to ``stop`` (exclusive). A
    phrase is anchored at each occurrence of its rarest term. Every other term must be within
    ``slack`` words of its expected position, so 0 requires an exact match. Empty phrases never
    match, and a text that was indexed twice matches once.
    """
    phrase_terms = phrases.select(
        "phrase_id", F.posexplode("terms").alias("offset", "term")
    )
    terms = checkpoint_to_shared_folder(phrase_terms.select("term").distinct())
    plans = checkpoint_to_shared_folder(
        _order_terms_by_frequency(
            phrase_terms, lookup_join(index, terms, ["term"], "inner")
        )
    )

    prefilter_plans = plans.withColumn("plan", F.slice("plan", 1, LEADING_TERMS))
    rare_terms = checkpoint_to_shared_folder(
        prefilter_plans.select(F.explode("plan.term").alias("term")).distinct()
    )
    rare_postings = checkpoint_to_shared_folder(
        lookup_join(index, rare_terms, ["term"], "inner").distinct()
    )
    anchor = F.col("plan")[0]
    candidates = lookup_join(
        rare_postings,
        prefilter_plans.withColumn("term", anchor["term"]),
        ["term"],
        "inner",
    )
    candidates = candidates.withColumn("origin", F.col("position") - anchor["offset"])
    prefiltered = checkpoint_to_shared_folder(
        _intersect_postings(candidates, rare_postings, slack)
    )

    # Shuffle the long posting lists of frequent terms only for the remaining candidate texts.
    candidate_texts = checkpoint_to_shared_folder(
        prefiltered.select("text_hash").distinct()
    )
    postings = lookup_join(
        lookup_join(index, candidate_texts, ["text_hash"], "inner"),
        terms,
        ["term"],
        "inner",
    )
    return _intersect_postings(
        lookup_join(prefiltered, plans, ["phrase_id"]), postings, slack
    ).drop("origin")


def _order_terms_by_frequency(
    phrase_terms: DataFrame, postings: DataFrame
) -> DataFrame:
    """Build each phrase's ``plan``: its terms and offsets, rarest first.

    Phrases with a term that has no postings are dropped.
    """
    frequencies = checkpoint_to_shared_folder(
        postings.groupBy("term").agg(row_count("frequency"))
    )
    steps = F.collect_list(F.struct("frequency", "offset", "term"))
    plans = lookup_join(phrase_terms, frequencies, ["term"]).groupBy("phrase_id")
    return plans.agg(F.sort_array(steps).alias("plan")).filter(
        "plan[0].frequency IS NOT NULL"
    )


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Keep candidates whose ``plan`` terms all occur within ``slack`` of ``origin + offset``."""
    candidate_key = ["phrase_id", *TEXT_KEY, "origin"]
    expected_pos = F.col("origin") + F.col("offset")
    probes = (
        candidates.select(
            *candidate_key, F.size("plan").alias("needed"), F.inline("plan")
        )
        .withColumn(
            "position",
            F.explode(F.sequence(expected_pos - slack, expected_pos + slack)),
        )
        .alias("probe")
    )
    join_conditions = [
        F.expr(f"probe.{name} <=> posting.{name}") for name in postings.columns
    ]
    match_count = F.count_distinct("offset") if slack else F.count("*")
    span_bounds = [
        F.min("position").alias("start"),
        (F.max("position") + 1).alias("stop"),
    ]
    return (
        probes.join(postings.alias("posting"), join_conditions, "left_semi")
        .groupBy(*candidate_key, "needed")
        .agg(match_count.alias("found"), *span_bounds)
        .filter("found = needed")
        .drop("found", "needed")
    )
