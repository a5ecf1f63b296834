"""Text column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

# The hash distinguishes texts whose ID is duplicated or null.
TEXT_KEY = ["doc_id", "text_hash"]


def text_key_columns() -> list[Column]:
    """Build the ``TEXT_KEY`` columns from ``doc_id`` and ``text``."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # ``translate`` is slow, and needed only where ``lower`` would change more than A-Z.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(WHITESPACE_TOKEN_PATTERN)), F.lit(0)
    ).cast("long")
