"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airside.llm.mixing import MixPlan, MixConfig, assign_cyclic_weights, mix_sources
from airside.llm.tables import read_corpus_table
from airside.llm.toxicity import ClassifierChain, train_chain
from airside.sources.storage import create_literal_df

SHARDS = 40
RECORD_HEADER_BYTES = 16

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

WEIGHT_CYCLE = (5, 2, 1)
MIX_CONFIG = MixConfig(scale=1.5, max_epochs=2, shards=SHARDS)

# URL filter rules for the crawl, as (action, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    return create_literal_df(
        spark, URL_RULES, StructType.fromDDL("action string, host string, path string")
    )


def build_toxicity_chain(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> ClassifierChain:
    """Train a classifier chain on two labels: junk (including spam), then toxicity."""
    labels_df = read_corpus_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - F.col("quality")
    )
    # One abusive passage makes a document toxic, but one passage of spam does not make it junk.
    return train_chain(docs_df, labels_df, ["junk", "toxic"], whole_only=["junk"])


def build_weighted_mix(docs_df: DataFrame) -> MixPlan:
    """Build the mix plan from ``MIX_CONFIG``, weighting sources by ``WEIGHT_CYCLE``."""
    return mix_sources(
        docs_df, assign_cyclic_weights(docs_df, WEIGHT_CYCLE), MIX_CONFIG
    )
