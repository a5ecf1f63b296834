"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a Spark session, the previous stage's output, and the data folder.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from airside.llm import settings
from airside.llm.decontamination import drop_contaminated
from airside.llm.sharding import shuffle_into_shards, write_shards
from airside.llm.simhash import drop_near_duplicates
from airside.llm.tables import read_corpus_table
from airside.llm.toxicity import drop_toxic
from airside.session import build_session
from airside.sources.storage import make_unique_folder_path, stored, working_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the classifier chain on labelled documents, then drop all documents it flags as toxic.

    Null text is scored as an empty string. Without toxic training examples, nothing is dropped.
    """
    return drop_toxic(docs, settings.build_toxicity_chain(spark, docs, sf_dir), "toxic")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Texts with no words are duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents according to the mix weights. Texts with no words are dropped."""
    return settings.build_weighted_mix(docs).whole_documents()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, treating duplicates independently, and add ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, settings.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Outputs are written to the cluster's shared folder. A successful run keeps only the final one.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with working_folder(spark, "corpus-stages") as folder:
        paths = [
            *(f"{folder}/{name}" for name, _ in STAGES[:-1]),
            make_unique_folder_path(spark, "corpus"),
        ]
        for (_, stage), path in zip(STAGES, paths):
            docs = stored(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into shuffled training shards."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the shards")
    given = parser.parse_args()
    write_shards(run(build_session(), given.data), given.output)
