"""Build training shards from raw documents: `spark-submit corpus_pipeline.py EXPORTS OUTPUT`.

Each stage consumes the previous stage's output. All stages handle ids like `trunkline.llm.corpus.deduplicate_by_id`,
pass extra columns through, and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from trunkline.llm.corpus import deduplicate_by_id, stored
from trunkline.llm.decontamination import drop_contaminated
from trunkline.llm.jaccard import SimilarityConfig, drop_near_duplicates
from trunkline.llm.language import fit_language_model, filter_by_language
from trunkline.llm.mixing import sample_mixture
from trunkline.llm.queries import SHARDS
from trunkline.llm.sharding import assign_shards, write_shards
from trunkline.session import build_session
from trunkline.sources.exports import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages, and fill in null labels.

    Drops texts that are null or contain no letters. If no document is labelled, all documents are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the lowest id in each group.

    Texts without words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens using tempered source, language and topic shares. Null is its own category."""
    return sample_mixture(docs, token_share=0.5)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign `shard` and `slot` to every document regardless of its text, overwriting those columns if present."""
    return assign_shards(deduplicate_by_id(docs), SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "exports", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.exports), args.output)


if __name__ == "__main__":
    main()
