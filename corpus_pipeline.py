"""From raw documents to token ids for training.

    spark-submit corpus_pipeline.py TABLES OUTPUT

`TABLES` is a directory containing `documents.parquet` and `benchmark.parquet`. Each stage takes the
SparkSession, the previous stage's output, and that directory. Empty input produces empty output,
and all stages except the last pass extra columns through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark import session
from tickmark.llm import bpe, decontamination, language_id, line_dedup, simhash
from tickmark.llm.queries import read_table
from tickmark.sources import folders, scratch
from tickmark.sources.writers import write_dataset


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those in unknown languages.

    Null texts and texts with no letters are also dropped. Unlabelled documents can still be kept.
    """
    return language_id.keep_identified(docs, language_id.fit(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, keeping the first; drop emptied documents and recompute `n_chars`."""
    deduped_df = line_dedup.remove_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group and deduplicate identical rows."""
    return simhash.deduplicate(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, packed for training, and their decoded text."""
    return bpe.round_trip(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = folders.join_path(scratch.new_folder(spark, name), "rows")
        with scratch.released(spark):
            docs = write_dataset(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = session.create("corpus pipeline", [args.tables])
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
