"""From raw documents to a training set: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes ``(spark, docs, input_dir)`` and works on all documents its
predecessor kept.  Between stages the documents are written as Parquet and read
again, so a lost executor costs no finished stage.  All stages but the last return
the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import contamination, mixing, quality, simhash, token_files
from cinelake.llm.frames import materialise
from cinelake.llm.jobs import lower_case_vocabulary
from cinelake.session import scratch_folder
from cinelake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    trees = quality.fit(docs, read_table(spark, input_dir, "labels"))
    return docs.where(quality.score(F.col("text"), trees) >= 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs, simhash.near_duplicates(docs, words=3, bits=3))


def keep_unleaked(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return docs.where(F.size(contamination.items_in(F.col("text"), read_table(spark, input_dir, "benchmark"))) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source comes near its target of words."""
    return mixing.repeat(docs, mixing.mix(docs, share=1.5, weights=(5, 2, 1)))


def write_tokens(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Write the documents as token files and return each one's place, length and checksum."""
    folder = scratch_folder(spark, "corpus-tokens")
    token_files.write_token_files(docs, folder, lower_case_vocabulary(), end_id=2, words_apart=True)
    return token_files.read_token_digests(spark, folder)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark leaks", keep_unleaked),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, input_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, input_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, input_dir)
