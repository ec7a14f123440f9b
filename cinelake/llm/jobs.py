"""Runnable jobs of the text operators: each takes a session and the folder of the input tables.

Every job works on all rows and whole texts of its table and returns one row per
document, page or pair.  The operators' own outputs (texts, spans, files) are in
their modules; where a job returns digests, it derives them from those outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import centroids, contamination, language_model, mixing, pages, private_data, quality, repeats, simhash, token_files
from cinelake.session import scratch_folder
from cinelake.sources.tables import read_table


def lower_case_vocabulary() -> str:
    """JSON text of the lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_file_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents as token files, each ended by id 2, and read back each one's place, length and checksum."""
    folder = scratch_folder(spark, "token-files")
    documents = read_table(spark, input_dir, "documents")
    token_files.write_token_files(documents, folder, lower_case_vocabulary(), end_id=2, words_apart=True)
    return token_files.read_token_digests(spark, folder)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from each document: sources weigh 5, 2, 1 in turn and share 150% of all words."""
    rates = mixing.mix(read_table(spark, input_dir, "documents"), share=1.5, weights=(5, 2, 1))
    return rates.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def private_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern matches and all spans."""
    found = private_data.find_private_data(read_table(spark, input_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in private_data.PATTERNS],
        F.sha2(private_data.span_list(F.col("base")), 256).alias("base_sha256"),
        private_data.span_list(F.concat("base", "terms")).alias("spans"), F.size("terms").cast("long").alias("n_terms"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from training."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    trees = quality.fit(documents, read_table(spark, input_dir, "labels"))
    scored = documents.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document and benchmark item where the document contains the item, with the share of its shingles found."""
    return contamination.contaminated(read_table(spark, input_dir, "documents"), read_table(spark, input_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, input_dir, "documents"), words=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def passages_removed(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of every document without all passages of 400 bytes and more that occur elsewhere too."""
    left = repeats.remove_repeats(read_table(spark, input_dir, "documents"), length=400, keep_first=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s.end - s.start)
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(read_table(spark, input_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_likelihoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """log10 probability of every document under a language model of six sevenths of them, and under word counts alone."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.fit(documents.where(~held_out))
    scores = language_model.score(documents, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def vector_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster, squared distance and sums of distances of every vector of 64 components, in 16 clusters."""
    found = centroids.cluster(read_table(spark, input_dir, "embeddings"), size=64, count=16, rounds=3)
    sums = {r.cluster: r.inertia for r in found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = found.digests()
    by_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.members.select(
        "vec_id", "cluster", "distance", by_cluster([sums.get(k, 0) for k in range(len(digests))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), by_cluster(digests, "string").alias("centroid_sha256"),
    )
