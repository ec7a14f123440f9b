"""A ledger of API requests, so that a fetch that stops goes on with what has not been answered.

The ledger is a raw table of answers, partitioned by source and batch.  Keys are requested in batches
of bounded size.  A batch is committed as a whole once its answers are written; its keys are
finished then, accepted or not, and are never requested again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.sources.fetch import Transport, fetch
from cinelake.sources.lake import Lake, materialise
from cinelake.sources.responses import classify

#: Answers of a ledger.  ``reason`` is null for a key that got no answer at all.
COLUMNS = ["key", "http_status", "body", "error", "fetched_at", "reason"]
SCHEMA = "key long, http_status int, body string, error string, fetched_at timestamp, reason string, source string, batch string"
BATCH_KEYS = 500_000

#: Takes distinct keys (column key) and returns all answers they get (COLUMNS).
Ask = Callable[[DataFrame], DataFrame]


def over_http(path_template: str, transport: Transport, **options) -> Ask:
    """Ask a live API, with the retries and options of :func:`cinelake.sources.fetch.fetch`."""
    return lambda keys: classify(fetch(keys, "key", path_template, transport, **options)).select(*COLUMNS)


def from_recorded(recorded: DataFrame, key: str) -> Ask:
    """Answer from recorded responses: in order of fetch time, up to a key's first accepted one.

    Of rows of one key and time one is the answer: an accepted one if there is any, and
    then the one whose body sorts last.
    """
    rows = classify(recorded.withColumnRenamed(key, "key"))

    def ask(keys: DataFrame) -> DataFrame:
        # An aggregate per key and time, then one per key: a key with very many answers is reduced where its rows are.
        asked = rows.join(keys, "key", "left_semi")
        one = F.max(F.struct("accepted", "body", "http_status", "error", "reason")).alias("answer")
        answers = materialise(asked.groupBy("key", "fetched_at").agg(one).select("key", "fetched_at", "answer.*"), "recorded-answers")
        accepted = answers.where("accepted").groupBy("key").agg(F.min("fetched_at").alias("last"))
        return answers.join(accepted, "key", "left").where("last IS NULL OR fetched_at <= last").select(*COLUMNS)

    return ask


def answers(lake: Lake, source: str) -> DataFrame:
    """All answers of a source in the ledger, and one row without reason for each key that got none."""
    if lake.manifest("raw", "api_requests") is None:
        return lake.spark.createDataFrame([], SCHEMA).select(*COLUMNS)
    return lake.read("raw", "api_requests").where(F.col("source") == source).select(*COLUMNS)


def request(lake: Lake, source: str, keys: DataFrame, ask: Ask, batch_keys: int = BATCH_KEYS) -> DataFrame:
    """Request every key (first column of ``keys``, repeats and nulls ignored) that is not finished yet; returns all answers of the source.

    The bodies of rejected answers, which may repeat a request's address, are not kept.
    """
    wanted = keys.select(F.col(keys.columns[0]).cast("long").alias("key")).where("key IS NOT NULL").distinct()
    open_keys = materialise(wanted.join(answers(lake, source), "key", "left_anti"), "open-requests")
    batches = -(-open_keys.count() // batch_keys)
    for k in range(batches):
        batch = open_keys.where(F.pmod(F.xxhash64("key"), F.lit(batches)) == k)
        # Answers are stored before anything else reads them, so no request is repeated.
        found = materialise(ask(batch), "answers")
        rows = batch.join(found, "key", "left").withColumn("body", F.when(F.col("reason") == "ok", F.col("body")))
        rows = rows.select(*COLUMNS, F.lit(source).alias("source"), F.lit(f"b-{uuid.uuid4().hex}").alias("batch"))
        staged = lake.stage(rows, "raw", "api_requests", ["source", "batch"])
        lake.publish(staged, rows.schema, ["source", "batch"], "raw", "api_requests", replaces=())
    return answers(lake, source)
