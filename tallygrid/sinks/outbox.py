"""An idempotent message outbox, and at-least-once delivery from it.

Messages are written to the outbox table before anything is sent. Each
message has a stable id derived from its campaign, recipient, text and
occurrence number, so writing the same campaign again adds only the messages
that are not there yet. Delivery reads the outbox, skips what the delivery log
already holds, sends, and then logs what was sent: a crash between sending and
logging sends those messages again, never loses them.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallygrid.schemas import MESSAGES

_LOGGER = logging.getLogger(__name__)

# Stored layout: path/campaign=<campaign>/batch_id=<batch>/part-*.parquet, so a
# rerun reads only its own campaign's folders (message ids never collide
# across campaigns, since the campaign is part of the id).
_DATA = T.StructType([f for f in MESSAGES.fields if f.name != "campaign"])
_STORED = T.StructType([*_DATA.fields, T.StructField("campaign", T.StringType()), T.StructField("batch_id", T.StringType())])


# Copies of one identical message are numbered in slices of this many, and the
# slices are spread over tasks, so a message repeated very often does not leave
# one task generating all of its copies.
COPIES_PER_SLICE = 100_000


def message_ids(messages: DataFrame, campaign: str) -> DataFrame:
    """Add ``campaign`` and a stable, unique ``message_id`` to rendered messages.

    Input columns: ``recipient``, ``variant``, ``text``, ``buttons``. Identical
    messages to one recipient (repeated input rows) are counted and numbered
    1 .. n, so each keeps its own id and the same input always gives the same
    ids. Counting is an aggregation with partial aggregation; the numbers are
    then generated in slices of ``COPIES_PER_SLICE`` that are spread over tasks
    by (recipient, slice), so a hot message is split rather than generated by
    one task.
    """
    if not campaign:
        raise ValueError("a campaign needs a name")
    keys = ["recipient", "variant", "text", "buttons"]
    grouped = messages.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tg_copies"))
    slices = grouped.select(
        *keys,
        "_tg_copies",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.floor((F.col("_tg_copies") - 1) / COPIES_PER_SLICE).cast("long"))
        ).alias("_tg_slice"),
    ).repartition("recipient", "_tg_slice")
    first = F.col("_tg_slice") * COPIES_PER_SLICE + 1
    last = F.least(F.col("_tg_copies"), (F.col("_tg_slice") + 1) * COPIES_PER_SLICE)
    numbered = slices.select(*keys, F.explode(F.sequence(first, last)).alias("_tg_occurrence"))
    ident = F.sha2(
        F.concat_ws(
            "\u001f",
            F.lit(campaign),
            F.col("recipient").cast("string"),
            F.to_json(F.struct("variant", "text", "buttons"), {"ignoreNullFields": "false"}),
            F.col("_tg_occurrence").cast("string"),
        ),
        256,
    )
    return numbered.select(
        F.lit(campaign).alias("campaign"),
        ident.alias("message_id"),
        "recipient",
        "variant",
        "text",
        "buttons",
    )


def read_outbox(spark: SparkSession, path: str, campaign: str | None = None) -> DataFrame:
    """Every message in the outbox at ``path`` (of one campaign, if given, read by partition pruning)."""
    try:
        stored = spark.read.schema(_STORED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], _STORED)
    if campaign is not None:
        stored = stored.filter(F.col("campaign") == campaign)
    return stored.select(*MESSAGES.fieldNames(), "batch_id")


def without_ids(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """The messages whose id is not among ``ids``; if there are none yet, no message is moved to compare it."""
    return messages if ids.isEmpty() else messages.join(ids, "message_id", "left_anti")


def write_outbox(messages: DataFrame, path: str, campaign: str) -> DataFrame:
    """Append the messages of ``campaign`` that the outbox at ``path`` does not hold yet.

    ``messages`` carries ``message_id`` (see ``message_ids``); every row is
    stored under ``campaign``. Returns the rows this call added; a rerun of
    the same campaign adds none. Only the campaign's own folders are read for
    the check, and the new rows land in their own batch folder, committed as
    one Spark job.
    """
    spark = messages.sparkSession
    existing = read_outbox(spark, path, campaign).select("message_id")
    batch = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    missing = without_ids(messages.withColumn("campaign", F.lit(campaign)), existing).select(*MESSAGES.fieldNames())
    (
        missing.withColumn("batch_id", F.lit(batch))
        .write.mode("append")
        .partitionBy("campaign", "batch_id")
        .parquet(path)
    )
    return read_outbox(spark, path, campaign).filter(F.col("batch_id") == batch).select(*MESSAGES.fieldNames())


_LOG = "message_id string, tried_at timestamp, accepted boolean, campaign string"


def read_delivery_log(spark: SparkSession, log: str, campaign: str | None = None) -> DataFrame:
    """Every attempt to send a message: ``message_id, tried_at, accepted, campaign``."""
    try:
        tries = spark.read.schema(_LOG).parquet(log)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        tries = spark.createDataFrame([], _LOG)
    return tries if campaign is None else tries.filter(F.col("campaign") == campaign)


def pending_messages(spark: SparkSession, outbox: str, log: str, campaign: str | None = None) -> DataFrame:
    """The outbox messages that no attempt has delivered yet."""
    accepted = read_delivery_log(spark, log, campaign).filter("accepted").select("message_id")
    return without_ids(read_outbox(spark, outbox, campaign), accepted)


def log_messages(messages: Iterable[Row]) -> Iterator[str]:
    """A sender for dry runs: it names each message in the executor's log and accepts it."""
    for message in messages:
        _LOGGER.info("message %s to %s: %s", message["message_id"], message["recipient"], message["text"])
        yield message["message_id"]


def deliver_outbox(
    spark: SparkSession,
    outbox: str,
    log: str,
    send: Callable[[Iterable[Row]], Iterable[str] | None],
    campaign: str | None = None,
) -> int:
    """Try every outbox message that the delivery log at ``log`` does not hold as accepted.

    ``send`` receives message rows on an executor, a batch at a time, and returns or
    yields the ids of those that were accepted, or returns None if all were. A refused
    message stays pending for the next run and stops no other one. A sender that yields
    each id as soon as its message is accepted may raise at any point: what it yielded
    counts as accepted, and the rest of the batch stays pending. Every attempt is logged,
    by campaign like the outbox.

    Returns the number of messages that this run delivered; ``pending_messages``
    lists what is left. Delivery is at least once: a message sent before a crash
    but not yet logged is sent again by the next run.
    """
    pending = pending_messages(spark, outbox, log, campaign)
    fields = pending.columns

    def attempt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [Row(**dict(zip(fields, values, strict=True))) for values in batch.itertuples(index=False)]
            accepted: set[str] = set()
            try:
                sent = send(iter(rows))
                for message_id in batch["message_id"] if sent is None else sent:
                    accepted.add(message_id)
            except Exception:
                _LOGGER.exception("sending stopped after %d of %d messages", len(accepted), len(rows))
            yield batch[["message_id"]].assign(accepted=batch["message_id"].isin(accepted), campaign=batch["campaign"])

    tries = pending.mapInPandas(attempt, "message_id string, accepted boolean, campaign string")
    stamped = tries.select("message_id", F.current_timestamp().alias("tried_at"), "accepted", "campaign")
    delivered = Observation()
    counted = stamped.observe(delivered, F.count_if("accepted").alias("n"))
    counted.write.mode("append").partitionBy("campaign").parquet(log)
    return delivered.get.get("n", 0)
