"""Continuous pairing of production scores with the outcomes that become known later.

Scores and applications are joined as streams. Outcomes may take years, so neither side has a
watermark: the join keeps every score and every outcome as state, on disk (RocksDB), and
gives each pair once, whichever side comes last. Each micro-batch writes its pairs to its own partition, and a
replayed batch overwrites it. An application can have several versions with an outcome, in any order of
arrival, so readers take the earliest-loaded one of each score (``labelled_scores``).
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import output_dir, source_key
from lendscope.sources.sinks import path_exists, write_replace
from lendscope.sources.tables import table_path

_STATE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PAIRS = ("score_id bigint, application_id bigint, model_id string, scored_at timestamp, probability double, "
          "target int, known_at timestamp")


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state on disk; the session's own setting is restored."""
    before = spark.conf.get(_STATE_CONF, None)
    spark.conf.set(_STATE_CONF, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_CONF) if before is None else spark.conf.set(_STATE_CONF, before)


def start_pairing(scores: DataFrame, applications: DataFrame, root: str, available_now: bool = True):
    """Start the streaming query that writes pairs below ``root``; returns the StreamingQuery.

    Started again with the same ``root``, it goes on from its checkpoint.
    """
    given = scores.where(F.col("probability").isNotNull() & ~F.isnan("probability")).select(
        "score_id", "application_id", "model_id", "scored_at", "probability")
    known = applications.where(F.col("target").isNotNull()).select(
        F.col("application_id").alias("_application"), "target", F.col("loaded_at").alias("known_at"))
    pairs = given.join(known, F.col("application_id") == F.col("_application")).drop("_application")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_replace(batch.withColumn("batch_id", F.lit(batch_id)), f"{root}/pairs", ["batch_id"])

    writer = pairs.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    with _state_on_disk(scores.sparkSession):
        return writer.start()


def labelled_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per score with a known outcome, from the folder of a pairing stream; re-deliveries add nothing."""
    if not path_exists(spark, f"{root}/pairs"):
        return spark.createDataFrame([], _PAIRS)
    pairs = spark.read.schema(_PAIRS).parquet(f"{root}/pairs")
    return pairs.groupBy("score_id").agg(
        *[F.min_by(c, "known_at").alias(c) for c in pairs.columns if c not in ("score_id", "known_at")],
        F.min("known_at").alias("known_at"))


def collect_outcomes_stream(spark: SparkSession, data_dir: str, max_files: int = 1000) -> DataFrame:
    """Pair all scores and outcomes that have arrived since the last call, and return every labelled score."""
    root = output_dir(spark, "labelled_scores", source_key(data_dir))

    def arriving(name: str) -> DataFrame:
        path = table_path(data_dir, name)
        return (spark.readStream.schema(spark.read.parquet(path).schema).option("basePath", data_dir.rstrip("/"))
                .option("maxFilesPerTrigger", max_files).parquet(path + "*"))

    start_pairing(arriving("live_scores"), arriving("loan_applications"), root).awaitTermination()
    return labelled_scores(spark, root)
