"""Run streaming jobs with ``foreachBatch``."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from gavel.runtime import scratch_scope, session_setting
from gavel.sources.folders import Folder

BatchHandler = Callable[[DataFrame], object]
# Handlers that accumulate counts need a batch id to detect replays.
BatchHandlerWithId = Callable[[DataFrame, str], object]

# By default, Spark launches one task per file in a batch just to look up the file's size.
_DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_stream(
    step: BatchHandler, stream: DataFrame, checkpoint: str, every: str | None = None
) -> None:
    """Apply ``step`` to each micro-batch, resuming from ``checkpoint``.

    By default the job processes all available data and exits. If ``every`` is a trigger interval,
    such as ``"1 hour"``, it runs until stopped. An interrupted batch is passed to ``step`` again,
    and scratch tables are cleaned up after each batch.
    """
    run_counting_stream(lambda batch, _: step(batch), stream, checkpoint, every)


def run_counting_stream(
    step: BatchHandlerWithId,
    stream: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Like :func:`run_stream`, but also pass a unique batch id that is stable across replays."""
    spark = stream.sparkSession

    def run_batch(batch: DataFrame, epoch_id: int) -> None:
        query_id = json.loads(Folder(spark, checkpoint).read_text("metadata"))["id"]
        with scratch_scope():
            step(batch, f"{query_id}/{epoch_id}")

    writer = (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    parallelism = (
        spark.conf.get(_DISCOVERY_PARALLELISM_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    with session_setting(spark, _DISCOVERY_PARALLELISM_KEY, parallelism):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
