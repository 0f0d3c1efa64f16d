"""Reading extract feeds as streams and running stream jobs to completion.

A feed is a folder into which an upstream system drops Parquet files of one
extract table.  ``read_feed`` reads it with the table's declared schema, so
files that arrive later with extra or reordered columns still fit, and caps
how many files a micro-batch takes.

Every stream job of this package writes through ``foreachBatch`` into stored
tables whose merge is idempotent: a micro-batch that is re-run after a failure
(Spark replays the last uncommitted batch from its checkpoint) leaves the
tables exactly as one run would.  Together with the file source's own
checkpointed offsets this gives exactly-once results without a transactional
table format.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carepath.sources.schemas import SCHEMAS

BatchFn = Callable[[DataFrame, int], None]


def read_feed(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the Parquet files of ``table`` arriving in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_batches(stream: DataFrame, batch_fn: BatchFn, checkpoint: str, name: str,
                  trigger: dict[str, Any] | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with ``batch_fn`` applied to every micro-batch.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default
    ``availableNow``: take everything that has arrived, in capped batches, then
    stop).  A long-running deployment passes e.g. ``{"processingTime": "5 minutes"}``.
    """
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(batch_fn))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure if it failed.

    With ``timeout_s``, a query that is still running by then is an error, never
    a finished one: its table would be half filled.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        raise TimeoutError(f"stream {query.name} still runs after {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
    return query
