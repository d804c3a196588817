"""Helpers for streaming from a directory of incoming files with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortcast.sources.schemas import SCHEMAS
from cohortcast.sources.workspace import Workspace

FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession, arrivals_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a table's Parquet files as a stream with its declared schema."""
    # Set maxFileAge high enough that files with old timestamps are never skipped.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(arrivals_dir)
    )


def _run_available_now(
    workspace: Workspace, name: str, writer: DataStreamWriter
) -> None:
    """Process all available data and stop. The next call resumes from the same checkpoint."""
    checkpoint_dir = f"{workspace.folder}/progress/{name}"
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def append_to_table(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Append available data to a table and return the table. The sink's commit log hides partial batches."""
    folder = f"{workspace.folder}/{name}"
    _run_available_now(
        workspace,
        name,
        stream.writeStream.format("parquet")
        .option("path", folder)
        .partitionBy(*partition_by),
    )
    return workspace.spark.read.schema(stream.schema).parquet(folder)


def for_each_batch(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``batch_fn`` with each micro-batch and its id. The last batch may be replayed after a restart."""
    _run_available_now(
        workspace, name, stream.writeStream.outputMode(mode).foreachBatch(batch_fn)
    )
