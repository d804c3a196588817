"""Session setup, lineage truncation and the size checks that guard every collect and broadcast."""

import logging
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_ROWS = 100_000

# Spark reads thousands of rows per batch regardless of row size, but a batch never spans row groups.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use RocksDB because streaming state has a row per question and member, which would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording call sites costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Receives a report name and an operator's metrics. Jobs pass their workspace's ``report`` method.
ReportCallback = Callable[[str, dict], None]


def log_report(name: str, metrics: dict) -> None:
    logging.getLogger("cohortcast").info("%s: %s", name, metrics)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("cohortcast")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_DIR_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cohortcast-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    folder = new_shared_path(spark, "scratch")
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return folder


def _get_step_stack() -> list[list[DataFrame]]:
    """Return the scratch tables of each active step on this thread, innermost step last."""
    # A thread-local global would prevent Spark from pickling classes whose methods materialize tables.
    return vars(threading.current_thread()).setdefault("_cohortcast_steps", [])


def materialize(df: DataFrame, bulky: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table in the shared directory and read it back.

    The table survives executor loss, truncates the lineage, and gives the optimizer accurate sizes and
    column pruning. It is deleted on :func:`release`, or when the application exits.
    Set ``bulky`` to write small row groups when individual rows hold entire matrices.
    """
    spark = df.sparkSession
    folder = new_shared_path(spark, "scratch")
    df.write.options(**LARGE_ROW_PARQUET_OPTIONS if bulky else {}).parquet(folder)
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.deleteOnExit(jvm_path)
    table = spark.read.schema(df.schema).parquet(folder)
    table._scratch_folder = folder
    if step_stack := _get_step_stack():
        step_stack[-1].append(table)
    return table


def materialize_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize ``step(*args)`` and release the scratch tables it created on the current thread.

    In a loop, only one step's intermediate tables exist at a time, including those created by nested calls.
    """
    _get_step_stack().append([])
    try:
        plan = step(*args)
    finally:
        intermediates = _get_step_stack().pop()
    result = materialize(plan)
    release(*intermediates)
    return result


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := vars(table).pop("_scratch_folder", None):
            file_system, jvm_path = hadoop_path(table.sparkSession, folder)
            file_system.cancelDeleteOnExit(jvm_path)
            file_system.delete(jvm_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query ends instead of waiting for garbage collection.

    Use this for steps that materialize their output, after which their shuffle files are no longer needed.
    """
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the inputs to ``df``. Spark reports unknown sizes as a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_model(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect model parameters to the driver, raising ValueError if they exceed ``max_rows``."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise ValueError(f"more than {max_rows} {description}")
    return table


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it is within ``max_rows``, or return it unchanged. Assumes narrow rows."""
    table = collect_if_small(df, max_rows)
    return (
        df
        if table is None
        else F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame held in the JVM, so reading it launches no Python tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def task_count(spark: SparkSession, total_work: float, min_work_per_task: float) -> int:
    """Choose a task count for compute-heavy work that fills the cluster without tiny or oversized tasks."""
    max_tasks = math.ceil(total_work / min_work_per_task)
    return max(
        1, min(max_tasks, spark.sparkContext.defaultParallelism), max_tasks // 64
    )


def repartition_if_small(
    df: DataFrame, key: str, min_bytes_per_task: int = 256 << 10
) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs have enough partitions."""
    spark = df.sparkSession
    size = input_bytes(df)
    if not min_bytes_per_task < size <= 128 << 20:
        return df
    return df.repartition(task_count(spark, size, min_bytes_per_task), key)


def parallel_map(
    spark: SparkSession, func: Callable, items: Iterable, threads: int = 8
) -> list:
    """Apply ``func`` to each item in a thread pool, so that their Spark jobs run concurrently."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results."""
    return parallel_map(spark, lambda step: step(), steps)
