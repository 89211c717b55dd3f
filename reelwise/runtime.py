"""Spark runtime helpers for shared storage, checkpointing, parallelism and size checks."""

import gc
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 100_000
# Limit the row group size, since a scan of very wide rows can hold a whole row group in memory.
ROW_GROUP_BYTES = 2**24

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and default job output, which every executor must be able to access.

    On a cluster, set it with `spark.checkpoint.dir`. Only a local session may leave it unset.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="reelwise-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return `folder` if given, or else a unique path in a per-application folder that can be expired as a whole."""
    if folder:
        return str(folder).rstrip("/")
    return f"{get_shared_folder(spark)}/work-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `df` as compressed Parquet, so that later reads benefit from column and partition pruning."""
    path = resolve_output_folder(df.sparkSession, None)
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES)
    writer.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trigger_cleanup(spark: SparkSession) -> None:
    """Run Python and JVM garbage collection, which Spark relies on to free unused shuffles and broadcasts."""
    gc.collect()
    spark._jvm.System.gc()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the maximum task count to use: the session's shuffle partitions, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df


def pack(df: DataFrame, n_rows: int, min_rows: int) -> DataFrame:
    """Coalesce small partitions to roughly `min_rows` rows each, to reduce task overhead in iterative work."""
    return df.coalesce(min(df.rdd.getNumPartitions(), n_rows // min_rows) + 2)


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a narrow table, and return it with a flag for whether it is small enough to broadcast."""
    head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return materialize(df), False
    return df.sparkSession.createDataFrame(head, df.schema), True


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare a narrow table for a join with a much larger one: broadcast it if small, otherwise checkpoint it.

    The checkpoint is needed because Spark splits skewed partitions only when both join sides are plain shuffles.
    """
    lookup_df, is_small = materialize_and_check_size(df)
    return F.broadcast(lookup_df) if is_small else lookup_df


def broadcast_value[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size with its class definitions, which need not be installed on executors."""
    return spark.sparkContext.broadcast(_PicklableWithClasses(value))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a table of settings or model parameters, raising `ValueError` if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} rows of {description}.")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as records to score. Reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently[T](
    spark: SparkSession, *actions: Callable[[], T], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class _PicklableWithClasses:
    """Wrapper that serializes a value with cloudpickle and unpickles as the original value."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
