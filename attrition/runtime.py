"""Runtime utilities shared by the jobs: checkpointing, working directories, join hints and concurrency."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from attrition.sources.filesystem import make_temp_dir

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# The JVM JIT-compiles methods of up to this many bytes of bytecode and interprets larger ones.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD_BYTES = "8000"


class _CodegenLimitState:
    """Holds one session reference per active `compiled_code` context.

    Pickles as a plain object, so the sessions and lock stay on the driver when library code is sent to executors.
    """

    def __init__(self) -> None:
        self.sessions: list[SparkSession] = []
        self.lock = Lock()

    def __reduce__(self) -> tuple:
        return object, ()


_codegen_limit_state = _CodegenLimitState()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    Uses `spark.checkpoint.dir`, falling back to the SparkContext's checkpoint directory. Only a local
    session may leave both unset; it gets a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="attrition-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory. It is deleted when the application exits."""
    return f"{make_temp_dir(spark, get_shared_dir(spark))}/{name}"


@contextmanager
def compiled_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap generated method size at the JIT limit, unless the session already sets its own limit.

    By default, whole-stage codegen fuses the expressions of a wide row into one method that is too large
    to JIT-compile. The setting is unset when the last overlapping context exits.
    """
    with _codegen_limit_state.lock:
        if (
            manages_limit := spark in _codegen_limit_state.sessions
            or spark.conf.get(METHOD_LIMIT_SETTING, None) is None
        ):
            spark.conf.set(METHOD_LIMIT_SETTING, COMPILED_METHOD_BYTES)
            _codegen_limit_state.sessions.append(spark)
    try:
        yield
    finally:
        if manages_limit:
            with _codegen_limit_state.lock:
                _codegen_limit_state.sessions.remove(spark)
                if spark not in _codegen_limit_state.sessions:
                    spark.conf.unset(METHOD_LIMIT_SETTING)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    with compiled_code(df.sparkSession):
        return df.checkpoint()


def broadcast_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the given size is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df.hint("broadcast") if size_in_bytes <= threshold else df


def apply_join_hint(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a size-based join hint to avoid a sort-merge join, whose sort could spill the other side to disk.

    Uses a broadcast join if the size is within the auto-broadcast threshold. Otherwise uses a shuffle hash
    join, provided the average shuffle partition is no larger than the advisory partition size.
    """
    if (hinted_df := broadcast_if_small(df, size_in_bytes)) is not df:
        return hinted_df
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    bytes_per_partition = size_in_bytes / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    fits_advisory_size = (
        bytes_per_partition
        <= spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return df.hint("shuffle_hash") if fits_advisory_size else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of statistics or parameters via Arrow, so scanning it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently and return the results in input order."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def map_concurrently_by_key(
    action: Callable[[Item], Result], keys: Iterable[Item]
) -> dict[Item, Result]:
    """Like `map_concurrently`, but return a dict mapping each key to its result."""
    keys = list(keys)
    return dict(zip(keys, map_concurrently(action, keys)))


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument actions concurrently and return the results in input order."""
    return map_concurrently(lambda action: action(), actions)
