"""SparkSession factories tuned for these jobs. The jobs also run on any other session."""

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every Column adds seconds on tables with a hundred features.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, which codegen would otherwise produce for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# A small young generation and small buffers let the single JVM reuse memory pages that are already resident.
_LOCAL_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.broadcast.blockSize": "256k",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xms2g -Xmn768m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=1g"
    ),
}


def create_submit_session(app_name: str = "attrition") -> SparkSession:
    """Create a session that takes its master, memory and shuffle partitions from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=_COMMON_CONF).getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for development and tests."""
    resource_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("attrition")
    return builder.config(
        map=_COMMON_CONF | _LOCAL_CONF | resource_conf | (settings or {})
    ).getOrCreate()
