"""Default Spark settings for streaming queries. Session and job settings take precedence."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tocsin.storage import Folder, is_single_machine

NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# Use one watermark for both state eviction and late-record filtering. By default the latter lags
# one batch behind to support chained stateful operators in append mode.
SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

_DEFAULTS = {
    # Keep state on disk instead of the JVM heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Fail a second run on the same checkpoint instead of stopping the active run.
    "spark.sql.streaming.stopActiveRunOnRestart": "false",
}
# No-data micro-batches can only close windows, which produces no output in update mode.
_UPDATE_MODE_SETTINGS = {**NO_EMPTY_BATCHES, **SINGLE_WATERMARK_SETTINGS}
_LOCAL_CHECKPOINT_SETTINGS = {
    # On a local file system, the default manager spawns one or two subprocesses per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def stream_defaults(
    spark: SparkSession, checkpoint_dir: str, update_mode: bool
) -> dict[str, str]:
    """Return the defaults for update or append mode, omitting keys already set on `spark`."""
    defaults = {**_DEFAULTS, **(_UPDATE_MODE_SETTINGS if update_mode else {})}
    if is_single_machine(spark):
        # Spark never coalesces state partitions, and its default of 200 is sized for a cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults |= (
            _LOCAL_CHECKPOINT_SETTINGS if Folder(spark, checkpoint_dir).is_local else {}
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
