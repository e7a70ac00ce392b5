"""SparkSession setup and the shared directory for checkpoints and intermediate tables."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.sources import storage

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs rebuild their plans for every micro-batch, and capturing call sites doubles that time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark renders the plan string after every stage, which is slow in the verbose modes for nested cached plans.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Applied to any session that has not set them explicitly. Spark reads them at execution time, so they are never unset.
_WIDE_ROW_SETTINGS = {
    # A row can hold megabytes of video, so scans, caches and Python workers must not batch thousands of rows.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Avoid sorting each task's rows, image payloads included, just to write a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

_ADD_PY_FILE_LOCK = threading.Lock()
_SESSION_DEFAULTS_LOCK = threading.Lock()
_ACTIVE_OVERRIDE_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for image data. `settings` override the defaults."""
    builder = SparkSession.builder.appName("frayscan").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        cores = spark.sparkContext.defaultParallelism
        is_local = spark.sparkContext.master.startswith("local")
        spark.conf.set(
            "spark.sql.shuffle.partitions", cores if is_local else max(2 * cores, 200)
        )
    return configure_session(spark)


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the checkpoint directory and small batch sizes on a session, and distribute this package to executors."""
    _get_checkpoint_dir(spark)
    for key, value in _WIDE_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    package_dir = Path(__file__).parent
    with _ADD_PY_FILE_LOCK:
        # A package that was imported from an archive has already been distributed by spark-submit.
        if package_dir.is_dir() and not any(
            f.endswith(f"/{package_dir.name}.zip") for f in spark.sparkContext.listFiles
        ):
            _distribute_package(spark, package_dir)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that all executors can access and that survives executor loss."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and wait for all results. Scheduling overhead dominates small jobs."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def force_evaluation(rows: DataFrame) -> None:
    """Execute the plan for its side effects and discard the output."""
    rows.select(F.lit(0)).write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame, at_once: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Set `at_once` to materialize eagerly before concurrent actions."""
    rows.persist()
    try:
        if at_once:
            force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not explicitly set on the session.

    Blocks may overlap across threads. Each setting is reference-counted and unset when the last block using it exits.
    """
    with _SESSION_DEFAULTS_LOCK:
        applied_keys = [
            key
            for key in settings
            if _ACTIVE_OVERRIDE_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _ACTIVE_OVERRIDE_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _SESSION_DEFAULTS_LOCK:
            for key in applied_keys:
                _ACTIVE_OVERRIDE_COUNTS[spark, key] -= 1
                if not _ACTIVE_OVERRIDE_COUNTS[spark, key]:
                    del _ACTIVE_OVERRIDE_COUNTS[spark, key]
                    spark.conf.unset(key)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`. Local sessions default to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if shared_dir and not (
        current_dir
        and storage.to_uri(spark, current_dir).startswith(
            storage.to_uri(spark, shared_dir)
        )
    ):
        sc.setCheckpointDir(shared_dir)
    elif not current_dir and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="frayscan-"))
    elif not current_dir:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return sc.getCheckpointDir()


def _distribute_package(spark: SparkSession, package_dir: Path) -> None:
    buffer = io.BytesIO()
    zip_path = f"{new_scratch_path(spark, 'package')}/{package_dir.name}.zip"
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    storage.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
