"""Access to the input tables in a data directory, and scratch workspaces for job output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from frayscan.models.layers import Tensors
from frayscan.models.store import load_model, load_tensors
from frayscan.operators.alerts import parse_alerts
from frayscan.operators.scoring import Scorer
from frayscan.session import configure_session, new_scratch_path
from frayscan.sources import schemas
from frayscan.sources.backlogs import Backlog, create_replay_source
from frayscan.sources.endpoints import Files
from frayscan.streaming.runs import Run

_ARRIVAL_ORDER = {
    "frame_records": ("msg_offset", "msg_partition"),
    "frame_features": ("seq_no",),
}


@dataclass(frozen=True)
class TableCatalog:
    """Catalog of input tables, each stored as the Parquet file or directory `<data_dir>/<name>.parquet`."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def source(self, name: str) -> Files:
        return Files(str(self.data_dir)) / f"{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        return self.source(name).read(
            self.spark, schemas.SCHEMAS_BY_TABLE[name], spread
        )

    def stream(self, name: str, spread: bool = False) -> DataFrame:
        """Stream the table in micro-batches sized to the cluster. Row order is not guaranteed."""
        return self.source(name).read_stream(
            self.spark, schemas.SCHEMAS_BY_TABLE[name], spread
        )

    def feed(self, name: str, spread: bool = False) -> Backlog:
        """Like `stream`, but return a `Backlog` so the job can look ahead to decide which buffered rows to release."""
        return Backlog.of(
            self.spark, self.source(name), schemas.SCHEMAS_BY_TABLE[name], spread
        )

    def replayed(self, name: str) -> Files:
        """Create a copy of the table that streams its rows in their original arrival order."""
        workspace = create_workspace(self.spark, "replay")
        return create_replay_source(
            self.spark,
            self.source(name),
            schemas.SCHEMAS_BY_TABLE[name],
            _ARRIVAL_ORDER[name],
            workspace,
        )

    def alerts(self) -> DataFrame:
        return parse_alerts(self.read("alert_records", spread=True))

    def alert_stream(self) -> DataFrame:
        return self.stream("alert_records", spread=True)

    def tensors(self, model_name: str) -> Tensors:
        return load_tensors(self.spark, self.source("model_weights"), model_name)

    def scorer(self, model_name: str) -> Scorer:
        return Scorer(
            self.spark, load_model(self.spark, self.source("model_weights"), model_name)
        )

    def _batch_bytes(self) -> int:
        return _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism


def create_workspace(spark: SparkSession, job_name: str) -> Files:
    """Return a new scratch directory on shared storage for one run of `job_name`."""
    return Files(new_scratch_path(spark, job_name))


def make_available_now_run(workspace: Files) -> Run:
    """Return a runner that processes all available input and then stops, checkpointing under `workspace`."""
    return Run((workspace / "checkpoint").path)
