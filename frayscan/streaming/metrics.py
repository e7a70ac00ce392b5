"""Streaming estimate of ROC AUC, updated as a training run's scores arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frayscan.operators import metrics
from frayscan.streaming.runs import Run, pre_deduplicate
from frayscan.streaming.tables import SnapshotTable

ROC_AUC_SCHEMA = (
    "run_name string, epoch_no int, n_positive bigint, n_negative bigint, auc double"
)


def start_roc_auc(
    scores: DataFrame,
    table: SnapshotTable,
    run: Run,
    bins: int = 1024,
    remember_for: str = "1 day",
) -> StreamingQuery:
    """Maintain each epoch's ROC AUC in `table`, estimated from a histogram. Only scores in the same bin count as ties.

    Rows are deduplicated by epoch and clip ID, so the state holds IDs but not their scores. A backlog run retains every
    ID. A live run is unbounded, so it evicts an ID `remember_for` after arrival, and a later duplicate is counted again.
    """
    score_bin = F.floor(
        F.least(F.greatest(F.col("scores")[1].cast("double"), F.lit(0.0)), F.lit(1.0))
        * bins
    )
    dedup_keys = [*metrics.EPOCH, "clip_id"]
    binned = metrics.labelled(scores).select(
        *dedup_keys, "y_true", score_bin.alias("level")
    )
    pre_deduplicated = pre_deduplicate(binned, dedup_keys)
    if run.is_live:
        watermarked = pre_deduplicated.withColumn(
            "arrived_at", F.current_timestamp()
        ).withWatermark("arrived_at", remember_for)
        deduplicated = watermarked.dropDuplicatesWithinWatermark(dedup_keys)
    else:
        deduplicated = pre_deduplicated.dropDuplicates(dedup_keys)
    histogram = metrics.score_counts(deduplicated, metrics.EPOCH, F.col("level"))

    def update_auc(counts: DataFrame, batch_id: int) -> None:
        lower_bins = (
            Window.partitionBy(*metrics.EPOCH)
            .orderBy("threshold")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cumulative_counts = counts.withColumn(
            "negatives_below", F.sum("n_negative").over(lower_bins)
        )
        auc_by_epoch = cumulative_counts.groupBy(*metrics.EPOCH).agg(
            *metrics.roc_area("auc")
        )
        table.save(auc_by_epoch, batch_id)

    return run.start(histogram, update_auc, mode="complete")
