"""Model evaluation queries, mostly based on the held-out clip scores recorded by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.functions.scores import class_name, argmax
from frayscan.operators import labels, metrics
from frayscan.operators.metrics import EPOCH
from frayscan.plans.tables import TableCatalog, make_available_now_run, create_workspace
from frayscan.streaming.metrics import ROC_AUC_SCHEMA, start_roc_auc
from frayscan.streaming.tables import SnapshotTable
from frayscan.training.reports import alert_rates, compare_models


def top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and confidence for each stored pair of scores. Ties resolve to 'NonFight'."""
    y_pred = argmax(F.col("scores"))
    predictions = metrics.scored(
        TableCatalog(spark, data_dir).read("clip_scores")
    ).select(
        *EPOCH,
        "clip_id",
        y_pred.alias("y_pred"),
        class_name(y_pred).alias("label"),
        F.array_max("scores").alias("confidence"),
    )
    return predictions.distinct()


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and cross-entropy loss per run and epoch."""
    return (
        _load_predictions(spark, data_dir)
        .groupBy(*EPOCH)
        .agg(*metrics.accuracy_and_loss())
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clips by true and predicted class for each epoch, including cells with a zero count."""
    return metrics.confusion_matrix(_load_predictions(spark, data_dir), EPOCH)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each epoch, with macro and weighted averages."""
    return metrics.classification_report(_load_predictions(spark, data_dir), EPOCH)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epoch's false and true positive rates at every distinct score threshold."""
    return metrics.roc_points(_load_predictions(spark, data_dir), EPOCH)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per epoch, both from scores and from predicted labels."""
    return metrics.roc_auc(_load_predictions(spark, data_dir), EPOCH)


def roc_auc_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per epoch from an incrementally updated histogram of the score stream."""
    workspace = create_workspace(spark, "roc-area")
    auc_table = SnapshotTable(workspace / "areas")
    start_roc_auc(
        TableCatalog(spark, data_dir).stream("clip_scores"),
        auc_table,
        make_available_now_run(workspace),
    ).awaitTermination()
    return auc_table.read(spark, ROC_AUC_SCHEMA)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false negatives and false positives per epoch at alert thresholds from 50% to 100%."""
    return metrics.threshold_sweep(_load_predictions(spark, data_dir), EPOCH)


def select_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch that early stopping would select for each run, by loss and by accuracy."""
    return metrics.select_best_epoch(epoch_metrics(spark, data_dir))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two saved HOG descriptor models end to end on the validation videos."""
    tables = TableCatalog(spark, data_dir)
    val_videos = labels.listed_videos(
        tables.read("video_files", spread=True), labels.VAL
    )
    scorers = {name: tables.scorer(name) for name in ("hog_linear", "served")}
    return compare_models(val_videos, scorers, create_workspace(spark, "model-scores"))


def evaluate_live_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of labelled videos on which the streaming detector would alert, per split and class."""
    tables = TableCatalog(spark, data_dir)
    return alert_rates(
        labels.labeled_videos(tables.read("video_files", spread=True)),
        tables.scorer("hog_linear"),
    )


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.labelled(
        TableCatalog(spark, data_dir).read("clip_scores")
    ).distinct()
