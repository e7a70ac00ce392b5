"""DuckDB SQL equivalents of the evaluation queries."""

_PREDICTIONS_CTE = """
scored AS (
    SELECT DISTINCT *, CAST(scores[2] > scores[1] AS INT) AS y_pred
    FROM clip_scores
    WHERE len(scores) = 2 AND isfinite(scores[1]) AND isfinite(scores[2])
), labelled AS (
    SELECT * FROM scored WHERE y_true IN (0, 1)
)"""

TOP_CLASSES = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_name, epoch_no, clip_id, y_pred, if(y_pred = 1, 'Fight', 'NonFight') AS label,
       scores[y_pred + 1] AS confidence
FROM scored
"""

EPOCH_METRICS = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_name, epoch_no, count(*) AS n_clips, avg(CAST(y_pred = y_true AS INT)) AS accuracy,
       avg(-ln(greatest(CAST(scores[y_true + 1] AS DOUBLE), 1e-7)) ORDER BY scores[y_true + 1]) AS log_loss
FROM labelled
GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_name, epoch_no, cell // 2 AS y_true, cell % 2 AS y_pred, count(*) FILTER (cell = own_cell) AS n_clips
FROM (SELECT run_name, epoch_no, 2 * y_true + y_pred AS own_cell, unnest([0, 1, 2, 3]) AS cell FROM labelled)
GROUP BY run_name, epoch_no, cell
"""

CLASS_REPORT = f"""
WITH {_PREDICTIONS_CTE}, counts AS (
    SELECT run_name, epoch_no, k, count(*) FILTER (y_true = k) AS n_true, count(*) FILTER (y_pred = k) AS n_predicted,
           count(*) FILTER (y_true = k AND y_pred = k) AS n_right
    FROM (SELECT *, unnest([0, 1]) AS k FROM labelled)
    GROUP BY ALL
), rates AS (
    SELECT *, if(n_right = 0, 0, n_right / n_predicted) AS p, if(n_right = 0, 0, n_right / n_true) AS r,
           if(n_right = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts
)
SELECT run_name, epoch_no, if(k = 1, 'Fight', 'NonFight') AS row_name,
       p AS precision_score, r AS recall_score, f AS f1_score, n_true AS support
FROM rates
UNION ALL
SELECT run_name, epoch_no, 'macro avg', avg(p), avg(r), avg(f), CAST(sum(n_true) AS BIGINT) FROM rates GROUP BY 1, 2
UNION ALL
SELECT run_name, epoch_no, 'weighted avg', weighted_avg(p, n_true), weighted_avg(r, n_true), weighted_avg(f, n_true),
       CAST(sum(n_true) AS BIGINT)
FROM rates
GROUP BY 1, 2
"""

ROC_POINTS = f"""
WITH {_PREDICTIONS_CTE}, steps AS (
    SELECT run_name, epoch_no, scores[2] AS threshold, sum(y_true) AS positives, sum(1 - y_true) AS negatives
    FROM labelled
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT run_name, epoch_no, NULL, 0, 0 FROM labelled
)
SELECT run_name, epoch_no, row_number() OVER downwards - 1 AS point_no, threshold,
       sum(negatives) OVER downwards / nullif(sum(negatives) OVER whole, 0) AS fpr,
       sum(positives) OVER downwards / nullif(sum(positives) OVER whole, 0) AS tpr
FROM steps
WINDOW whole AS (PARTITION BY run_name, epoch_no),
       downwards AS (PARTITION BY run_name, epoch_no ORDER BY threshold DESC NULLS FIRST)
"""

ROC_AUC = f"""
WITH {_PREDICTIONS_CTE}, ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM labelled
    WINDOW upwards AS (PARTITION BY run_name, epoch_no ORDER BY scores[2])
)
SELECT run_name, epoch_no, count(*) FILTER (y_true = 1) AS n_positive, count(*) FILTER (y_true = 0) AS n_negative,
       (avg(mid_rank) FILTER (y_true = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc_scores,
       (avg(y_pred) FILTER (y_true = 1) + avg(1 - y_pred) FILTER (y_true = 0)) / 2 AS auc_labels
FROM ranked
GROUP BY run_name, epoch_no
"""

THRESHOLD_OUTCOMES = f"""
WITH {_PREDICTIONS_CTE}, trials AS (
    SELECT *, y_pred = 1 AND CAST(scores[2] AS DOUBLE) >= CAST(threshold_pct AS DOUBLE) / 100 AS is_alert
    FROM (SELECT *, CAST(unnest(range(50, 101, 5)) AS INT) AS threshold_pct FROM labelled)
)
SELECT run_name, epoch_no, threshold_pct, count(*) FILTER (is_alert AND y_true = 1) AS n_caught,
       count(*) FILTER (is_alert AND y_true = 0) AS n_false_alarms,
       count(*) FILTER (NOT is_alert AND y_true = 1) AS n_missed,
       coalesce(avg(y_true) FILTER (is_alert), 0) AS precision_score,
       coalesce(avg(CAST(is_alert AS INT)) FILTER (y_true = 1), 0) AS recall_score
FROM trials
GROUP BY ALL
"""

BEST_EPOCHS = f"""
WITH epochs AS ({EPOCH_METRICS}), marked AS (
    SELECT run_name, epoch_no, unnest(['loss', 'accuracy']) AS criterion, unnest([log_loss, accuracy]) AS measure,
           unnest([log_loss < coalesce(lowest, 'inf'), accuracy > coalesce(highest, 0)]) AS improves
    FROM (SELECT *, min(log_loss) OVER earlier AS lowest, max(accuracy) OVER earlier AS highest
          FROM epochs
          WINDOW earlier AS (PARTITION BY run_name ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
), stops AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (
        PARTITION BY run_name, criterion ORDER BY epoch_no ROWS 9 PRECEDING) = 10 AS is_stale
    FROM marked
), reached AS (
    SELECT * FROM stops
    QUALIFY epoch_no <= coalesce(min(epoch_no) FILTER (is_stale) OVER (PARTITION BY run_name, criterion), epoch_no)
)
SELECT run_name, criterion, max(epoch_no) FILTER (improves) AS best_epoch,
       arg_max(measure, epoch_no) FILTER (improves) AS best_value, max(epoch_no) AS last_epoch,
       bool_or(is_stale) AS stopped_early
FROM reached
GROUP BY ALL
"""
