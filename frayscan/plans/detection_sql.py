"""DuckDB SQL equivalents of the queries that score feature vectors with the linear model."""

from frayscan.plans.sequences_sql import UNIFORM_CLIPS_CTE, WINDOWS

_P_FIGHT_EXPR = """
1 / (1 + exp(-(SELECT weights[1] FROM model_weights WHERE tensor_name = 'edge_linear.b')
             - list_sum(list_transform(
                   list_zip(flatten(seq), (SELECT weights FROM model_weights WHERE tensor_name = 'edge_linear.w')),
                   lambda pair: CAST(pair[1] AS DOUBLE) * pair[2]))))"""

FEATURE_ALERTS = f"""
SELECT camera_id, seq_no, ts_ms, 'Fight' AS label, CAST(p_fight AS FLOAT) AS confidence
FROM (SELECT *, {_P_FIGHT_EXPR} AS p_fight FROM ({WINDOWS}) WHERE list_bool_and(list_transform(seq, lambda v: len(v) = 16)))
WHERE p_fight >= 0.6
"""

CLIP_CLASSES = f"""
WITH {UNIFORM_CLIPS_CTE}
SELECT clip_id, p_fight, if(p_fight > 0.5, 'Fight', 'NonFight') AS label, greatest(p_fight, 1 - p_fight) AS confidence
FROM (SELECT clip_id, {_P_FIGHT_EXPR} AS p_fight FROM even_clips WHERE width = 16 AND len(seq) = 16)
"""
