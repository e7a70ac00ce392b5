"""Check temporal gating and attention pooling of feature clips against reference implementations."""

import numpy as np

from frayscan.plans import sequences
from tests.support import plain
from tests.support.expected import is_sound, valid_clips
from tests.support.rows import assert_same_rows, select_fields


def test_motion_gate(spark, data):
    gate_params = data.model("gate")
    expected = [
        {"clip_id": clip["clip_id"], "pos": pos, "features": vector.tolist()}
        for clip in valid_clips(data)
        for pos, vector in enumerate(plain.temporal_gate(clip["seq"], gate_params))
    ]
    assert_same_rows(sequences.motion_gate(spark, data.dir), expected)


def test_attention_pooling(spark, data):
    pool_params, expected = data.model("pool"), []
    for clip in valid_clips(data):
        weights = plain.attention(clip["seq"], **pool_params)
        pooling_fields = {
            "attention": weights.tolist(),
            "pooled": (weights @ clip["seq"]).tolist(),
        }
        expected.append(select_fields(clip, "clip_id") | pooling_fields)
    assert_same_rows(sequences.pool_clips_attention(spark, data.dir), expected)


def test_motion_encoding(spark, data):
    gate_params = data.model("gate")
    pool_params = data.model("pool")
    expected = []
    for clip in data.rows("feature_clips"):
        if not clip["seq"] or not is_sound(clip["seq"][0]):
            continue
        forward_filled = []
        for vector in clip["seq"]:
            forward_filled.append(vector if is_sound(vector) else forward_filled[-1])
        gated = plain.temporal_gate(plain.temporal_shift(forward_filled), gate_params)
        counts = {
            "n_steps": len(forward_filled),
            "n_filled": sum(not is_sound(vector) for vector in clip["seq"]),
        }
        encoded = np.dot(plain.attention(gated, **pool_params), gated).tolist()
        expected.append(
            select_fields(clip, "clip_id", "label_idx") | counts | {"encoded": encoded}
        )
    assert_same_rows(sequences.encode_motion_clips(spark, data.dir), expected)
