"""Neural network layers for the clip models.

A layer takes the model's tensors and a batch, and returns its output together with a backward function. That
function takes the gradient of the loss with respect to the output, stores the layer's parameter gradients in
`grads`, and returns the gradient with respect to the input. Serving and training therefore share one forward pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Tensors = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray, Tensors], np.ndarray | None]
LayerOutput = tuple[np.ndarray, BackwardFn]
Layer = Callable[[Tensors, np.ndarray], LayerOutput]

_LAYER_NORM_EPSILON = 0.001


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softmax(x: np.ndarray) -> np.ndarray:
    exp_x = np.exp(x - x.max(axis=-1, keepdims=True))
    return exp_x / exp_x.sum(axis=-1, keepdims=True)


def dense(weight_name: str, bias_name: str) -> Layer:
    def layer(t: Tensors, x: np.ndarray) -> LayerOutput:
        def backward(dy: np.ndarray, grads: Tensors) -> np.ndarray:
            grads[weight_name], grads[bias_name] = _sum_outer_products(
                x, dy
            ), _sum_leading_axes(dy)
            return _flat_matmul(dy, t[weight_name].T)

        return _flat_matmul(x, t[weight_name]) + t[bias_name], backward

    return layer


def dropout(rate: float, rng: np.random.Generator | None) -> Layer:
    """Build an inverted dropout layer. It is a no-op at inference time, when `rng` is None."""

    def layer(t: Tensors, x: np.ndarray) -> LayerOutput:
        mask = (
            1
            if rng is None
            else ((rng.random(x.shape) >= rate) / (1 - rate)).astype(x.dtype)
        )
        return x * mask, lambda dy, grads: dy * mask

    return layer


def relu(t: Tensors, x: np.ndarray) -> LayerOutput:
    return np.maximum(x, 0), lambda dy, grads: dy * (x > 0)


def mean_over_time(t: Tensors, x: np.ndarray) -> LayerOutput:
    return x.mean(axis=1), lambda dy, grads: np.broadcast_to(
        dy[:, None] / x.shape[1], x.shape
    )


def patch_embedding(t: Tensors, images: np.ndarray) -> LayerOutput:
    """Average each filter's ReLU activation over an image's patches. As the first layer, it has no input gradient."""
    n_filters, n_channels, patch_size, _ = t["w"].shape
    n_rows = images.shape[-2] // patch_size
    n_cols = images.shape[-1] // patch_size
    patches = images.reshape(
        -1, n_channels, n_rows, patch_size, n_cols, patch_size
    ).transpose(0, 2, 4, 1, 3, 5)
    patches = patches.reshape(len(patches), n_rows * n_cols, -1)
    activations = _flat_matmul(patches, t["w"].reshape(n_filters, -1).T)
    activations += t["b"]
    np.maximum(activations, np.zeros(n_filters, activations.dtype), out=activations)
    pooled = (
        np.ones(n_rows * n_cols, activations.dtype) @ activations / (n_rows * n_cols)
    )

    def backward(dy: np.ndarray, grads: Tensors) -> None:
        dz = (activations > 0) * (dy.reshape(-1, 1, n_filters) / (n_rows * n_cols))
        grads["w"], grads["b"] = _sum_outer_products(dz, patches).reshape(
            t["w"].shape
        ), _sum_leading_axes(dz)

    return pooled.reshape(*images.shape[:-3], n_filters), backward


def motion_gate(t: Tensors, x: np.ndarray) -> LayerOutput:
    """Gate each frame's channels with a mask computed from its differences to the next and previous frames."""
    z = _flat_matmul(x, t["r"].T)
    z_proj = _flat_matmul(z, t["o"].T)
    reduced_dim = z.shape[-1]
    differences = np.zeros((*z.shape[:2], 2 * reduced_dim), z.dtype)
    differences[:, :-1, :reduced_dim] = z_proj[:, 1:] - z[:, :-1]
    differences[:, 1:, reduced_dim:] = z_proj[:, :-1] - z[:, 1:]
    mask = sigmoid(_flat_matmul(differences, t["u"].T))

    def backward(dy: np.ndarray, grads: Tensors) -> np.ndarray:
        d_logits = dy * x * mask * (1 - mask)
        d_next, d_previous = np.split(_flat_matmul(d_logits, t["u"]), 2, axis=-1)
        d_next[:, -1] = d_previous[:, 0] = 0
        dz_proj = np.roll(d_next, 1, axis=1) + np.roll(d_previous, -1, axis=1)
        dz = _flat_matmul(dz_proj, t["o"]) - d_next - d_previous
        grads["u"], grads["o"], grads["r"] = (
            _sum_outer_products(d_logits, differences),
            _sum_outer_products(dz_proj, z),
            _sum_outer_products(dz, x),
        )
        return dy * mask + _flat_matmul(dz, t["r"])

    return mask * x, backward


def lstm_inputs(t: Tensors, x: np.ndarray, is_first: bool = False) -> LayerOutput:
    """Compute the per-frame input projections of the LSTM gates, concatenated for both directions."""

    def backward(dy: np.ndarray, grads: Tensors) -> np.ndarray | None:
        dy_by_dir = np.split(dy, 2, axis=-1)
        grads["wx"], grads["bh"] = np.stack(
            [_sum_outer_products(x, dy_dir) for dy_dir in dy_by_dir]
        ), _sum_leading_axes(dy).reshape(2, -1)
        return (
            None
            if is_first
            else sum(
                _flat_matmul(dy_dir, weights.T)
                for dy_dir, weights in zip(dy_by_dir, t["wx"])
            )
        )

    return (
        np.concatenate([_flat_matmul(x, weights) for weights in t["wx"]], axis=-1)
        + t["bh"].reshape(-1),
        backward,
    )


def bidirectional_lstm(t: Tensors, inputs: np.ndarray) -> LayerOutput:
    """Compute each frame's forward and backward hidden states from `lstm_inputs`. Gates are ordered i, f, g, o."""
    hidden_size = t["wh"].shape[1]
    hidden = [np.zeros((2, len(inputs), hidden_size), inputs.dtype)]
    cell, cache = hidden[0], []
    for step_inputs in _split_directions(inputs):
        i, f, g, o = np.split(step_inputs + hidden[-1] @ t["wh"], 4, axis=-1)
        i, f, g, o = sigmoid(i), sigmoid(f), np.tanh(g), sigmoid(o)
        prev_cell, cell = cell, f * cell + i * g
        tanh_cell = np.tanh(cell)
        hidden.append(o * tanh_cell)
        cache.append((i, f, g, o, prev_cell, tanh_cell))

    def backward(dy: np.ndarray, grads: Tensors) -> np.ndarray:
        d_gates, d_hidden, d_cell = [], 0, 0
        for d_output, (i, f, g, o, prev_cell, tanh_cell) in zip(
            _split_directions(dy)[::-1], reversed(cache)
        ):
            d_hidden = d_hidden + d_output
            d_cell = d_cell + d_hidden * o * (1 - tanh_cell**2)
            d_ifg = [
                d_cell * g * i * (1 - i),
                d_cell * prev_cell * f * (1 - f),
                d_cell * i * (1 - g**2),
            ]
            d_gates.insert(
                0, np.concatenate([*d_ifg, d_hidden * tanh_cell * o * (1 - o)], axis=-1)
            )
            d_hidden = d_gates[0] @ t["wh"].mT
            d_cell = d_cell * f
        grads["wh"] = np.concatenate(hidden[:-1], axis=1).mT @ np.concatenate(
            d_gates, axis=1
        )
        return _concat_directions(np.stack(d_gates))

    return _concat_directions(np.stack(hidden[1:])), backward


def residual_self_attention(t: Tensors, x: np.ndarray) -> LayerOutput:
    """Apply multi-head scaled dot-product self-attention with a residual connection."""
    n_heads, _, head_size = t["wq"].shape
    qkv_weights = {proj: np.concatenate(t[f"w{proj}"], axis=1) for proj in "qkv"}

    def split_heads(values: np.ndarray) -> np.ndarray:
        return values.reshape(*x.shape[:2], n_heads, head_size).transpose(0, 2, 1, 3)

    def merge_heads(values: np.ndarray) -> np.ndarray:
        return values.transpose(0, 2, 1, 3).reshape(*x.shape[:2], -1)

    q, k, v = (
        split_heads(_flat_matmul(x, qkv_weights[proj]) + t[f"b{proj}"].reshape(-1))
        for proj in "qkv"
    )
    attention = softmax(q @ k.mT / head_size**0.5)
    context = merge_heads(attention @ v)

    def backward(dy: np.ndarray, grads: Tensors) -> np.ndarray:
        grads["wo"], grads["bo"] = _sum_outer_products(context, dy), _sum_leading_axes(
            dy
        )
        d_context = split_heads(_flat_matmul(dy, t["wo"].T))
        d_scores = _softmax_backward(attention, d_context @ v.mT) / head_size**0.5
        dx = dy
        for proj, d_proj in zip(
            "qkv",
            map(merge_heads, (d_scores @ k, d_scores.mT @ q, attention.mT @ d_context)),
        ):
            grads[f"w{proj}"] = np.stack(
                np.split(_sum_outer_products(x, d_proj), n_heads, axis=1)
            )
            grads[f"b{proj}"] = _sum_leading_axes(d_proj).reshape(n_heads, head_size)
            dx = dx + _flat_matmul(d_proj, qkv_weights[proj].T)
        return dx

    return x + _flat_matmul(context, t["wo"]) + t["bo"], backward


def layer_norm(t: Tensors, x: np.ndarray) -> LayerOutput:
    centred = x - x.mean(axis=-1, keepdims=True)
    std = np.sqrt(
        np.vecdot(centred, centred)[..., None] / x.shape[-1] + _LAYER_NORM_EPSILON
    )
    x_hat = centred / std

    def backward(dy: np.ndarray, grads: Tensors) -> np.ndarray:
        grads["gain"], grads["shift"] = _sum_leading_axes(
            dy * x_hat
        ), _sum_leading_axes(dy)
        dx_hat = dy * t["gain"]
        correction = dx_hat.mean(axis=-1, keepdims=True) + x_hat * (
            dx_hat * x_hat
        ).mean(axis=-1, keepdims=True)
        return (dx_hat - correction) / std

    return x_hat * t["gain"] + t["shift"], backward


def attention_pooling(t: Tensors, x: np.ndarray) -> LayerOutput:
    """Sum the frames over time, weighted by the softmax of their attention scores."""
    scores = np.tanh(x @ t["wa"] + t["ba"])
    attention = softmax(scores)

    def backward(dy: np.ndarray, grads: Tensors) -> np.ndarray:
        d_logits = (
            _softmax_backward(attention, np.vecdot(x, dy[:, None])) * (1 - scores**2)
        )[..., None]
        grads["wa"], grads["ba"] = _sum_leading_axes(d_logits * x), _sum_leading_axes(
            d_logits
        )
        return attention[..., None] * dy[:, None] + d_logits * t["wa"]

    return (attention[:, None] @ x)[:, 0], backward


def _flat_matmul(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `x @ matrix` as a single 2-D matrix multiplication instead of one per clip."""
    return (x.reshape(-1, x.shape[-1]) @ matrix).reshape(*x.shape[:-1], -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def _sum_leading_axes(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1]).sum(axis=0)


def _softmax_backward(probs: np.ndarray, d_probs: np.ndarray) -> np.ndarray:
    return probs * (d_probs - np.vecdot(d_probs, probs)[..., None])


def _split_directions(frames: np.ndarray) -> np.ndarray:
    """Rearrange (clip, frame, 2 * features) to (step, direction, clip, features); direction 1 is reversed in time."""
    forward, backward = np.split(frames.transpose(1, 0, 2), 2, axis=-1)
    return np.stack([forward, backward[::-1]], axis=1)


def _concat_directions(steps: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [steps[:, 0].transpose(1, 0, 2), steps[::-1, 1].transpose(1, 0, 2)], axis=-1
    )
