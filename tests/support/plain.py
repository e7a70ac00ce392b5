"""Unoptimised float64 reference implementations of the formats and formulas, sharing no code with the library."""

import colorsys
import hashlib
import re
import struct
from functools import cache
from itertools import product

import numpy as np


def md5(content):
    return None if content is None else hashlib.md5(bytes(content)).hexdigest()


def windows(items, length=16):
    return [items[end - length : end] for end in range(length, len(items) + 1)]


def decode_image(content):
    """Decode a PGM or PPM image to a (height, width, channels) array, or return None if it is invalid."""
    header = re.match(rb"P([56])\n([1-9][0-9]*) ([1-9][0-9]*)\n255\n", content or b"")
    if not header:
        return None
    shape = int(header[3]), int(header[2]), 1 if header[1] == b"5" else 3
    pixels = np.frombuffer(content[header.end() :], np.uint8)
    return (
        pixels.reshape(shape) if len(pixels) == shape[0] * shape[1] * shape[2] else None
    )


def decode_video(content):
    """Return the bytes of each frame declared in the header, with None in place of unreadable frames."""
    if len(content) < 6 or not content.startswith(b"RAWV"):
        return []
    frames, remaining = [], memoryview(content)[6:]
    for _ in range(struct.unpack(">H", content[4:6])[0]):
        length = struct.unpack(">I", remaining[:4])[0] if len(remaining) >= 4 else 1
        picture = bytes(remaining[4 : 4 + length])
        remaining = remaining[4 + length :]
        frames.append(
            picture
            if len(picture) == length and decode_image(picture) is not None
            else None
        )
    return frames


def strided_indices(frames):
    """Return up to 16 evenly spaced frame indices, stopping at the first missing or unreadable frame."""
    indices = []
    for index in (pos * max(len(frames) // 16, 1) for pos in range(16)):
        if index >= len(frames) or frames[index] is None:
            break
        indices.append(index)
    return indices


def resize(image, output_size):
    def interpolate_axis(values):
        input_size, scale = len(values), 2 * output_size
        lower, weight = np.divmod(
            np.clip(
                (2 * np.arange(output_size) + 1) * input_size - output_size,
                0,
                (input_size - 1) * scale,
            ),
            scale,
        )
        weight = weight[:, None, None]
        return (
            values[lower] * (scale - weight)
            + values[np.minimum(lower + 1, input_size - 1)] * weight
        ).swapaxes(0, 1)

    return (
        interpolate_axis(interpolate_axis(image.astype(np.int64)))
        + 2 * output_size * output_size
    ) // (4 * output_size * output_size)


def to_grayscale(image):
    if image.shape[2] == 3:
        image = ((image.astype(np.int64) @ [299, 587, 114] + 500) // 1000)[:, :, None]
    return resize(image, 64)[:, :, 0]


@cache
def _cell_weights():
    coords = np.arange(16)
    axis_weights = [
        np.exp(-((coords - 8) ** 2) / 32)
        * np.maximum(0, 1 - np.abs((coords - 3.5) / 8 - cell))
        for cell in (0, 1)
    ]
    return np.array(
        [
            np.outer(axis_weights[row], axis_weights[column]).ravel()
            for column, row in product((0, 1), repeat=2)
        ]
    )


@cache
def descriptor(picture):
    image = to_grayscale(decode_image(picture)).astype(float)
    dx, dy = np.zeros((2, 64, 64))
    dx[:, 1:-1], dy[1:-1] = image[:, 2:] - image[:, :-2], image[2:] - image[:-2]
    bin_distance = np.abs(
        np.degrees(np.arctan2(dy, dx))[:, :, None] % 180 - np.arange(10, 180, 20)
    )
    votes = np.hypot(dx, dy)[:, :, None] * np.maximum(
        0, 1 - np.minimum(bin_distance, 180 - bin_distance) / 20
    )
    blocks = []
    for left, top in product(range(0, 49, 8), repeat=2):
        block = (
            _cell_weights() @ votes[top : top + 16, left : left + 16].reshape(256, 9)
        ).ravel()
        block = np.minimum(block / (np.linalg.norm(block) + 3.6), 0.2)
        blocks.append(block / (np.linalg.norm(block) + 0.001))
    return np.concatenate(blocks)


def descriptor_clip(pictures):
    return np.array([descriptor(picture) for picture in pictures])


def normalize_image(image):
    return (
        (resize(image, 112) / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]
    ).transpose(2, 0, 1)


def embedding(image, patch_model):
    normalized = normalize_image(image)
    patches = np.array(
        [
            normalized[:, y : y + 8, x : x + 8].ravel()
            for y, x in product(range(0, 112, 8), repeat=2)
        ]
    )
    return np.maximum(
        0, patches @ patch_model["w"].reshape(288, -1).T + patch_model["b"]
    ).mean(axis=0)


def compute_checksums(values):
    values = np.atleast_2d(values)
    weights = np.outer(
        np.arange(1, values.shape[0] + 1), np.arange(1, values.shape[1] + 1)
    )
    return {"value_sum": values.sum(), "weighted_sum": (weights * values).sum()}


def compute_normalized_checksums(image):
    values = normalize_image(image).ravel()
    return {
        "square_sum": (values**2).sum(),
        "weighted_sum": compute_checksums(values + 3)["weighted_sum"],
    }


def jittered_means(image, brightness, contrast, saturation, hue):
    pixels = np.broadcast_to(image, (*image.shape[:2], 3)).reshape(-1, 3)
    colors, counts = np.unique(pixels, axis=0, return_counts=True)
    luma_weights = np.array([0.299, 0.587, 0.114])
    colors = np.clip(colors * brightness, 0, 255)
    mean_luma = np.average(colors @ luma_weights, weights=counts)
    colors = np.clip(mean_luma + (colors - mean_luma) * contrast, 0, 255)
    luma = (colors @ luma_weights)[:, None]
    colors = np.clip(luma + (colors - luma) * saturation, 0, 255)
    hue_shifted = [
        colorsys.hsv_to_rgb((h + hue) % 1, s, v)
        for h, s, v in (colorsys.rgb_to_hsv(*rgb) for rgb in colors)
    ]
    return np.average(hue_shifted, axis=0, weights=counts)


def sigmoid(x):
    return np.exp(-np.logaddexp(0, -x))


def softmax(x):
    return np.exp(x - np.logaddexp.reduce(x, axis=-1, keepdims=True))


def linear_p(clip, model):
    return sigmoid((model["w"] * clip).sum() + model["b"][0])


def temporal_shift(clip):
    clip, fold_size = np.array(clip, float), len(clip[0]) // 4
    padded = np.pad(clip, ((1, 1), (0, 0)))
    return np.hstack(
        [
            padded[:-2, :fold_size],
            padded[2:, fold_size : 2 * fold_size],
            clip[:, 2 * fold_size :],
        ]
    )


def temporal_gate(clip, model):
    z = [model["r"] @ x for x in clip]

    def temporal_diff(t, neighbor):
        return model["o"] @ z[neighbor] - z[t] if 0 <= neighbor < len(z) else 0 * z[t]

    return np.array(
        [
            sigmoid(
                model["u"] @ np.r_[temporal_diff(t, t + 1), temporal_diff(t, t - 1)]
            )
            * x
            for t, x in enumerate(clip)
        ]
    )


def attention(clip, w, b):
    return softmax(np.tanh(np.array(clip) @ w + b))


def bilstm(clip, model):
    def run_lstm(frames, direction):
        h = c = np.zeros(64)
        for x in frames @ model["wx"][direction]:
            i, f, g, o = (
                x + h @ model["wh"][direction] + model["bh"][direction]
            ).reshape(4, 64)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            yield h

    return np.hstack(
        [list(run_lstm(clip, 0)), list(run_lstm(clip[::-1].copy(), 1))[::-1]]
    )


def served_p(clip, model):
    hidden, head_outputs = bilstm(clip, model), []
    for head in range(4):
        q, k, v = (
            hidden @ model[f"w{projection}"][head] + model[f"b{projection}"][head]
            for projection in "qkv"
        )
        head_outputs.append(softmax(q @ k.T / np.sqrt(32)) @ v)
    y = hidden + np.hstack(head_outputs) @ model["wo"] + model["bo"]
    y = (y - y.mean(1, keepdims=True)) / np.sqrt(
        y.var(1, keepdims=True) + 0.001
    ) * model["gain"] + model["shift"]
    return softmax(
        np.maximum(0, y.mean(0) @ model["w1"] + model["b1"]) @ model["w2"] + model["b2"]
    )[1]


def motion_probability(embeddings, model):
    hidden = bilstm(temporal_gate(embeddings, model), model)
    return softmax(
        attention(hidden, model["wa"], model["ba"]) @ hidden @ model["w2"] + model["b2"]
    )[1]
