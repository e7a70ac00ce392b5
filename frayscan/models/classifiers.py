"""Models that map a clip of frame vectors to class probabilities.

Every model has two stages: `project` does the per-frame computation, and `classify` operates on a whole clip of
projections. Each frame falls in sixteen sliding windows, so the detector projects it once, in the partition where
it was read, and shuffles only the projection: 16 values instead of 1,764 for a linear model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property, partial
from typing import Protocol

import numpy as np
from pyspark import cloudpickle

from frayscan.defaults import CLASSES, COLOUR_CLIP_FRAMES, SEED, WINDOW_FRAMES
from frayscan.models import layers
from frayscan.models.layers import Layer, Tensors


class ClipModel(Protocol):
    """Interface for scoring clips of `length` frame vectors, each of dimension `width`."""

    classes: Sequence[str]
    length: int
    width: int

    def project(self, frames: np.ndarray) -> np.ndarray:
        """Project frames from shape (..., width) to (..., k)."""

    def classify(self, clips: np.ndarray) -> np.ndarray:
        """Map projections of shape (clip, frame, k) to probabilities of shape (clip, class)."""


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression with a weight `w[t][k]` for each feature of each frame in the clip."""

    tensors: Tensors
    classes: Sequence[str] = CLASSES
    length: int = WINDOW_FRAMES

    def __post_init__(self) -> None:
        if len(self.tensors["w"]) != self.length:
            raise ValueError(
                f"the model has weights for {len(self.tensors['w'])} frames, not {self.length}"
            )

    @property
    def width(self) -> int:
        return self.tensors["w"].shape[1]

    def project(self, frames: np.ndarray) -> np.ndarray:
        """Return each frame's contribution to the logit for every possible position in a clip."""
        return frames.astype(np.float64) @ self.tensors["w"].T

    def classify(self, clips: np.ndarray) -> np.ndarray:
        logits = np.trace(clips, axis1=1, axis2=2, dtype=np.float64) + self.tensors["b"]
        return layers.softmax(np.stack([np.zeros_like(logits), logits], axis=1))


@dataclass(frozen=True)
class ExternalModel:
    """Adapter for a model from another framework. `load` runs once per worker and returns the prediction function."""

    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    width: int
    classes: Sequence[str] = CLASSES
    length: int = WINDOW_FRAMES
    returns_logits: bool = False

    def project(self, frames: np.ndarray) -> np.ndarray:
        return frames

    def classify(self, clips: np.ndarray) -> np.ndarray:
        scores = self._predict(np.ascontiguousarray(clips, dtype=np.float32))
        return layers.softmax(scores) if self.returns_logits else scores

    @cached_property
    def _predict(self) -> Callable[[np.ndarray], np.ndarray]:
        return self.load()

    def __getstate__(self) -> bytes:
        """Serialize with cloudpickle: broadcasts use plain pickle, which fails if `load` is a lambda or a closure."""
        return cloudpickle.dumps(
            {field.name: getattr(self, field.name) for field in fields(self)}
        )

    def __setstate__(self, state: bytes) -> None:
        self.__dict__.update(cloudpickle.loads(state))


@dataclass(frozen=True)
class Network:
    """A trainable stack of layers that outputs class logits."""

    tensors: Tensors
    classes: Sequence[str] = CLASSES
    length: int = WINDOW_FRAMES

    def frame_layers(self) -> list[Layer]:
        return []

    def clip_layers(self, rng: np.random.Generator | None) -> list[Layer]:
        raise NotImplementedError

    def project(self, frames: np.ndarray) -> np.ndarray:
        return self._forward(self.frame_layers(), frames)

    def classify(self, clips: np.ndarray) -> np.ndarray:
        return layers.softmax(
            self._forward(self.clip_layers(None), clips).astype(np.float64)
        )

    def gradients(
        self, clips: np.ndarray, labels: np.ndarray, rng: np.random.Generator | None
    ) -> Tensors:
        """Return the gradient of the batch's mean cross-entropy loss with respect to each tensor."""
        x, backward_fns, grads = clips, [], {}
        for layer in [*self.frame_layers(), *self.clip_layers(rng)]:
            x, backward = layer(self.tensors, x)
            backward_fns.append(backward)
        dy = (
            layers.softmax(x) - np.eye(len(self.classes), dtype=x.dtype)[labels]
        ) / len(labels)
        for backward in reversed(backward_fns):
            dy = backward(dy, grads)
        return grads

    def _forward(self, layer_stack: list[Layer], x: np.ndarray) -> np.ndarray:
        for layer in layer_stack:
            x, _ = layer(self.tensors, x)
        return x


class MeanPoolingModel(Network):
    """Softmax regression on a clip's mean vector, so scoring that vector alone is equivalent to scoring the clip."""

    @classmethod
    def untrained(
        cls, width: int, classes: Sequence[str] = CLASSES, length: int = WINDOW_FRAMES
    ) -> MeanPoolingModel:
        tensors = {
            "wm": np.zeros((width, len(classes)), np.float32),
            "bm": np.zeros(len(classes), np.float32),
        }
        return cls(tensors, classes, length)

    @property
    def width(self) -> int:
        return len(self.tensors["wm"])

    def frame_layers(self) -> list[Layer]:
        return [layers.dense("wm", "bm")]

    def clip_layers(self, rng: np.random.Generator | None) -> list[Layer]:
        return [layers.mean_over_time]

    def project(self, frames: np.ndarray) -> np.ndarray:
        return super().project(frames.astype(np.float64))


class AttentionNetwork(Network):
    """The network used for serving: bidirectional LSTM, self-attention, temporal mean pooling and two dense layers."""

    @classmethod
    def untrained(
        cls,
        width: int,
        units: int = 64,
        n_heads: int = 4,
        head_size: int = 32,
        seed: int = SEED,
    ) -> AttentionNetwork:
        """Initialise a network with Glorot-uniform weights and zero biases, except for a forget gate bias of 1."""
        rng = np.random.default_rng(seed)
        lstm_dim = 2 * units
        attn_dim = n_heads * head_size
        shapes = {
            "wx": (2, width, 4 * units),
            "wh": (2, units, 4 * units),
            "wo": (attn_dim, lstm_dim),
        }
        shapes |= {"w1": (lstm_dim, units), "w2": (units, len(CLASSES))}
        shapes |= {f"w{suffix}": (n_heads, lstm_dim, head_size) for suffix in "qkv"}
        tensors = {
            name: rng.uniform(-1, 1, shape) * (6 / sum(shape[-2:])) ** 0.5
            for name, shape in shapes.items()
        }
        tensors |= {
            f"b{suffix}": np.zeros_like(tensors[f"w{suffix}"][..., 0, :])
            for suffix in "hqkvo12"
        }
        tensors |= {"gain": np.ones(lstm_dim), "shift": np.zeros(lstm_dim)}
        tensors["bh"][:, units : 2 * units] = 1
        return cls(
            {name: values.astype(np.float32) for name, values in tensors.items()}
        )

    @property
    def width(self) -> int:
        return self.tensors["wx"].shape[1]

    def frame_layers(self) -> list[Layer]:
        return [partial(layers.lstm_inputs, is_first=True)]

    def clip_layers(self, rng: np.random.Generator | None) -> list[Layer]:
        return [
            layers.bidirectional_lstm,
            layers.residual_self_attention,
            layers.layer_norm,
            layers.mean_over_time,
            layers.dropout(0.5, rng),
            layers.dense("w1", "b1"),
            layers.relu,
            layers.dropout(0.5, rng),
            layers.dense("w2", "b2"),
        ]


@dataclass(frozen=True)
class MotionNetwork(Network):
    """The head of `ColourNetwork`, run on frame embeddings: motion gate, bidirectional LSTM and attention pooling."""

    length: int = COLOUR_CLIP_FRAMES

    @property
    def width(self) -> int:
        return self.tensors["wx"].shape[1]

    def clip_layers(self, rng: np.random.Generator | None) -> list[Layer]:
        return [
            layers.motion_gate,
            layers.lstm_inputs,
            layers.bidirectional_lstm,
            layers.attention_pooling,
            layers.dense("w2", "b2"),
        ]


class ColourNetwork(MotionNetwork):
    """The image backbone and motion head, trainable end to end on clips of normalised images."""

    def frame_layers(self) -> list[Layer]:
        return [layers.patch_embedding]
