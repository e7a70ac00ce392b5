"""Save and load models in a weights table, with one row per tensor, named `<model>.<tensor>`."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from frayscan.defaults import CLASSES
from frayscan.models.classifiers import (
    AttentionNetwork,
    ExternalModel,
    LinearModel,
    MeanPoolingModel,
    MotionNetwork,
    Network,
)
from frayscan.models.layers import Tensors
from frayscan.sources import schemas, storage
from frayscan.sources.endpoints import Files

# Models are broadcast to every worker, so larger ones are rejected before they are collected to the driver.
MAX_MODEL_BYTES = 256 << 20

# Each model class is identified by a tensor name unique to it.
_MODEL_CLASS_BY_TENSOR = {
    "wq": AttentionNetwork,
    "wa": MotionNetwork,
    "wm": MeanPoolingModel,
    "w": LinearModel,
}


def load_tensors(spark: SparkSession, table: Files, name: str) -> Tensors:
    return _to_tensors(_fetch_model_rows(spark, table, name), name)


def load_model(
    spark: SparkSession, table: Files, name: str, length: int | None = None
) -> LinearModel | Network:
    """Load the classifier `name` for clips of `length` frames, defaulting to the clip length it was saved with."""
    rows = _fetch_model_rows(spark, table, name)
    tensors = _to_tensors(rows, name)
    model_cls = next(
        (
            candidate
            for key, candidate in _MODEL_CLASS_BY_TENSOR.items()
            if key in tensors
        ),
        None,
    )
    if model_cls is None:
        raise ValueError(
            f"model {name!r} with tensors {sorted(tensors)} is no clip classifier"
        )
    classes = tuple(rows["classes"][0].as_py() or CLASSES)
    return model_cls(
        tensors, classes, length or rows["clip_frames"][0].as_py() or model_cls.length
    )


def save_tensors(
    spark: SparkSession,
    table: Files,
    name: str,
    tensors: Tensors,
    classes: Sequence[str] | None = None,
    length: int | None = None,
) -> None:
    """Append a model to the weights table as a separate Parquet file. Fails if the name already exists."""
    rows = pa.table(
        {
            "tensor_name": [f"{name}.{tensor_name}" for tensor_name in tensors],
            "dims": pa.array(
                [values.shape for values in tensors.values()], pa.list_(pa.int32())
            ),
            "weights": [
                values.astype(np.float32).reshape(-1) for values in tensors.values()
            ],
            "classes": pa.array([classes] * len(tensors), pa.list_(pa.string())),
            "clip_frames": pa.array([length] * len(tensors), pa.int32()),
        }
    )
    buffer = io.BytesIO()
    pq.write_table(rows, buffer, use_dictionary=False)
    storage.write_bytes(spark, (table / f"{name}.parquet").path, buffer.getvalue())


def save_model(
    spark: SparkSession, table: Files, name: str, model: LinearModel | Network
) -> None:
    """Save a classifier with its class list and clip length, in the format that `load_model` reads."""
    save_tensors(spark, table, name, model.tensors, model.classes, model.length)


def load_onnx_model(
    spark: SparkSession,
    path: str,
    classes: Sequence[str] = CLASSES,
    returns_logits: bool = False,
) -> ExternalModel:
    """Load an ONNX model with a single input of shape (clip, frame, feature) and a single output of class scores."""
    files = spark.read.format("binaryFile").load(path)
    row = files.filter(F.col("length") <= MAX_MODEL_BYTES).select("content").first()
    if row is None:
        raise ValueError(f"{path} is empty or larger than {MAX_MODEL_BYTES} bytes")
    model_bytes = bytes(row.content)

    def load_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
        session = _create_onnx_session(model_bytes)
        return lambda clips: session.run(None, {session.get_inputs()[0].name: clips})[0]

    _, length, width = _create_onnx_session(model_bytes).get_inputs()[0].shape
    return ExternalModel(load_predict_fn, width, classes, length, returns_logits)


def _create_onnx_session(model_bytes: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )


def _fetch_model_rows(spark: SparkSession, table: Files, name: str) -> pa.Table:
    model_df = table.read(spark, schemas.MODEL_WEIGHTS_SCHEMA).filter(
        F.col("tensor_name").startswith(f"{name}.")
    )
    n_bytes = model_df.coalesce(1).agg(F.sum(F.size("weights")) * 4).first()[0]
    if n_bytes is None:
        raise ValueError(f"{table.path} holds no model {name!r}")
    if n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"model {name!r} has {n_bytes} bytes; at most {MAX_MODEL_BYTES} can be sent to workers"
        )
    return model_df.toArrow()


def _to_tensors(rows: pa.Table, name: str) -> Tensors:
    return {
        tensor_name.as_py()
        .removeprefix(f"{name}."): weights.values.to_numpy()
        .reshape(dims.as_py())
        for tensor_name, dims, weights in zip(
            rows["tensor_name"], rows["dims"], rows["weights"]
        )
    }
