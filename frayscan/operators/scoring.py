"""Apply a clip model to stored clips and to sliding windows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from frayscan.defaults import ALERT_THRESHOLD, FIGHT
from frayscan.functions.images import FeatureExtractor, hog_descriptor
from frayscan.functions.pictures import Decoder, decode_picture
from frayscan.functions.scores import class_name, meets_threshold, argmax
from frayscan.functions.udfs import apply_to_tensors
from frayscan.kernels.arrays import to_lists, to_numpy
from frayscan.models.classifiers import ClipModel
from frayscan.operators.frames import (
    FRAME_ORDER,
    RECORD_COLUMNS,
    decode_frames,
    unusable_reason,
)
from frayscan.operators.videos import explode_frames, with_frame_windows
from frayscan.operators.windows import BLOCK_COL, split_into_segments_and_boundaries

PROJECTION = "projection"
SMALL_IMAGE = "small_image"
REJECTED = "rejected"

_WINDOWS_PER_CALL = 64

# A projection takes four bytes per value and, unlike pixels, does not compress.
# Few images are smaller than a narrow projection.
_PIXEL_BYTES_PER_FEATURE = 5
_NARROW_PROJECTION_WIDTH = 128


class Scorer:
    """Broadcast a model and build the columns and DataFrames that apply it. `scores` are class probabilities.

    `feature_extractor` converts an image to the kind of feature vector that the model was trained on.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: ClipModel,
        feature_extractor: FeatureExtractor = hog_descriptor,
    ) -> None:
        self._describe = feature_extractor
        self.classes = list(model.classes)
        self.length = model.length
        self.width = model.width
        self.model = spark.sparkContext.broadcast(model)

    def project(self, vector: Column) -> Column:
        """Apply the model's per-frame projection to a vector, which must be null or match the model's width."""
        model = self.model

        def project(frames: np.ndarray) -> np.ndarray:
            return model.value.project(frames).astype(np.float32)

        return apply_to_tensors(project, vector, "array<float>").alias(PROJECTION)

    def project_image(self, image: Column) -> Column:
        return self.project(self._describe(image))

    def lighten(self, image: Column) -> list[Column]:
        """Return whichever is cheaper to shuffle and store: the image's projection, or the image as `SMALL_IMAGE`.

        Projection of small images is deferred to `score_windows` and `score_blocks`.
        """
        projection_width = self.model.value.project(
            np.zeros((1, self.width), np.float32)
        ).size
        if projection_width <= _NARROW_PROJECTION_WIDTH:
            return [self.project_image(image)]
        is_small = (
            F.length(image["pixels"]) <= _PIXEL_BYTES_PER_FEATURE * projection_width
        )
        return [
            self.project_image(F.when(~is_small, image)),
            F.when(is_small, image).alias(SMALL_IMAGE),
        ]

    def project_features(self, features: Column) -> Column:
        """Project a finite vector of any width. A width mismatch yields null, so its windows are not scored."""
        return self.project(F.when(F.array_size(features) == self.width, features))

    def project_records(
        self,
        records: DataFrame,
        decoder: Decoder | None = None,
        *extra_cols: Column | str,
    ) -> DataFrame:
        """Decode each message into its camera, time, position, `extra_cols` and the columns from `lighten`.

        Unusable messages are captured in `REJECTED`; see `split_usable_and_rejected`.
        """
        frames = decode_frames(records, decoder).withColumn("error", unusable_reason())
        is_usable = F.col("error").isNull()
        return frames.select(
            "camera_id",
            *FRAME_ORDER,
            *extra_cols,
            *self.lighten(F.when(is_usable, F.col("image"))),
            F.when(~is_usable, F.struct(*RECORD_COLUMNS, "error")).alias(REJECTED),
        )

    def score(self, clip: Column, projected: bool = False) -> Column:
        """Score a valid clip of feature vectors, or of their projections if `projected` is set."""
        model = self.model

        def classify(clips: np.ndarray) -> np.ndarray:
            return model.value.classify(
                clips if projected else model.value.project(clips)
            ).astype(np.float64)

        return apply_to_tensors(classify, clip, "array<double>").alias("scores")

    def score_windows(
        self,
        frames: DataFrame,
        order: Sequence[str],
        key: str = "camera_id",
        from_first: Sequence[str] = (),
    ) -> DataFrame:
        """Replace `projection` with the scores of the window ending at each frame, dropping frames without one.

        Frames are shuffled once, for sorting, and windows exist only as views inside the task that holds a sorted
        segment. Only the few frames around segment boundaries are shuffled again.
        The `from_first` columns of a window's oldest frame are added as `first_<name>`.
        `frames` is evaluated eagerly, several times.
        """
        segments, boundary_blocks = split_into_segments_and_boundaries(
            frames, [key, *order], self.length
        )
        segments = self._all_projected(segments)
        score_sorted, schema = self._sorted_scorer(segments, key, from_first)
        overlap = self.length - 1

        def score_segment(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tail = []
            for batch in batches:
                table = pa.Table.from_batches([*tail, batch])
                yield from score_sorted(table).to_batches()
                tail = table[max(len(table) - overlap, 0) :].to_batches()

        segment_scores = segments.mapInArrow(score_segment, schema)
        return (
            segment_scores
            if boundary_blocks is None
            else segment_scores.unionByName(
                self.score_blocks(boundary_blocks, order, key, from_first)
            )
        )

    def score_blocks(
        self,
        blocks: DataFrame,
        order: Sequence[str],
        key: str = "camera_id",
        from_first: Sequence[str] = (),
    ) -> DataFrame:
        """Like `score_windows`, for frames already in small blocks, with each window complete in exactly one block."""
        blocks = self._all_projected(blocks)
        score_sorted, schema = self._sorted_scorer(blocks, key, from_first)

        def score_block(block: pa.Table) -> pa.Table:
            return score_sorted(
                block.sort_by([(column, "ascending") for column in (key, *order)])
            )

        return blocks.groupBy(BLOCK_COL).applyInArrow(score_block, schema)

    def _all_projected(self, frames: DataFrame) -> DataFrame:
        if SMALL_IMAGE not in frames.columns:
            return frames
        projection = F.coalesce(PROJECTION, self.project_image(F.col(SMALL_IMAGE)))
        return frames.withColumn(PROJECTION, projection).drop(SMALL_IMAGE)

    def _sorted_scorer(
        self, frames: DataFrame, key: str, from_first: Sequence[str]
    ) -> tuple[Callable[[pa.Table], pa.Table], StructType]:
        """Return a function that scores the complete windows in a sorted slice of `frames`, and its output schema."""
        model, length = self.model, self.length
        passthrough_schema = frames.drop(PROJECTION, BLOCK_COL).schema
        first_frame_fields = [
            StructField(f"first_{name}", passthrough_schema[name].dataType)
            for name in from_first
        ]
        schema = StructType(
            [
                *passthrough_schema.toNullable().fields,
                *first_frame_fields,
                StructField("scores", ArrayType(DoubleType())),
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def score_sorted(block: pa.Table) -> pa.Table:
            block = block.combine_chunks()
            projections = block[PROJECTION].chunk(0)
            # Row i of the block maps to row `valid_offsets[i]` of the non-null projections.
            valid_offsets = np.r_[
                0, np.cumsum(projections.is_valid().to_numpy(zero_copy_only=False))
            ]
            key_codes = pc.dictionary_encode(block[key].chunk(0)).indices.to_numpy()
            starts = np.arange(len(block) - length + 1)
            is_complete = (key_codes[starts] == key_codes[starts + length - 1]) & (
                valid_offsets[starts + length] - valid_offsets[starts] == length
            )
            if not is_complete.any():
                return arrow_schema.empty_table()
            values = to_numpy(projections)
            window_indexes = valid_offsets[starts[is_complete], None] + np.arange(
                length
            )
            index_batches = np.array_split(
                window_indexes, -(-len(window_indexes) // _WINDOWS_PER_CALL)
            )
            scores = np.concatenate(
                [model.value.classify(values[indexes]) for indexes in index_batches]
            )
            last_frames = block.select(passthrough_schema.names).take(
                starts[is_complete] + length - 1
            )
            for name in from_first:
                last_frames = last_frames.append_column(
                    f"first_{name}", block[name].take(starts[is_complete])
                )
            return last_frames.append_column("scores", to_lists(scores)).cast(
                arrow_schema
            )

        return score_sorted, schema

    @property
    def p_fight(self) -> Column:
        return F.col("scores")[self.classes.index(FIGHT)].alias("p_fight")

    @property
    def label(self) -> Column:
        return class_name(argmax(F.col("scores")), self.classes).alias("label")

    @property
    def confidence(self) -> Column:
        return F.array_max("scores").alias("confidence")


def split_usable_and_rejected(projected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split projected frames into the usable frames and the rejected messages with their `error`."""
    is_usable = F.col(REJECTED).isNull()
    return projected.where(is_usable).drop(REJECTED), projected.where(
        ~is_usable
    ).select(f"{REJECTED}.*")


def score_with_models(scorers: Sequence[Scorer], clip: Column) -> Column:
    """Score a clip with several models in one UDF, so that an expensive clip is computed only once."""
    models = [scorer.model for scorer in scorers]

    def classify(clips: np.ndarray) -> np.ndarray:
        scores = [model.value.classify(model.value.project(clips)) for model in models]
        return np.stack(scores, axis=1, dtype=np.float64)

    return apply_to_tensors(classify, clip, "array<array<double>>")


def screen_videos(
    videos: DataFrame, key: str, scorer: Scorer, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Report whether and where each file shows a fight, using sliding windows over its readable frames."""
    frames = explode_frames(videos.select(key, "content")).where("readable")
    projected = frames.select(
        key, "frame_idx", scorer.project_image(decode_picture(F.col("picture")))
    )
    windows = with_frame_windows(projected, key, PROJECTION, scorer.length)
    scored = windows.select(
        key, "frame_idx", scorer.score(F.col("window"), projected=True)
    )
    is_alert = meets_threshold(scorer.p_fight, threshold)
    file_stats = scored.groupBy(key).agg(
        F.count("*").cast("int").alias("n_readable"),
        F.count("scores").cast("int").alias("n_windows"),
        F.count_if(is_alert).cast("int").alias("n_alerts"),
        F.min(F.when(is_alert, F.col("frame_idx"))).alias("first_alert_idx"),
        F.max(scorer.p_fight).alias("max_p_fight"),
    )
    all_files = videos.select(key).join(file_stats, key, "left")
    return all_files.fillna(0, ["n_readable", "n_windows", "n_alerts"])
