"""Store per-frame features and quarantine unreadable frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.functions.images import FeatureExtractor
from frayscan.functions.pictures import Decoder
from frayscan.operators.frames import FRAME_ORDER, RECORD_COLUMNS, decode_frames
from frayscan.session import new_scratch_path
from frayscan.sources import storage
from frayscan.sources.endpoints import Files
from frayscan.sources.stills import Stills, small_file_scans


def store_per_frame(
    records: DataFrame,
    table: Files,
    decoder: Decoder | None = None,
    **extractors: FeatureExtractor,
) -> DataFrame:
    """Write each record's camera, timestamp, partition and offset, plus one column per extractor, in a single scan.

    Results go to the `readable=true` partition. Unreadable records are quarantined in `readable=false`, where
    `error` gives the reason and `record` holds the original message.
    """
    feature_columns = [
        extract(F.col("image")).alias(name) for name, extract in extractors.items()
    ]
    raw_record = F.when(~F.col("readable"), F.struct(*RECORD_COLUMNS)).alias("record")
    features = decode_frames(records, decoder).select(
        "camera_id", *FRAME_ORDER, *feature_columns, "error", raw_record, "readable"
    )
    return table.with_options(compression="zstd").create(
        features, partition_by=["readable"]
    )


def store_stills(spark: SparkSession, input_dir: str, table: Files) -> DataFrame:
    """Write the `file_name` and BGR `image` of every file in `input_dir`; `image` is null if empty or corrupt."""
    stills = Stills(input_dir, new_scratch_path(spark, "stand-ins"))
    stills.copy_skipped(spark)
    with small_file_scans(spark):
        stored = table.create(stills.read(spark))
    storage.remove(spark, stills.stand_ins)
    return stored
