"""Exported footage matches the source frames and is written only inside the output directory."""

import os
from pathlib import Path

import numpy as np
import pytest

from frayscan.jobs import exports
from frayscan.kernels import mp4, png
from frayscan.operators.alerts import accepted
from frayscan.plans import alerts, highlights, highlights_sql
from frayscan.plans.tables import TableCatalog
from tests.support import plain
from tests.support.player import decode_mp4
from tests.support.rows import assert_same_rows, select_fields, collect_rows

LUMA_WEIGHTS = [0.299, 0.587, 0.114]


def test_mp4_round_trip_preserves_colours_sizes_and_timing():
    colours = [(255, 0, 0), (0, 255, 0), (0, 0, 255), (0, 0, 0), (255, 255, 255)] * 60
    sizes = [(24, 32), (16, 16), (1, 1), (33, 17)] * 75
    timestamps = np.cumsum([0, 0, 40, 333] * 75).tolist()
    frames = [
        {"ts_ms": ms, "height": height, "width": width}
        | {
            "macroblocks": mp4.encode_macroblocks(
                np.full((1, height, width, 3), colour).transpose(0, 3, 1, 2)
            )[0]
        }
        for ms, (height, width), colour in zip(timestamps, sizes, colours)
    ]
    decoded_frames = decode_mp4(b"".join(mp4.encode(frames)))
    assert [duration for duration, _ in decoded_frames] == [
        *np.maximum(np.diff(timestamps), 1),
        100,
    ]
    for (_, image), (height, width), colour in zip(decoded_frames, sizes, colours):
        assert image.shape == (height + height % 2, width + width % 2, 3)
        assert np.abs(image - colour).max() < 2


def test_exports_a_matching_video_for_each_non_empty_clip(spark, data):
    files = collect_rows(highlights.export_highlight_videos(spark, data.dir))
    columns = ("camera_id", "ts_ms", "clip_path", "n_frames")
    expected = data.sql(
        f"SELECT DISTINCT {', '.join(columns)} FROM ({highlights_sql.HIGHLIGHT_DOCUMENTS}) WHERE n_frames > 0"
    )
    assert_same_rows([select_fields(file, *columns) for file in files], expected)
    for file in files:
        file["content"] = Path(file["path"].removeprefix("file:")).read_bytes()
        assert (len(file["content"]), plain.md5(file["content"])) == (
            file["n_bytes"],
            file["video_md5"],
        )
        assert file["path"].endswith(file["clip_path"]) or len(file["clip_path"]) > 255

    images = {
        (record["msg_partition"], record["msg_offset"]): record["image"]
        for record in data.records
    }
    first_clip_per_camera = data.sql(f"""
        SELECT clip_path, list([frame_partition, frame_offset] ORDER BY pos) AS frames
        FROM ({highlights_sql.CLIP_FRAMES}) JOIN ({highlights_sql.HIGHLIGHT_DOCUMENTS}) d
             ON (alert_partition, alert_offset) = (msg_partition, msg_offset)
        GROUP BY d.camera_id, clip_path, msg_partition, msg_offset
        QUALIFY row_number() OVER (PARTITION BY d.camera_id ORDER BY msg_offset) = 1
    """)
    content_by_path = {file["clip_path"]: file["content"] for file in files}
    for clip in first_clip_per_camera:
        for (_, decoded_image), position in zip(
            decode_mp4(content_by_path[clip["clip_path"]]), clip["frames"], strict=True
        ):
            height, width, _ = (image := images[tuple(position)]).shape
            assert (
                np.abs((decoded_image[:height, :width] - image) @ LUMA_WEIGHTS).max()
                < 1
            )


@pytest.mark.parametrize("shape", [(1, 1, 1), (24, 32, 1), (33, 17, 3), (5, 4, 4)])
def test_png_decodes_losslessly_with_java_imageio(spark, shape):
    image, (height, width, _) = (
        np.random.default_rng(0).integers(256, size=shape, dtype=np.uint8),
        shape,
    )
    [content] = png.encode(image.transpose(2, 0, 1)[None])
    raster = spark._jvm.javax.imageio.ImageIO.read(
        spark._jvm.java.io.ByteArrayInputStream(content)
    ).getRaster()
    assert (raster.getHeight(), raster.getWidth()) == (height, width)
    assert (
        raster.getDataElements(0, 0, width, height, None) == image[:, :, :3].tobytes()
    )


def test_compressed_videos_are_smaller_and_match_uncompressed_frames(
    spark, sample, tmp_path
):
    catalog = TableCatalog(spark, sample.dir)
    inputs = accepted(catalog.alerts()), catalog.read("frame_records")
    compressed = (
        exports.export_highlight_videos(*inputs, f"{tmp_path}/small")
        .orderBy("path")
        .toPandas()
    )
    uncompressed = (
        exports.export_highlight_videos(*inputs, f"{tmp_path}/large", codec="h264")
        .orderBy("path")
        .toPandas()
    )
    assert compressed[["path", "n_frames"]].equals(uncompressed[["path", "n_frames"]])
    assert 4 * compressed.n_bytes.sum() < uncompressed.n_bytes.sum()
    for path in compressed.path[::50]:
        decoded_videos = (
            decode_mp4((tmp_path / subdir / path).read_bytes())
            for subdir in ("small", "large")
        )
        for (ms, image), (ref_ms, ref_image) in zip(*decoded_videos, strict=True):
            assert (
                ms == ref_ms
                and np.abs(
                    (ref_image[: len(image), : image.shape[1]] - image) @ LUMA_WEIGHTS
                ).max()
                < 1
            )


def test_incident_export_stays_in_output_dir_and_overwrites_on_rerun(
    spark, awkward_tables, tmp_path
):
    incidents_df = alerts.merge_incidents(spark, awkward_tables.dir)
    records_df = TableCatalog(spark, awkward_tables.dir).read("frame_records")
    output_dir = tmp_path / "footage ü"
    for _ in range(2):
        exported_rows = collect_rows(
            exports.export_incident_footage(
                incidents_df, records_df, str(output_dir)
            ).where("n_frames > 0")
        )
        md5_by_path = {
            path: plain.md5(path.read_bytes())
            for path in tmp_path.rglob("*")
            if path.is_file()
        }
        assert md5_by_path == {
            output_dir / row["path"]: row["footage_md5"] for row in exported_rows
        }
        assert {path.parent for path in md5_by_path} == {output_dir}
        next(iter(md5_by_path)).write_bytes(b"stale")
