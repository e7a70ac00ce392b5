"""Check the frame queries against plain Python reference implementations on the same records."""

from collections import defaultdict

import pytest

from frayscan.operators import health
from frayscan.plans import dashboard, frames, frames_sql
from frayscan.plans.alerts_sql import ALERTS_CTE
from frayscan.plans.tables import TableCatalog
from tests.support import plain
from tests.support.expected import published_frames
from tests.support.rows import assert_same_rows, select_fields, collect_rows


def position(record):
    return select_fields(record, "msg_partition", "msg_offset")


def get_readable_records(data):
    return [record for record in data.records if record["image"] is not None]


def test_published_messages(spark, data):
    messages = collect_rows(frames.publish_recordings(spark, data.dir))
    assert len({message.pop("frame_id") for message in messages}) == len(messages)
    expected = [
        {
            **select_fields(frame, "recording_id", "frame_idx", "camera_id", "ts_ms"),
            "ts_header": str(frame["ts_ms"]),
        }
        | {"value_md5": plain.md5(frame["picture"])}
        for frame in published_frames(data)
    ]
    assert_same_rows(messages, expected)


def test_deduplicates_frames(spark, data):
    deduped_rows = collect_rows(frames.dedupe_frames_stream(spark, data.dir))
    columns = ("camera_id", "frame_id", "msg_partition", "msg_offset", "ts_ms")
    source_rows = {
        tuple(select_fields(row, *columns).values())
        for row in data.sql(frames_sql.ARCHIVED_FRAMES)
    }
    assert {tuple(row.values()) for row in deduped_rows} <= source_rows
    distinct_keys = {row[:2] for row in source_rows if None not in row}
    assert sorted(
        (row["camera_id"], row["frame_id"]) for row in deduped_rows
    ) == sorted(distinct_keys)


def test_decoded_images(spark, data):
    def describe_image(record):
        if (image := record["image"]) is None:
            error = "unreadable" if record["msg_value"] else "missing"
            return dict.fromkeys(("height", "width", "n_channels", "pixels_md5")) | {
                "error": error
            }
        dimensions = dict(zip(("height", "width", "n_channels"), image.shape))
        return dimensions | {
            "pixels_md5": plain.md5(image[:, :, ::-1].tobytes()),
            "error": None,
        }

    assert_same_rows(
        frames.decode_frames(spark, data.dir),
        [position(r) | describe_image(r) for r in data.records],
    )


def test_grayscale_conversion_is_exact(spark, data):
    expected = []
    for record in get_readable_records(data):
        pixels = plain.to_grayscale(record["image"]).ravel().tolist()
        expected.append(
            position(record)
            | {"pixels_md5": plain.md5(pixels), "pixel_sum": sum(pixels)}
        )
    assert_same_rows(frames.grey_frames(spark, data.dir), expected)


def test_hog_descriptors(spark, data):
    expected = [
        position(r)
        | {"n_values": 1764}
        | plain.compute_checksums(plain.descriptor(r["msg_value"]))
        for r in get_readable_records(data)
    ]
    assert_same_rows(frames.hog_descriptors(spark, data.dir), expected, rel=1e-6)


def test_normalized_frames(spark, data):
    expected = [
        position(r)
        | {"n_values": 37632}
        | plain.compute_normalized_checksums(r["image"])
        for r in get_readable_records(data)
    ]
    assert_same_rows(frames.normalize_frames(spark, data.dir), expected, rel=1e-6)


def test_embeddings(spark, data):
    patch_params = data.model("patch")
    expected = [
        position(record)
        | {"n_values": 288}
        | plain.compute_checksums(plain.embedding(record["image"], patch_params))
        for record in get_readable_records(data)
    ]
    assert_same_rows(frames.embed_frames(spark, data.dir), expected, rel=1e-6)


def test_approx_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    groups = data.sql(f"""
        WITH {ALERTS_CTE}
        SELECT 'alert' AS stage, CAST(epoch_ms(epoch_ms(msg_timestamp)) AS DATE) AS day,
               list(epoch_ms(msg_timestamp) - ts_ms) AS delays
        FROM accepted WHERE ts_ms > 0 GROUP BY ALL
        UNION ALL
        SELECT 'frame', frame_date, list(ts_ms - capture_ms)
        FROM ({frames_sql.ARCHIVED_FRAMES}) WHERE capture_ms IS NOT NULL GROUP BY ALL
    """)
    delays_by_group = {
        (group["stage"], group["day"]): sorted(group["delays"]) for group in groups
    }
    estimates = collect_rows(dashboard.delay_quantiles_approx(spark, data.dir))
    assert len(estimates) == len(delays_by_group)
    for row in estimates:
        sorted_delays = delays_by_group[row["stage"], row["msg_date"]]
        assert row["n_delays"] == len(sorted_delays)
        for percentile in (50, 95, 99):
            ranks = [
                rank
                for rank, delay in enumerate(sorted_delays, 1)
                if delay == row[f"p{percentile}_ms"]
            ]
            assert any(
                abs(rank - percentile / 100 * len(sorted_delays))
                <= 0.005 * len(sorted_delays) + 1
                for rank in ranks
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    records_by_period = defaultdict(list, all=[])
    for record in data.sql(frames_sql.ARCHIVED_FRAMES):
        records_by_period["all"].append(record)
        records_by_period[str(record["frame_date"])].append(record)
    estimates = {
        row["period"]: row
        for row in collect_rows(dashboard.distinct_frames_approx(spark, data.dir))
    }
    assert estimates.keys() == records_by_period.keys()
    for period, records in records_by_period.items():
        assert estimates[period]["n_records"] == len(records)
        for estimate_col, source_col in (
            ("n_cameras", "camera_id"),
            ("n_frame_ids", "frame_id"),
        ):
            exact_count = len({record[source_col] for record in records} - {None})
            assert estimates[period][estimate_col] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_duplicate_frames_do_not_change_distinct_counts(spark, sample):
    records_df = TableCatalog(spark, sample.dir).read("frame_records")
    baseline_df, duplicated_df = (
        health.estimate_distinct_counts(df)
        for df in (records_df, records_df.union(records_df).repartition(5))
    )
    assert_same_rows(duplicated_df.drop("n_records"), baseline_df.drop("n_records"))
