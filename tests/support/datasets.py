"""Expose a directory of Parquet tables as DuckDB views and Python rows."""

from collections import defaultdict
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tests.support import plain


class Dataset:
    def __init__(self, folder: Path):
        self.dir = str(folder)
        self._duckdb = duckdb.connect()
        for table_path in folder.glob("*.parquet"):
            self._duckdb.read_parquet(str(table_path)).create_view(table_path.stem)

    def table(self, name):
        return pq.read_table(f"{self.dir}/{name}.parquet")

    def rows(self, name):
        return self.table(name).to_pylist()

    def sql(self, query):
        return self._duckdb.sql(query).to_arrow_table().to_pylist()

    def model(self, name):
        return {
            row["tensor_name"].split(".")[1]: np.reshape(row["weights"], row["dims"])
            for row in self.rows("model_weights")
            if row["tensor_name"].startswith(f"{name}.")
        }

    @cached_property
    def records(self):
        """Frame records with a decoded `image` field, which is None if decoding fails."""
        return [
            {**row, "image": plain.decode_image(row["msg_value"])}
            for row in self.rows("frame_records")
        ]

    @cached_property
    def videos(self):
        """Encoded frames keyed by video path, with None in place of each unreadable frame."""
        return {
            row["path"]: plain.decode_video(row["content"])
            for row in self.rows("video_files")
        }

    def camera_windows(
        self, time_key=lambda record: record["msg_timestamp"], without=()
    ):
        """Yield (last record, descriptors) for each sliding window of each camera.

        The record's added `first_time` field holds the timestamp of the window's first record.
        """
        records_by_camera = defaultdict(list)
        for record in sorted(
            self.records,
            key=lambda r: (time_key(r), r["msg_partition"], r["msg_offset"]),
        ):
            is_excluded = (record["msg_partition"], record["msg_offset"]) in without
            if (
                record["msg_key"] is not None
                and record["image"] is not None
                and not is_excluded
            ):
                records_by_camera[record["msg_key"]].append(record)
        for records in records_by_camera.values():
            for window in plain.windows(records):
                last_record = {**window[-1], "first_time": window[0]["msg_timestamp"]}
                yield last_record, plain.descriptor_clip(
                    record["msg_value"] for record in window
                )
