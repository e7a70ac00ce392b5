"""Reference decoder for MP4 files with PNG or uncompressed H.264 frames, following the standards' syntax tables."""

import struct
import zlib

import numpy as np


class BitReader:
    def __init__(self, nal_unit, kind):
        assert nal_unit[0] & 0x1F == kind
        assert not any(
            bytes([0, 0, last_byte]) in nal_unit for last_byte in range(4)
        ), "these bytes would need escaping"
        self.content, self.position = nal_unit, 8

    def u(self, num_bits=1):
        value = 0
        for _ in range(num_bits):
            value = (
                value << 1
                | self.content[self.position // 8] >> (7 - self.position % 8) & 1
            )
            self.position += 1
        return value

    def ue(self):
        leading_zeros = 0
        while not self.u():
            leading_zeros += 1
        return (1 << leading_zeros) - 1 + self.u(leading_zeros)

    def aligned_bytes(self, num_bytes):
        assert self.u(-self.position % 8) == 0
        self.position += 8 * num_bytes
        return np.frombuffer(
            self.content, np.uint8, num_bytes, self.position // 8 - num_bytes
        )

    def end(self):
        assert (
            self.u() == 1
            and self.u(-self.position % 8) == 0
            and self.position == 8 * len(self.content)
        )


def parse_boxes(content):
    offset = 0
    while offset < len(content):
        size, box_type = struct.unpack_from(">I4s", content, offset)
        yield box_type.decode(), content[offset + 8 : offset + size]
        offset += size
    assert offset == len(content)


def find_box(content, *path):
    return find_box(dict(parse_boxes(content))[path[0]], *path[1:]) if path else content


def decode_mp4(content):
    """Return each frame's duration in ms and its (height, width, channels) RGB array."""
    track = find_box(content, "moov", "trak")
    assert (
        len(find_box(content, "moov", "mvhd")),
        len(find_box(track, "tkhd")),
        len(find_box(track, "mdia", "mdhd")),
    ) == (100, 84, 24)
    assert find_box(track, "mdia", "hdlr")[8:12] == b"vide"
    sample_tables = dict(parse_boxes(find_box(track, "mdia", "minf", "stbl")))
    timescale, total_duration = struct.unpack_from(
        ">II", find_box(track, "mdia", "mdhd"), 12
    )
    durations = [
        ticks
        for count, ticks in struct.iter_unpack(">II", sample_tables["stts"][8:])
        for _ in range(count)
    ]
    assert sum(durations) == total_duration
    codecs, entries = zip(*parse_boxes(sample_tables["stsd"][8:]))
    formats = [
        {"avc1": _parse_h264_format, "mp4v": _parse_png_format}[codec](entry)
        for codec, entry in zip(codecs, entries)
    ]
    frames, prev_picture_id = [], None
    for ticks, (_, samples_per_chunk, entry_idx), (offset,), (length,) in zip(
        durations,
        struct.iter_unpack(">III", sample_tables["stsc"][8:]),
        struct.iter_unpack(">Q", sample_tables["co64"][8:]),
        struct.iter_unpack(">I", sample_tables["stsz"][12:]),
        strict=True,
    ):
        if codecs[entry_idx - 1] == "mp4v":
            assert samples_per_chunk == 1
            frames.append(
                (
                    ticks * 1000 // timescale,
                    _decode_png(content[offset:][:length], *formats[entry_idx - 1]),
                )
            )
            continue
        assert (
            samples_per_chunk == 1
            and struct.unpack_from(">I", content, offset)[0] == length - 4
        )
        picture_id, image = _decode_h264(
            content[offset + 4 : offset + length], *formats[entry_idx - 1]
        )
        assert picture_id != prev_picture_id
        frames.append((ticks * 1000 // timescale, image))
        prev_picture_id = picture_id
    return frames


def _parse_png_format(entry):
    es_descriptor = find_box(entry[78:], "esds")[4:]
    assert (es_descriptor[0], es_descriptor[1], es_descriptor[4]) == (
        3,
        len(es_descriptor) - 2,
        0,
    )
    tag, length, object_type, stream_type = es_descriptor[5:9]
    assert (tag, length, object_type, stream_type >> 2) == (
        4,
        13,
        0x6D,
        4,
    ) and es_descriptor[20:] == bytes([6, 1, 2])
    return struct.unpack_from(">HH", entry, 24)


def _decode_png(content, width, height):
    assert content[:8] == bytes([137, 80, 78, 71, 13, 10, 26, 10])
    chunks, offset = {}, 8
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type], checksum = struct.unpack_from(
            f">{size}sI", content, offset + 8
        )
        assert checksum == zlib.crc32(chunk_type + chunks[chunk_type])
        offset += size + 12
    assert list(chunks) == [b"IHDR", b"IDAT", b"IEND"]
    *size, bit_depth, color_type, methods = struct.unpack(">IIBB3s", chunks[b"IHDR"])
    assert (size, bit_depth, methods) == ([width, height], 8, bytes(3))
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    assert (scanlines[:, 0] == 2).all()
    pixels = (
        scanlines[:, 1:]
        .cumsum(axis=0, dtype=np.uint8)
        .reshape(height, width, {0: 1, 2: 3}[color_type])
    )
    return np.broadcast_to(pixels, (height, width, 3)).astype(float)


def _parse_h264_format(entry):
    config = find_box(entry[78:], "avcC")
    (sps_length,) = struct.unpack_from(">H", config, 6)
    sps = BitReader(config[8 : 8 + sps_length], kind=7)
    pps = BitReader(config[11 + sps_length :], kind=8)

    assert sps.u(24) >> 16 == 66 and sps.ue() == 0
    frame_number_bits, pic_order_cnt_type, _, _ = (
        sps.ue() + 4,
        sps.ue(),
        sps.ue(),
        sps.u(),
    )
    width_in_mbs, height_in_mbs, frame_mbs_only, _ = (
        sps.ue() + 1,
        sps.ue() + 1,
        sps.u(),
        sps.u(),
    )
    left, right, top, bottom = [2 * sps.ue() for _ in range(4)] if sps.u() else [0] * 4
    assert (pic_order_cnt_type, frame_mbs_only, left, top, sps.u()) == (2, 1, 0, 0, 0)
    sps.end()

    pps_fields = [pps.ue(), pps.ue(), pps.u(2), *(pps.ue() for _ in range(3)), pps.u(3)]
    assert not any([*pps_fields, *(pps.ue() for _ in range(3)), pps.u(3)])
    pps.end()
    cropped_size = 16 * width_in_mbs - right, 16 * height_in_mbs - bottom
    assert struct.unpack_from(">HH", entry, 24) == cropped_size
    return frame_number_bits, width_in_mbs, height_in_mbs, *cropped_size


def _decode_h264(
    nal_unit, frame_number_bits, width_in_mbs, height_in_mbs, width, height
):
    reader = BitReader(nal_unit, kind=5)
    assert (reader.ue(), reader.ue() % 5, reader.ue(), reader.u(frame_number_bits)) == (
        0,
        2,
        0,
        0,
    )
    picture_id = reader.ue()
    _ = reader.u(2)
    _ = reader.ue()
    planes = np.zeros((3, 16 * height_in_mbs, 16 * width_in_mbs))
    for row, column in np.ndindex(height_in_mbs, width_in_mbs):
        assert reader.ue() == 25
        for plane, block_size in enumerate((16, 8, 8)):
            samples = np.kron(
                reader.aligned_bytes(block_size * block_size).reshape(
                    block_size, block_size
                ),
                np.ones((16 // block_size, 16 // block_size)),
            )
            planes[plane, 16 * row : 16 * row + 16, 16 * column : 16 * column + 16] = (
                samples
            )
    reader.end()
    y = 1.164 * (planes[0] - 16)
    cb = planes[1] - 128
    cr = planes[2] - 128
    return (
        picture_id,
        np.dstack([y + 1.596 * cr, y - 0.392 * cb - 0.813 * cr, y + 2.017 * cb])[
            :height, :width
        ],
    )
