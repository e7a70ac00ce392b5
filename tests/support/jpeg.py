"""Reference decoder for baseline JPEG (ITU-T T.81) without subsampling or restart markers, used to verify the JVM's."""

import struct

import numpy as np

_ZIGZAG = sorted(
    np.ndindex(8, 8),
    key=lambda index: (sum(index), index[0] if sum(index) % 2 else index[1]),
)
_DCT_BASIS = (
    np.cos(np.outer(np.arange(8), np.arange(0.5, 8)) * np.pi / 8)
    * np.array([0.5**0.5, *[1] * 7])[:, None]
    / 2
)
_YCBCR_TO_RGB = np.array([[1, 0, 1.402], [1, -0.344136, -0.714136], [1, 1.772, 0]])


def decode(content):
    """Decode a JPEG to a (height, width, channels) uint8 array, or return None if it has no image data."""
    if not content.startswith(b"\xff\xd8") or b"\xff\xda" not in content:
        return None
    offset, segments = 2, {}
    while 0xDA not in segments:
        _, marker, length = struct.unpack_from(">BBH", content, offset)
        segments[marker] = (
            segments.get(marker, b"") + content[offset + 4 : offset + 2 + length]
        )
        offset += 2 + length
    _, height, width, channels = struct.unpack_from(">BHHB", segments[0xC0])
    quant_tables = {
        table[0]: table[1:]
        for table in np.frombuffer(segments[0xDB], np.uint8).reshape(-1, 65)
    }
    huffman_tables = _parse_huffman_tables(segments[0xC4])
    bits = iter(
        np.unpackbits(
            np.frombuffer(content[offset:].replace(b"\xff\x00", b"\xff"), np.uint8)
        ).tolist()
    )

    planes = np.zeros((height + 7, width + 7, channels))
    dc_predictors = [0] * channels
    for row, column, channel in np.ndindex(
        (height + 7) // 8, (width + 7) // 8, channels
    ):
        dc_table_id, ac_table_id = divmod(segments[0xDA][2 + 2 * channel], 16)
        dc_predictors[channel] += _read_signed_value(
            bits, _read_symbol(bits, huffman_tables[dc_table_id])
        )
        coefficients = [dc_predictors[channel]]
        while len(coefficients) < 64 and (
            symbol := _read_symbol(bits, huffman_tables[16 + ac_table_id])
        ):
            coefficients += [0] * (symbol // 16) + [
                _read_signed_value(bits, symbol % 16)
            ]
        block = np.zeros((8, 8))
        for index, coefficient, quant_step in zip(
            _ZIGZAG, coefficients, quant_tables[segments[0xC0][8 + 3 * channel]]
        ):
            block[index] = coefficient * int(quant_step)
        planes[8 * row : 8 * row + 8, 8 * column : 8 * column + 8, channel] = (
            _DCT_BASIS.T @ block @ _DCT_BASIS
        )
    planes = np.clip(np.rint(planes[:height, :width]), -128, 127)
    return np.clip(
        np.rint((planes if channels == 1 else planes @ _YCBCR_TO_RGB.T) + 128), 0, 255
    ).astype(np.uint8)


def _parse_huffman_tables(content):
    tables, byte_iter = {}, iter(content)
    for table_id in byte_iter:
        tables[table_id], code = {}, 0
        for length, count in enumerate([next(byte_iter) for _ in range(16)], 1):
            tables[table_id] |= {
                (length, code + n): next(byte_iter) for n in range(count)
            }
            code = 2 * (code + count)
    return tables


def _read_symbol(bits, table):
    length = code = 0
    while (length, code) not in table:
        length, code = length + 1, 2 * code + next(bits)
    return table[length, code]


def _read_signed_value(bits, num_bits):
    value = sum(next(bits) << shift for shift in reversed(range(num_bits)))
    return value if 2 * value >= 1 << num_bits else value - (1 << num_bits) + 1
