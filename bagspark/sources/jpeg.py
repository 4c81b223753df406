"""Decoding one JPEG file held in memory, for image tables that carry file contents.

Spark's own image source decodes files by path.  Where only the bytes are at
hand, :func:`decode_jpeg` turns a sequential JPEG (baseline or extended, with
any chroma sampling) into BGR pixels.  Progressive and lossless files raise
``ValueError``, as does anything that is no JPEG.
"""

from __future__ import annotations

import numpy as np

# Row and column of each coefficient in the order in which a block stores them.
ZIGZAG = np.array(sorted(range(64), key=lambda i: (i // 8 + i % 8,
                                                   i // 8 if (i // 8 + i % 8) % 2 else i % 8)))
_FREQUENCY, _SAMPLE = np.mgrid[0:8, 0:8]
COSINES = np.cos((2 * _SAMPLE + 1) * _FREQUENCY * np.pi / 16) * np.where(_FREQUENCY == 0, np.sqrt(1 / 8), 0.5)


def _code_table(counts: bytes, symbols: bytes) -> list[tuple[int, int]]:
    """(code length, symbol) for every 16-bit prefix; length 0 where no code fits."""
    table: list[tuple[int, int]] = []
    position = 0
    for length, count in enumerate(counts, 1):
        for symbol in symbols[position:position + count]:
            table += [(length, symbol)] * (1 << (16 - length))
        position += count
    return table + [(0, 0)] * ((1 << 16) - len(table))


class _Bits:
    """Reads the entropy-coded bits of one restart interval; zeros follow its end."""

    def __init__(self, data: bytes):
        self.size = len(data) * 8
        self.data = data + bytes(8)
        self.at = 0

    def peek(self) -> int:
        byte = self.at >> 3
        return (int.from_bytes(self.data[byte:byte + 3], "big") >> (8 - (self.at & 7))) & 0xFFFF

    def symbol(self, table: list[tuple[int, int]]) -> int:
        length, symbol = table[self.peek()]
        if not length or self.at >= self.size:
            raise ValueError("damaged JPEG data")
        self.at += length
        return symbol

    def signed(self, length: int) -> int:
        if not length:
            return 0
        value = self.peek() >> (16 - length)
        self.at += length
        return value if value >> (length - 1) else value - (1 << length) + 1


def _segments(data: bytes):
    """(marker, body, end position) of each segment up to and including the scan header."""
    at = 2
    while at + 4 <= len(data):
        if data[at] != 0xFF:
            raise ValueError("damaged JPEG header")
        marker = data[at + 1]
        if marker == 0xFF:
            at += 1
            continue
        end = at + 2 + int.from_bytes(data[at + 2:at + 4], "big")
        yield marker, data[at + 4:end], end
        if marker == 0xDA:
            return
        at = end
    raise ValueError("JPEG without a scan")


def _intervals(data: bytes) -> list[bytes]:
    """Entropy-coded data split at restart markers, without stuffed zeros."""
    parts, start, at = [], 0, 0
    while True:
        at = data.find(b"\xff", at)
        if at < 0 or at + 1 >= len(data):
            return [*parts, data[start:].replace(b"\xff\x00", b"\xff")]
        following = data[at + 1]
        if following and not 0xD0 <= following <= 0xD7:
            return [*parts, data[start:at].replace(b"\xff\x00", b"\xff")]
        if following:
            parts.append(data[start:at].replace(b"\xff\x00", b"\xff"))
            start = at + 2
        at += 2


def _block(bits: _Bits, dc: list, ac: list, previous: int, out: np.ndarray) -> int:
    """Read one block of coefficients into ``out``; returns its first one."""
    out[0] = previous = previous + bits.signed(bits.symbol(dc))
    k = 1
    while k < 64:
        symbol = bits.symbol(ac)
        run, length = symbol >> 4, symbol & 15
        if not length:
            if run < 15:
                break
            k += 16
            continue
        k += run
        if k > 63:
            raise ValueError("damaged JPEG data")
        out[k] = bits.signed(length)
        k += 1
    return previous


def decode_jpeg(data: bytes) -> np.ndarray:
    """Pixels of a JPEG file as a (height, width, 3) byte array with channels B, G, R."""
    if data[:2] != b"\xff\xd8":
        raise ValueError("not a JPEG file")
    scales, codes, frame, scan, restart, colour_transform, end = {}, {}, None, None, 0, 1, 0
    for marker, body, end in _segments(data):
        if marker == 0xDB:
            while body:
                wide = body[0] >> 4
                values = np.frombuffer(body[1:65 + 64 * wide], dtype=">u2" if wide else np.uint8)
                scales[body[0] & 15] = values.astype(np.float64)
                body = body[65 + 64 * wide:]
        elif marker == 0xC4:
            while body:
                n = sum(body[1:17])
                codes[body[0]] = _code_table(body[1:17], body[17:17 + n])
                body = body[17 + n:]
        elif marker in (0xC0, 0xC1):
            frame = body
        elif 0xC2 <= marker <= 0xCF and marker != 0xCC and marker != 0xC8:
            raise ValueError("only sequential JPEG files can be decoded")
        elif marker == 0xDD:
            restart = int.from_bytes(body[:2], "big")
        elif marker == 0xEE and body[:5] == b"Adobe":
            colour_transform = body[11]
        elif marker == 0xDA:
            scan = body
    if frame is None or frame[0] != 8 or frame[5] not in (1, 3) or scan[0] != frame[5]:
        raise ValueError("unsupported kind of JPEG file")
    height, width = int.from_bytes(frame[1:3], "big"), int.from_bytes(frame[3:5], "big")
    if not height or not width:
        raise ValueError("JPEG without pixels")
    parts = [(frame[6 + 3 * i], frame[7 + 3 * i] >> 4, frame[7 + 3 * i] & 15, frame[8 + 3 * i]) for i in range(frame[5])]
    if len(parts) == 1:
        parts = [(parts[0][0], 1, 1, parts[0][3])]
    tables = {scan[1 + 2 * i]: (codes[scan[2 + 2 * i] >> 4], codes[16 + (scan[2 + 2 * i] & 15)]) for i in range(scan[0])}
    most_h, most_v = max(p[1] for p in parts), max(p[2] for p in parts)
    across, down = -(-width // (8 * most_h)), -(-height // (8 * most_v))
    blocks = [np.zeros((down * v, across * h, 64)) for _, h, v, _ in parts]

    intervals = iter(_intervals(data[end:]))
    for unit in range(across * down):
        if unit == 0 or (restart and unit % restart == 0):
            bits, first = _Bits(next(intervals, b"")), [0] * len(parts)
        row, column = divmod(unit, across)
        for i, (name, h, v, _) in enumerate(parts):
            for y in range(row * v, row * v + v):
                for x in range(column * h, column * h + h):
                    first[i] = _block(bits, *tables[name], first[i], blocks[i][y, x])

    planes = []
    for (_, h, v, scale), stored in zip(parts, blocks):
        grid = np.zeros_like(stored)
        grid[:, :, ZIGZAG] = stored * scales[scale]
        pixels = COSINES.T @ grid.reshape(*grid.shape[:2], 8, 8) @ COSINES + 128
        plane = pixels.transpose(0, 2, 1, 3).reshape(grid.shape[0] * 8, grid.shape[1] * 8)
        planes.append(plane.repeat(most_v // v, 0).repeat(most_h // h, 1)[:height, :width])
    if len(planes) == 1:
        bgr = planes * 3
    elif colour_transform:
        y, blue, red = planes[0], planes[1] - 128, planes[2] - 128
        bgr = [y + 1.772 * blue, y - 0.344136 * blue - 0.714136 * red, y + 1.402 * red]
    else:
        bgr = planes[::-1]
    return np.clip(np.rint(np.stack(bgr, axis=2)), 0, 255).astype(np.uint8)
