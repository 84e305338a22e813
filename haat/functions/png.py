"""Minimal PNG decoding and resizing with NumPy, used inside Arrow batches.

All colour types, depths and filters are read, interlaced or not; colours of a
palette stay numbers. Other formats, and any truncated or corrupt stream, count as
undecodable.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Channels and allowed bits per sample of each colour type.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
PALETTE = 3
# First column and row, and steps between columns and rows, of the seven parts of an interlaced image.
INTERLACED = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Bytes of all rows, each of which comes after the number of the filter it was stored with."""
    rows = raw.reshape(height, stride + 1)
    kinds = rows[:, 0]
    if kinds.max() > 4:
        raise ValueError("bad filter")
    if kinds.max() > 2:
        return _unfilter_diagonals(rows[:, 1:], kinds, bpp)
    out = np.zeros((height, stride), dtype=np.uint8)
    above = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        line = rows[y, 1:]
        if kinds[y] == 1:
            # Each byte adds the one a pixel to its left; sums of bytes wrap as they should.
            line = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        out[y] = above = line + above if kinds[y] == 2 else line
    return out


def _unfilter_diagonals(lines: np.ndarray, kinds: np.ndarray, bpp: int) -> np.ndarray:
    """The same for any filters, a diagonal of pixels at a time.

    A pixel depends on those to its left, above, and above left. The pixels on one
    diagonal never depend on each other, and lie at even steps in memory.
    """
    height, width = len(lines), lines.shape[1] // bpp
    # A row and a column of zeros stand for what lies outside the image.
    padded = np.zeros((height + 1, width + 1, bpp), dtype=np.int16)
    padded[1:, 1:] = lines.reshape(height, width, bpp)
    flat, row = padded.reshape(-1, bpp), width + 1
    masks = [(kinds == kind)[:, None] for kind in range(5)]
    for diagonal in range(height + width - 1):
        top, end = max(0, diagonal - width + 1), min(height, diagonal + 1)
        first = (top + 1) * row + diagonal - top + 1
        last = first + (end - top - 1) * width + 1
        here, left, up, corner = (flat[first - back:last - back:width] for back in (0, 1, row, row + 1))
        to_left, to_up, to_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        _, sub, above, mean, paeth = (mask[top:end] for mask in masks)
        here += sub * left + above * up + mean * ((left + up) >> 1) + paeth * nearest
        here &= 0xFF
    return padded[1:, 1:].astype(np.uint8).reshape(height, width * bpp)


def _samples(lines: np.ndarray, depth: int, color: int) -> np.ndarray:
    """One byte per sample: the upper byte of two, or several samples packed in one byte taken apart."""
    if depth >= 8:
        return lines[:, ::depth // 8]
    values = np.unpackbits(lines, axis=1).reshape(len(lines), -1, depth) @ (1 << np.arange(depth)[::-1])
    return (values if color == PALETTE else values * (255 // ((1 << depth) - 1))).astype(np.uint8)


def decode(data: bytes | None) -> np.ndarray | None:
    """Pixels as ``(height, width, channels)`` uint8, or None when not decodable."""
    try:
        if not data or not data.startswith(SIGNATURE):
            return None
        pos, idat, header = 8, [], None
        ended = False
        while pos + 8 <= len(data):
            length, kind = struct.unpack(">I4s", data[pos:pos + 8])
            chunk = data[pos + 8:pos + 8 + length]
            if len(chunk) < length or pos + 12 + length > len(data):
                return None
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", chunk)
            elif kind == b"IDAT":
                idat.append(chunk)
            elif kind == b"IEND":
                ended = True
                break
            pos += 12 + length
        if header is None or not ended:
            return None
        width, height, depth, color, _, _, interlace = header
        if depth not in DEPTHS.get(color, ()) or interlace > 1 or width == 0 or height == 0:
            return None
        bits = CHANNELS[color] * depth
        parts = []
        for x, y, dx, dy in INTERLACED if interlace else [(0, 0, 1, 1)]:
            across, down = -(-(width - x) // dx), -(-(height - y) // dy)
            if across > 0 and down > 0:
                parts.append((slice(y, None, dy), slice(x, None, dx), across, down, -(-across * bits // 8)))
        size = sum(down * (stride + 1) for *_, down, stride in parts)
        inflater = zlib.decompressobj()
        raw = np.frombuffer(inflater.decompress(b"".join(idat), size + 1), dtype=np.uint8)
        if not inflater.eof or len(raw) != size:
            return None
        pixels, at = np.empty((height, width, CHANNELS[color]), dtype=np.uint8), 0
        for rows, columns, across, down, stride in parts:
            lines = _unfilter(raw[at:at + down * (stride + 1)], down, stride, max(1, bits // 8))
            pixels[rows, columns] = _samples(lines, depth, color)[:, :across * CHANNELS[color]].reshape(down, across, -1)
            at += down * (stride + 1)
        return pixels
    except (ValueError, zlib.error, struct.error):
        return None


def fit_size(width: int, height: int, max_w: int = 800, max_h: int = 600) -> tuple[int, int]:
    """Fit inside the box keeping the aspect ratio, never enlarging; each side keeps a pixel."""
    scale = min(1.0, max_w / width, max_h / height)
    return max(1, round(width * scale)), max(1, round(height * scale))


def resize(pixels: np.ndarray, out_w: int, out_h: int) -> np.ndarray:
    """Scale to ``out_w`` by ``out_h`` by taking the pixel at each place."""
    h, w = pixels.shape[:2]
    ys = (np.arange(out_h) * h // out_h).astype(np.int64)
    xs = (np.arange(out_w) * w // out_w).astype(np.int64)
    return pixels[ys][:, xs]
