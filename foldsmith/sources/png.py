"""Decoder for non-interlaced PNG files with 8 bits per sample."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type: greyscale, RGB, palette, greyscale with alpha, and RGBA.
SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PALETTE_COLOUR_TYPE = 3
NONE, LEFT, UP, AVERAGE, PAETH = range(5)
MAX_PIXELS = 1 << 27


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG into a height x width x 3 RGB array, or return `None` if it is invalid or unsupported."""
    try:
        return _decode(content) if content and content.startswith(SIGNATURE) else None
    except (struct.error, zlib.error, ValueError, LookupError):
        return None


def _decode(content: bytes) -> np.ndarray:
    chunks = defaultdict(bytearray)
    offset = len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] += content[offset + 8 : offset + 8 + length]
        offset += length + 12
    width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
        ">II5B", chunks[b"IHDR"]
    )
    if bit_depth != 8 or interlaced or not 0 < width * height <= MAX_PIXELS:
        raise ValueError("Unsupported kind of PNG")
    scanline_bytes = 1 + width * SAMPLES_PER_PIXEL[colour_type]
    decompressed = zlib.decompressobj().decompress(
        chunks[b"IDAT"], height * scanline_bytes
    )
    scanlines = [np.zeros((width, SAMPLES_PER_PIXEL[colour_type]), np.uint8)]
    for scanline in np.frombuffer(decompressed, np.uint8).reshape(
        height, scanline_bytes
    ):
        scanlines.append(
            _unfilter_scanline(
                scanline[0], scanline[1:].reshape(width, -1), scanlines[-1]
            )
        )
    image = np.stack(scanlines[1:])
    if colour_type == PALETTE_COLOUR_TYPE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[image[..., 0]]
    return (
        image[..., :3]
        if SAMPLES_PER_PIXEL[colour_type] >= 3
        else image[..., :1].repeat(3, axis=2)
    )


def _unfilter_scanline(
    filter_type: int, residuals: np.ndarray, previous_scanline: np.ndarray
) -> np.ndarray:
    """Reconstruct a scanline by adding its residuals, modulo 256, to predictions from the pixels left and above."""
    if filter_type == NONE:
        return residuals
    if filter_type == LEFT:
        return residuals.cumsum(axis=0, dtype=np.uint8)
    if filter_type == UP:
        return residuals + previous_scanline
    predictor = {AVERAGE: _average_predictor, PAETH: _paeth_predictor}[filter_type]
    channels = residuals.T.tolist()
    for samples, samples_above in zip(channels, previous_scanline.T.tolist()):
        left = corner = 0
        for column, up in enumerate(samples_above):
            left = samples[column] = (
                samples[column] + predictor(left, up, corner)
            ) % 256
            corner = up
    return np.array(channels, np.uint8).T


def _average_predictor(left: int, up: int, corner: int) -> int:
    return (left + up) // 2


def _paeth_predictor(left: int, up: int, corner: int) -> int:
    return min(
        left, up, corner, key=lambda neighbour: abs(left + up - corner - neighbour)
    )
