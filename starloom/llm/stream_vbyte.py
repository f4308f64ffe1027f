"""Stream VByte codec: encodes each uint32 in one to four bytes, with the lengths stored in a separate stream.

See Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression", 2018. Each control byte stores the
byte lengths of four integers as 2-bit codes (length - 1), least significant bits first. Data bytes are little-endian.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup table mapping each control byte to a mask of the stored bytes in its group of four integers (16 bytes).
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4)).reshape(
        -1, 4
    )
    length_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return control, groups.view(np.uint8)[_STORED_BYTE_MASKS.take(control, axis=0)]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` integers, using a lookup table of byte positions to avoid branching per value."""
    groups = np.zeros((len(control), 16), np.uint8)
    groups[_STORED_BYTE_MASKS.take(control, axis=0)] = data
    return groups.view("<u4").ravel()[:count]
