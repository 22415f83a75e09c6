"""Binary format of token records and their index entries. All numbers are little-endian.

    record:  payload length (8) | length checksum (4) | payload | payload checksum (4)
    payload: bytes per token id (1) | doc_id present flag (1) | doc_id (8) | token ids
    index:   per record, offset (8) | length (8) | token count (8)

Checksums are masked CRC-32 values (rotated, then offset by a constant), because a plain CRC is weak
on data with embedded CRCs. Token ids take two bytes if all ids in the record fit, otherwise four.
"""

import struct
import zlib

import numpy as np

INDEX_ENTRY = np.dtype([("offset", "<i8"), ("length", "<i8"), ("n_tokens", "<i8")])

# Rotation and additive constant of the standard CRC mask.
_MASK_ROTATION, _MASK_DELTA = 15, 0xA282EAD8
_PAYLOAD_HEADER = struct.Struct("<B?q")


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def pack_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one token sequence as a framed record."""
    bytes_per_id = 2 if ids.max(initial=0) < 1 << 16 else 4
    header = _PAYLOAD_HEADER.pack(bytes_per_id, doc_id is not None, doc_id or 0)
    payload = header + ids.astype(f"<u{bytes_per_id}").tobytes()
    length = len(payload).to_bytes(8, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unpack_record(record: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """Validate exactly one framed record and return its ``doc_id`` and token ids."""
    length, payload = record[:8], record[12:-4]
    if record[8:12] != masked_checksum(length) or int.from_bytes(
        length, "little"
    ) != len(payload):
        raise CorruptRecordError("the length is damaged")
    if record[-4:] != masked_checksum(payload):
        raise CorruptRecordError("the payload is damaged")
    bytes_per_id, has_doc_id, doc_id = _PAYLOAD_HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEADER.size)
    return doc_id if has_doc_id else None, ids


def masked_checksum(data: bytes | memoryview) -> bytes:
    """Return the masked CRC-32 of ``data`` as four bytes."""
    crc = zlib.crc32(data)
    rotated = crc >> _MASK_ROTATION | crc << 32 - _MASK_ROTATION
    return ((rotated + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(4, "little")
