"""A plain codec for Avro binary records, one record at a time, to compare the batch codec with.

Supported field types: string, double, boolean, int, long.  Integers are
zig-zag variable-length; a string is its UTF-8 byte length followed by the
bytes; a double is 8 bytes IEEE-754 little-endian; a boolean is one byte.
"""

from __future__ import annotations

import math
import struct

#: Canonical quiet NaN, little-endian.
NAN_LE = bytes.fromhex("000000000000f87f")
_DOUBLE = "<d"


class BodyError(ValueError):
    """The bytes are not one record of the declared fields."""


class TrailingBytes(ValueError):
    """A complete record is followed by extra bytes."""


def zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while z > 0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    z = 0
    while True:
        if pos >= len(buf):
            raise BodyError("cut short inside an integer")
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise BodyError("integer longer than ten bytes")
    return (z >> 1) ^ -(z & 1), pos


def encode_record(values, fields: list[tuple[str, str]]) -> bytes:
    parts = []
    for v, (_, kind) in zip(values, fields):
        if kind == "string":
            raw = v.encode("utf-8")
            parts.append(zigzag_varint(len(raw)))
            parts.append(raw)
        elif kind == "double":
            parts.append(NAN_LE if math.isnan(v) else struct.pack(_DOUBLE, v))
        elif kind == "boolean":
            parts.append(b"\x01" if v else b"\x00")
        elif kind == "int":
            if not -(1 << 31) <= v < (1 << 31):
                raise OverflowError(f"{v} does not fit a 32-bit int")
            parts.append(zigzag_varint(int(v)))
        elif kind == "long":
            parts.append(zigzag_varint(int(v)))
        else:
            raise TypeError(kind)
    return b"".join(parts)


def decode_record(buf: bytes, fields: list[tuple[str, str]]) -> list:
    """Decode exactly one record; raise BodyError or TrailingBytes otherwise."""
    pos = 0
    out = []
    for _, kind in fields:
        if kind == "string":
            n, pos = read_varint(buf, pos)
            if n < 0 or pos + n > len(buf):
                raise BodyError("string length outside the body")
            try:
                out.append(buf[pos : pos + n].decode("utf-8"))
            except UnicodeDecodeError as e:
                raise BodyError("string is not UTF-8") from e
            pos += n
        elif kind == "double":
            if pos + 8 > len(buf):
                raise BodyError("cut short inside a double")
            out.append(struct.unpack_from(_DOUBLE, buf, pos)[0])
            pos += 8
        elif kind == "boolean":
            if pos >= len(buf) or buf[pos] > 1:
                raise BodyError("not a boolean byte")
            out.append(buf[pos] == 1)
            pos += 1
        elif kind in ("int", "long"):
            n, pos = read_varint(buf, pos)
            if kind == "int" and not -(1 << 31) <= n < (1 << 31):
                raise BodyError("int out of range")
            out.append(n)
        else:
            raise TypeError(kind)
    if pos != len(buf):
        raise TrailingBytes(f"{len(buf) - pos} bytes after the record")
    return out
