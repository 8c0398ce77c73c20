"""Avro bodies decoded value by value in plain Python, to compare the library with."""

import struct as _struct

HEADER_BYTES = 5


class _Malformed(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    raw = 0
    for i in range(10):
        if pos + i >= len(buf):
            raise _Malformed("ends early")
        b = buf[pos + i]
        raw |= (b & 0x7F) << (7 * i)
        if b < 0x80:
            raw &= (1 << 64) - 1
            value = (raw >> 1) ^ -(raw & 1)
            return value, pos + i + 1
    raise _Malformed("varint longer than 10 bytes")


def _read(kind: str, buf: bytes, pos: int):
    if kind in ("long", "int"):
        return _read_long(buf, pos)
    if kind == "double":
        if pos + 8 > len(buf):
            raise _Malformed("ends early")
        return _struct.unpack_from("<d", buf, pos)[0], pos + 8
    if kind == "boolean":
        if pos >= len(buf):
            raise _Malformed("ends early")
        return buf[pos] == 1, pos + 1
    if kind == "string":
        n, pos = _read_long(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise _Malformed("bad string length")
        try:
            return buf[pos:pos + n].decode("utf-8"), pos + n
        except UnicodeDecodeError as exc:
            raise _Malformed("invalid UTF-8") from exc
    raise ValueError(kind)


def decode_value(buf: bytes | None, layout, start: int = HEADER_BYTES) -> tuple:
    """Field values of one value plus the end position (None when malformed)."""
    values: list = [None] * len(layout)
    if buf is None:
        return (*values, None)
    pos = start
    try:
        for i, (_, kind) in enumerate(layout):
            if kind.startswith("?"):
                branch, pos = _read_long(buf, pos)
                if branch == 0:
                    continue
                if branch != 1:
                    raise _Malformed("bad union index")
                kind = kind[1:]
            values[i], pos = _read(kind, buf, pos)
    except _Malformed:
        return (*values, None)
    return (*values, pos)
