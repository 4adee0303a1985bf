"""Parse pcap and pcapng files into frames. Runs in executor tasks; the frames are then dissected in Spark."""

import struct
from collections.abc import Iterator
from typing import BinaryIO

from wirefold.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Microseconds since the epoch, original length, link type and captured bytes.
Frame = tuple[int | None, int, int, bytes]

# Maps each pcap magic number to its byte order and ticks per microsecond.
_PCAP_MAGICS = {
    b"\xa1\xb2\xc3\xd4": (">", 1),
    b"\xd4\xc3\xb2\xa1": ("<", 1),
    b"\xa1\xb2\x3c\x4d": (">", 1000),
    b"\x4d\x3c\xb2\xa1": ("<", 1000),
}
_SECTION_MAGIC = b"\x0a\x0d\x0d\x0a"
_BYTE_ORDER_MAGICS = {b"\x1a\x2b\x3c\x4d": ">", b"\x4d\x3c\x2b\x1a": "<"}
_SECTION_BLOCK = 0x0A0D0D0A
_INTERFACE_BLOCK = 1
_PACKET_BLOCK = 6
_MIN_BLOCK_BYTES = {_SECTION_BLOCK: 28, _INTERFACE_BLOCK: 20, _PACKET_BLOCK: 32}
_END_OPTION = 0
_RESOLUTION_OPTION = 9
_OFFSET_OPTION = 14
_MAX_LENGTH = 2**31 - 1
_END_OF_YEAR_9999 = 253_402_300_800_000_000


class _CorruptCaptureError(Exception):
    """Raised when a capture file is truncated or malformed and cannot be read any further."""


class CaptureReader:
    """Iterate over a capture file's frames. On corrupt data, stop without raising and update ``status``."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self._magic = stream.read(4)
        self._left = size - len(self._magic)
        formats = {_SECTION_MAGIC: "pcapng"} | dict.fromkeys(_PCAP_MAGICS, "pcap")
        self.file_format = formats.get(self._magic, "unknown")
        self.status = "unreadable" if self.file_format == "unknown" else "complete"

    def __iter__(self) -> Iterator[Frame]:
        try:
            if self.file_format == "pcap":
                yield from self._pcap_frames()
            elif self.file_format == "pcapng":
                yield from self._pcapng_frames()
        except _CorruptCaptureError:
            self.status = "damaged"

    def _take(self, num_bytes: int) -> bytes:
        if num_bytes > self._left:
            raise _CorruptCaptureError
        self._left -= num_bytes
        return self._stream.read(num_bytes)

    def _pcap_frames(self) -> Iterator[Frame]:
        byte_order, ticks_per_us = _PCAP_MAGICS[self._magic]
        # The upper 16 bits of the link type field hold frame check sequence (FCS) metadata.
        link_type = struct.unpack(byte_order + "16xI", self._take(20))[0] & 0xFFFF
        unpack_header = struct.Struct(byte_order + "IIII").unpack
        while self._left:
            seconds, fraction, cap_len, orig_len = unpack_header(self._take(16))
            if cap_len > _MAX_LENGTH or orig_len > _MAX_LENGTH:
                raise _CorruptCaptureError
            yield seconds * 1_000_000 + fraction // ticks_per_us, orig_len, link_type, self._take(
                cap_len
            )

    def _pcapng_blocks(self) -> Iterator[tuple[str, int, bytes]]:
        """Yield the byte order, type and body of each block."""
        header = self._magic + self._take(8)
        byte_order = None
        while header:
            if header.startswith(_SECTION_MAGIC):
                byte_order = _BYTE_ORDER_MAGICS.get(header[8:])
            if byte_order is None:
                raise _CorruptCaptureError
            block_type, size = struct.unpack_from(byte_order + "II", header)
            if size % 4 or size < _MIN_BLOCK_BYTES.get(block_type, len(header)):
                raise _CorruptCaptureError
            body_and_trailer = header[8:] + self._take(size - len(header))
            if body_and_trailer[-4:] != header[4:8]:
                raise _CorruptCaptureError
            yield byte_order, block_type, body_and_trailer[:-4]
            header = self._take(12) if self._left else b""

    def _pcapng_frames(self) -> Iterator[Frame]:
        interfaces = []
        for byte_order, block_type, body in self._pcapng_blocks():
            if block_type == _PACKET_BLOCK:
                interface_id, ts_high, ts_low, cap_len, orig_len = struct.unpack_from(
                    byte_order + "IIIII", body
                )
                if (
                    interface_id >= len(interfaces)
                    or 20 + cap_len > len(body)
                    or orig_len > _MAX_LENGTH
                ):
                    raise _CorruptCaptureError
                link_type, ticks_per_second, ts_offset = interfaces[interface_id]
                ts_us = (
                    ts_high << 32 | ts_low
                ) * 1_000_000 // ticks_per_second + ts_offset * 1_000_000
                yield (
                    ts_us if 0 <= ts_us < _END_OF_YEAR_9999 else None
                ), orig_len, link_type, body[20 : 20 + cap_len]
            elif block_type == _INTERFACE_BLOCK:
                interfaces.append(_parse_interface_block(byte_order, body))
            elif block_type == _SECTION_BLOCK:
                interfaces = []


def _parse_interface_block(byte_order: str, body: bytes) -> tuple[int, int, int]:
    """Return an interface's link type, timestamp ticks per second and timestamp offset in seconds."""
    ticks_per_second, ts_offset, pos = 1_000_000, 0, 8
    while pos + 4 <= len(body):
        code, size = struct.unpack_from(byte_order + "HH", body, pos)
        value = body[pos + 4 : pos + 4 + size]
        if code == _END_OPTION:
            break
        if code == _RESOLUTION_OPTION and value:
            ticks_per_second = (2 if value[0] & 0x80 else 10) ** (value[0] & 0x7F)
        elif code == _OFFSET_OPTION and len(value) == 8:
            (ts_offset,) = struct.unpack(byte_order + "q", value)
        pos += 4 + size + -size % 4
    return struct.unpack_from(byte_order + "H", body)[0], ticks_per_second, ts_offset
