"""Reader for multi-member gzip files. Members decompress independently, so reading can resume after a corrupt one."""

import io
import zlib
from typing import BinaryIO

# Magic bytes at the start of every gzip member.
MAGIC = b"\x1f\x8b\x08"

_CHUNK_BYTES = 32 << 10
_GZIP_WINDOW = zlib.MAX_WBITS | 16


class GzipMembers(io.RawIOBase):
    """Stream of decompressed bytes, starting at the file's current position.

    Reading raises `zlib.error` on a corrupt or truncated member.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._member_start = file.tell()
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            compressed = self._pending() or self._file.read(_CHUNK_BYTES)
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._inflater.eof:
                if self._file.tell() > self._member_start:
                    raise zlib.error("the last member is cut short")
                return 0

    def skip_damage(self) -> None:
        """Seek to the next possible member header, or to EOF if there is none."""
        self._file.seek(self._member_start + 1)
        window = b""
        while chunk := self._file.read(_CHUNK_BYTES):
            window = window[1 - len(MAGIC) :] + chunk
            if MAGIC in window:
                self._file.seek(window.index(MAGIC) - len(window), io.SEEK_CUR)
                return

    def _pending(self) -> bytes:
        """Return the bytes read but not yet decompressed, starting the next member if the current one has ended."""
        if not self._inflater.eof:
            return self._inflater.unconsumed_tail
        remaining, self._inflater = self._inflater.unused_data, zlib.decompressobj(
            _GZIP_WINDOW
        )
        self._member_start = self._file.tell() - len(remaining)
        return remaining
