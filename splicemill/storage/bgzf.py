"""Block gzip (BGZF), as written by ``bgzip`` and defined in section 4.1 of the SAM specification.

A file is a series of small gzip members whose headers can be found from any offset. Standard gzip
tools read it as one stream, while tasks can write, locate and decompress blocks independently.
"""

import re
import struct
import zlib
from collections.abc import Iterator

from splicemill.storage.ranges import MAX_MATCH_BYTES, BufferedRangeReader

# Maximum uncompressed bytes per block, so that even incompressible data fits in 64 KiB.
BLOCK_BYTES = 0xFF00
COMPRESSION_LEVEL = 6

# Gzip header with the "BC" extra field. It is followed by the block size minus one.
_HEADER = bytes.fromhex("1f8b 0804 00000000 00ff 0600 4243 0200")
_HEADER_PATTERN = re.compile(rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00", re.DOTALL)
_SIZE = struct.Struct("<H")
_TRAILER = struct.Struct("<II")


def block(data: bytes) -> bytes:
    """Compress at most ``BLOCK_BYTES`` into one block."""
    body = zlib.compress(data, COMPRESSION_LEVEL, -zlib.MAX_WBITS) + _TRAILER.pack(
        zlib.crc32(data), len(data)
    )
    return _HEADER + _SIZE.pack(len(_HEADER) + _SIZE.size + len(body) - 1) + body


# An empty block is the end-of-file marker, which shows that the file is not truncated.
EOF_BLOCK = block(b"")


def compress(data: bytes) -> bytes:
    """Compress data of any length into a sequence of blocks."""
    return b"".join(
        block(data[offset : offset + BLOCK_BYTES])
        for offset in range(0, len(data), BLOCK_BYTES)
    )


def inflate_from(
    file: BufferedRangeReader, start: int, stop: int
) -> Iterator[tuple[bytes, bool]]:
    """Decompress from a split's first block onward, yielding ``(chunk, in_split)`` pairs.

    A split owns the blocks that start within it. A regular gzip member cannot be located from the
    middle of a file, so it belongs to the same split as the preceding block, or to the first split.
    """
    offset = start and _find_next_block(file, start, stop)
    in_split = True
    if offset >= stop:
        return
    while offset < file.size:
        chunks = file.inflate(offset)
        if offset >= stop and _HEADER_PATTERN.match(file.read(offset, MAX_MATCH_BYTES)):
            # The next split would skip its first block if it were corrupt, so validate it here.
            chunks, in_split = list(chunks), False
        for chunk, offset in chunks:
            yield chunk, in_split


def _find_next_block(file: BufferedRangeReader, start: int, stop: int) -> int:
    """Find the next block offset, verifying checksums as compressed data can resemble a header."""
    while (start := file.find(_HEADER_PATTERN, start, stop)) < stop:
        try:
            for _ in file.inflate(start):
                pass
            return start
        except zlib.error:
            start += 1
    return stop
