"""The format of a picture file, told by its bytes, and whether the file is whole.

Decoders accept many files that were cut short and fill the rest with grey, so the
end of a file is looked for in its structure.
"""

from __future__ import annotations


def _png_ends(data: bytes) -> bool:
    at = 8
    while at + 12 <= len(data):
        if data[at + 4:at + 8] == b"IEND":
            return True
        at += 12 + int.from_bytes(data[at:at + 4], "big")
    return False


def _jpeg_ends(data: bytes) -> bool:
    at = 2
    while at + 4 <= len(data) and data[at] == 0xFF:
        if data[at + 1] == 0xDA:
            # In the scans that follow, this pair of bytes stands for nothing but the end.
            return data.find(b"\xff\xd9", at) >= 0
        at += 1 if data[at + 1] == 0xFF else 2 + int.from_bytes(data[at + 2:at + 4], "big")
    return False


def _gif_ends(data: bytes) -> bool:
    def colours(flags: int) -> int:
        return 3 << (flags & 7) + 1 if flags & 0x80 else 0

    at = 13 + colours(data[10]) if len(data) > 13 else len(data)
    while at + 10 < len(data) and data[at] in b"!,":
        at += 2 if data[at] == ord("!") else 11 + colours(data[at + 9])
        while at < len(data) and data[at]:
            at += data[at] + 1
        at += 1
    return data[at:at + 1] == b";"


def _bmp_ends(data: bytes) -> bool:
    def number(at: int, size: int = 4) -> int:
        return int.from_bytes(data[at:at + size], "little", signed=size == 4)

    if number(14) < 40:
        return 26 < number(2) <= len(data)
    packed = number(30) in (1, 2)
    pixels = number(34) if packed else (number(18) * number(28, 2) + 31) // 32 * 4 * abs(number(22))
    return len(data) > 54 and number(10) + pixels <= len(data)


# First bytes of each format.
FORMATS = {"png": (b"\x89PNG\r\n\x1a\n", _png_ends), "jpeg": (b"\xff\xd8\xff", _jpeg_ends),
           "gif": (b"GIF8", _gif_ends), "bmp": (b"BM", _bmp_ends)}


def whole_format(data: bytes | None) -> str | None:
    """``png``, ``jpeg``, ``gif`` or ``bmp``; None for anything else and for files without their end."""
    for name, (start, ends) in FORMATS.items():
        if data and data.startswith(start):
            return name if ends(data) else None
    return None
