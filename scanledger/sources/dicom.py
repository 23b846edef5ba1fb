"""Minimal DICOM parser (PS3.5 and PS3.10) for the header tags that the jobs need.

Only little-endian files are supported. The length of the pixel data can be read, but it is never decoded.
"""

import struct
from collections.abc import Collection
from typing import Any, BinaryIO

# Tags are encoded as group << 16 | element.
HEADER_TAGS = {
    0x0010_0020: "patient_id",
    0x0008_103E: "seriesdescription",
    0x0020_000E: "seriesinstanceuid",
    0x0008_0018: "sopinstanceuid",
    0x0020_0013: "instance_number",
    0x0028_0008: "number_of_frames",
}
DIMENSION_TAGS = {
    0x0028_0002: "samples",
    0x0028_0010: "rows",
    0x0028_0011: "columns",
    0x0028_0100: "bits",
}
META_GROUP = 0x0002
TRANSFER_SYNTAX_TAG = 0x0002_0010
CHARACTER_SET_TAG = 0x0008_0005
PIXEL_DATA_TAG = 0x7FE0_0010
ITEM_GROUP = 0xFFFE
ITEM_TAG = 0xFFFE_E000
ITEM_END, SEQUENCE_END = DELIMITERS = (0xFFFE_E00D, 0xFFFE_E0DD)

PREAMBLE_BYTES = 128
UNDEFINED_LENGTH = 0xFFFF_FFFF

# Transfer syntaxes. All but the first use an explicit value representation (VR). The compressed ones are
# RLE, JPEG, JPEG-LS and JPEG 2000.
IMPLICIT_SYNTAX = "1.2.840.10008.1.2"
UNCOMPRESSED_SYNTAXES = (IMPLICIT_SYNTAX, "1.2.840.10008.1.2.1")
COMPRESSED_SYNTAXES = (
    "1.2.840.10008.1.2.5",
    *(f"1.2.840.10008.1.2.4.{n}" for n in (50, 51, 57, 70, 80, 81, 90, 91)),
)

# VRs that are followed by two reserved bytes and a four-byte length.
LONG_FORM_VRS = frozenset(b"OB OD OF OL OV OW SQ SV UC UN UR UT UV".split())

_EXTRACTED_TAGS = frozenset(
    {*HEADER_TAGS, *DIMENSION_TAGS, TRANSFER_SYNTAX_TAG, CHARACTER_SET_TAG}
)


class UnreadableHeaderError(ValueError):
    """The file is not DICOM, uses an unsupported transfer syntax, or is truncated before its pixel data."""


def read_tags(
    stream: BinaryIO, size: int, syntaxes: Collection[str] = UNCOMPRESSED_SYNTAXES
) -> dict[str, str]:
    """Read the top-level `HEADER_TAGS` present in a file of `size` bytes, as strings without trailing padding."""
    return _decode_tags(_read_header(stream, size, syntaxes)[1])


def measure_pixels(
    stream: BinaryIO, size: int, syntaxes: Collection[str]
) -> dict[str, Any]:
    """Return the header tags, well-formed `DIMENSION_TAGS`, `transfer_syntax`, `has_pixels` and `pixel_bytes`.

    `pixel_bytes` is None if the pixel data is missing or truncated.
    """
    syntax, values = _read_header(stream, size, syntaxes)
    dimensions = {
        name: values[tag]
        for tag, name in DIMENSION_TAGS.items()
        if len(values.get(tag, b"")) == 2
    }
    return {
        **_decode_tags(values),
        **{
            name: int.from_bytes(raw_value, "little")
            for name, raw_value in dimensions.items()
        },
        "transfer_syntax": syntax,
        "has_pixels": stream.tell() < size,
        "pixel_bytes": _read_pixel_data_length(
            stream, size, explicit=syntax != IMPLICIT_SYNTAX
        ),
    }


def _read_header(
    stream: BinaryIO, size: int, syntaxes: Collection[str]
) -> tuple[str, dict[int, bytes]]:
    """Return the transfer syntax and extracted tag values, leaving the stream at the pixel data or EOF."""
    if stream.read(PREAMBLE_BYTES + 4)[PREAMBLE_BYTES:] != b"DICM":
        raise UnreadableHeaderError("not a DICOM file")
    try:
        file_meta = _read_elements(stream, size, explicit=True, only_group=META_GROUP)
        syntax = _get_unpadded_value(file_meta, TRANSFER_SYNTAX_TAG).decode("latin-1")
        if syntax not in syntaxes:
            raise UnreadableHeaderError("unsupported transfer syntax")
        return syntax, _read_elements(stream, size, explicit=syntax != IMPLICIT_SYNTAX)
    except struct.error:
        raise UnreadableHeaderError("cut off inside an element") from None


def _get_unpadded_value(values: dict[int, bytes], tag: int) -> bytes:
    return values.get(tag, b"").rstrip(b" \0")


def _decode_tags(values: dict[int, bytes]) -> dict[str, str]:
    encoding = (
        "utf-8"
        if _get_unpadded_value(values, CHARACTER_SET_TAG) == b"ISO_IR 192"
        else "latin-1"
    )
    return {
        name: _get_unpadded_value(values, tag).decode(encoding, "replace")
        for tag, name in HEADER_TAGS.items()
        if tag in values
    }


def _read_pixel_data_length(stream: BinaryIO, size: int, explicit: bool) -> int | None:
    """Return the current element's value length or total fragment length, or None if it is incomplete."""
    offset = stream.tell()
    try:
        _, length, header_size = _parse_element_header(stream.read(12), explicit)
        offset += header_size
        if length != UNDEFINED_LENGTH:
            return length if offset + length <= size else None
        item_lengths = []
        while True:
            stream.seek(min(offset, size))
            group, element, length = struct.unpack("<HHI", stream.read(8))
            if group << 16 | element != ITEM_TAG:
                # The first item is the Basic Offset Table, not a fragment.
                return (
                    sum(item_lengths[1:])
                    if group << 16 | element == SEQUENCE_END
                    else None
                )
            item_lengths.append(length)
            offset += 8 + length
    except struct.error:
        return None


def _parse_element_header(
    header: bytes, explicit: bool
) -> tuple[bytes | None, int, int]:
    """Return an element's VR, value length and header size in bytes."""
    vr = header[4:6] if explicit else None
    header_format = "<4xI" if vr is None else "<8xI" if vr in LONG_FORM_VRS else "<6xH"
    return (
        vr,
        struct.unpack_from(header_format, header)[0],
        struct.calcsize(header_format),
    )


def _read_elements(
    stream: BinaryIO, size: int, explicit: bool, only_group: int | None = None
) -> dict[int, bytes]:
    """Parse elements up to the pixel data, EOF or the end of `only_group`.

    Defined-length values are skipped unless they are extracted. Undefined-length sequences and items must be
    traversed to find their end; `encoding_stack` holds the VR encoding to restore at each delimiter.
    """
    values: dict[int, bytes] = {}
    encoding_stack: list[bool] = []
    offset = stream.tell()
    while offset < size or encoding_stack:
        stream.seek(offset)
        header = stream.read(12)
        group, element = struct.unpack_from("<HH", header)
        tag = group << 16 | element
        if not encoding_stack and (
            tag == PIXEL_DATA_TAG or only_group not in (None, group)
        ):
            break

        vr, length, header_size = _parse_element_header(
            header, explicit and group != ITEM_GROUP
        )
        offset += header_size

        if tag in DELIMITERS and encoding_stack:
            explicit = encoding_stack.pop()
        elif length == UNDEFINED_LENGTH:
            encoding_stack.append(explicit)
            explicit = explicit and vr != b"UN"
        elif offset + length > size:
            raise UnreadableHeaderError("cut off inside an element")
        else:
            if tag in _EXTRACTED_TAGS and not encoding_stack:
                stream.seek(offset)
                values[tag] = stream.read(length)
            offset += length
    stream.seek(offset)
    return values
