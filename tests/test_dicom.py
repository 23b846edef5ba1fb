"""Tests for the DICOM header reader on synthetic files, including deliberately corrupted ones."""

import io
from contextlib import suppress

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scanledger.sources.dicom import UnreadableHeaderError, read_tags
from tests.builders import (
    BIG_ENDIAN,
    EXPLICIT,
    IMPLICIT,
    encode_element,
    make_dicom_bytes,
    encode_undefined_length_sequence,
)

TAGS = {
    "patient_id": "P",
    "seriesdescription": "Scan",
    "seriesinstanceuid": "s1",
    "sopinstanceuid": "i1",
}


def parse_tags(content):
    return read_tags(io.BytesIO(content), len(content))


@pytest.mark.parametrize("syntax", [EXPLICIT, IMPLICIT])
def test_reads_only_top_level_elements(syntax):
    explicit = syntax == EXPLICIT
    decoy = encode_element(0x0008103E, b"LO", b"DECOY", explicit) + encode_element(
        0x7FE00010, b"OW", b"icon", explicit
    )
    nested_sequence = encode_undefined_length_sequence(
        0x00081140,
        encode_undefined_length_sequence(0x00081199, decoy, explicit) + decoy,
        explicit,
    )
    binary_element = encode_element(0x00091000, b"OB", decoy * 5000, explicit)
    assert (
        parse_tags(
            make_dicom_bytes(syntax=syntax, extra=nested_sequence + binary_element)
        )
        == TAGS
    )


def test_undefined_length_un_element_is_parsed_as_implicit_vr():
    un_sequence = encode_undefined_length_sequence(
        0x00091000,
        encode_element(0x0008103E, b"", b"DECOY", explicit=False),
        form=b"UN",
    )
    assert parse_tags(make_dicom_bytes(extra=un_sequence)) == TAGS


def test_distinguishes_missing_empty_and_padded_values():
    tags = parse_tags(
        make_dicom_bytes(patient_id=" P  ", description="", instance=None)
    )
    assert tags == {
        "patient_id": " P",
        "seriesdescription": "",
        "seriesinstanceuid": "s1",
    }


@pytest.mark.parametrize("utf8", [True, False])
def test_decodes_text_using_file_character_set(utf8):
    assert (
        parse_tags(make_dicom_bytes(description="Cráneo", utf8=utf8))[
            "seriesdescription"
        ]
        == "Cráneo"
    )


def test_invalid_utf8_is_replaced():
    assert (
        parse_tags(make_dicom_bytes(description="aXYb").replace(b"XY", b"\xff\xfe"))[
            "seriesdescription"
        ]
        == "a��b"
    )


def test_truncation_raises_only_before_pixel_data():
    content = make_dicom_bytes(pixels=bytes(100))
    pixel_data_offset = content.index(b"\xe0\x7f\x10\x00")
    for end in (pixel_data_offset, pixel_data_offset + 4, pixel_data_offset + 50):
        assert parse_tags(content[:end]) == TAGS
    for end in (pixel_data_offset - 1, pixel_data_offset + 2):
        with pytest.raises(UnreadableHeaderError):
            parse_tags(content[:end])


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"plain text" * 30,
        bytes(128) + b"DICM",
        make_dicom_bytes(syntax=BIG_ENDIAN),
        make_dicom_bytes(extra=encode_undefined_length_sequence(0x00081140, b"")[:-8]),
    ],
    ids=["empty", "text", "no syntax", "big-endian", "unclosed sequence"],
)
def test_rejects_malformed_or_unsupported_files(content):
    with pytest.raises(UnreadableHeaderError):
        parse_tags(content)


@given(st.integers(132, 300), st.binary(max_size=40))
def test_corruption_raises_only_unreadable_header_error(position, noise):
    content = make_dicom_bytes(
        extra=encode_undefined_length_sequence(
            0x00081140, encode_element(0x00100020, b"LO", b"DECOY")
        )
    )
    with suppress(UnreadableHeaderError):
        parse_tags(content[:position] + noise + content[position + len(noise) :])
