"""Pixel data validation tests using synthetic DICOM images, most of them deliberately corrupted."""

import struct

from scanledger.plans.validate import check_pixel_data
from scanledger.sources.tables import Table
from scanledger.sources.trees import ACCEPT_COMPRESSED_KEY, read_headers
from tests import builders as b
from tests.builders import encode_element, rows

JPEG_TRANSFER_SYNTAX = b"1.2.840.10008.1.2.4.50"
PIXEL_DATA_TAG = 0x7FE00010
SEQUENCE_DELIMITER = encode_element(0xFFFEE0DD, b"", b"", False)


def encode_dimensions(*dimensions, explicit=True):
    """Encode the SamplesPerPixel, Rows, Columns and BitsAllocated elements, in that order."""
    tags = (0x00280002, 0x00280010, 0x00280011, 0x00280100)
    values = [
        dim if isinstance(dim, bytes) else struct.pack("<H", dim) for dim in dimensions
    ]
    return b"".join(
        encode_element(tag, b"US", value, explicit) for tag, value in zip(tags, values)
    )


def make_dicom_header(**tags):
    return b.make_dicom_bytes(pixels=b"", **tags).removesuffix(
        encode_element(PIXEL_DATA_TAG, b"OW", b"")
    )


def make_compressed_dicom(*items):
    encoded_items = b"".join(
        encode_element(0xFFFEE000, b"", item, False) for item in items
    )
    return make_dicom_header(
        syntax=JPEG_TRANSFER_SYNTAX, extra=encode_dimensions(1, 64, 64, 16)
    ) + encode_element(PIXEL_DATA_TAG, b"OB", encoded_items, length=b.UNDEFINED_LENGTH)


def test_check_pixel_data_assigns_first_matching_state(spark, tmp_path):
    square_dims = encode_dimensions(1, 2, 2, 16)
    implicit_dims = encode_dimensions(1, 32, 1, 8, explicit=False)
    cases = {
        "exact": (
            b.make_dicom_bytes(extra=square_dims, frames="2", pixels=bytes(16))
            + b"padding",
            "whole",
            16,
        ),
        "a frame short": (
            b.make_dicom_bytes(extra=square_dims, frames="3", pixels=bytes(16)),
            "short",
            16,
        ),
        "implicit": (
            b.make_dicom_bytes(
                syntax=b.IMPLICIT, extra=implicit_dims, pixels=bytes(30)
            ),
            "short",
            30,
        ),
        "malformed": (
            b.make_dicom_bytes(extra=encode_dimensions(b"", b"1234", 2, 8), frames="x"),
            "whole",
            2,
        ),
        "enormous": (
            b.make_dicom_bytes(
                extra=encode_dimensions(*[65535] * 4), frames="2147483647"
            ),
            "short",
            2,
        ),
        "cut value": (b.make_dicom_bytes()[:-1], "cut", None),
        "cut head": (b.make_dicom_bytes()[:-8], "cut", None),
        "only an icon": (
            make_dicom_header(
                extra=b.encode_undefined_length_sequence(
                    0x00880200, encode_element(PIXEL_DATA_TAG, b"OW", b"px")
                )
            ),
            "no_pixels",
            None,
        ),
        "fragments": (
            make_compressed_dicom(bytes(4), b"ab", b"cdef") + SEQUENCE_DELIMITER,
            "whole",
            6,
        ),
        "half a delimiter": (
            make_compressed_dicom(b"", b"ab") + SEQUENCE_DELIMITER[:-1],
            "cut",
            None,
        ),
        "a false delimiter": (
            make_compressed_dicom(b"", b"ab" + SEQUENCE_DELIMITER),
            "cut",
            None,
        ),
        "big-endian": (b.make_dicom_bytes(syntax=b.BIG_ENDIAN), "unreadable", None),
        "_sub/.empty": (b"", "unreadable", None),
    }
    root = b.write_tree(
        tmp_path / "tree", {path: content for path, (content, *_) in cases.items()}
    )
    expected = sorted((path, state, size) for path, (_, state, size) in cases.items())
    assert (
        rows(
            check_pixel_data(spark, root, f"{tmp_path}/report"),
            "path",
            "state",
            "pixel_bytes",
        )
        == expected
    )
    report_rows = rows(
        Table(spark, f"{tmp_path}/report").read(), "path", "state", "pixel_bytes"
    )
    assert report_rows == [row for row in expected if row[1] != "whole"]


def test_compressed_headers_are_read_only_when_enabled(spark):
    enabled_session = spark.newSession()
    enabled_session.conf.set(ACCEPT_COMPRESSED_KEY, "true")
    for session, expected in (
        (spark, (None, "unsupported transfer syntax")),
        (enabled_session, ("P", None)),
    ):
        inbox_df = b.make_df(
            session,
            "inbox_files",
            b.make_received_record(
                "a", make_compressed_dicom(b"", b"ab") + SEQUENCE_DELIMITER
            ),
        )
        assert rows(read_headers(inbox_df), "patient_id", "error") == [expected]
