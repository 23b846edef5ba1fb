"""Builders for small test tables and image files. All ids, names and images are synthetic."""

import struct
import zipfile
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scanledger.plans.site import Site
from scanledger.schemas import TABLES
from scanledger.sources.catalog import Catalog
from scanledger.sources.downloads import DownloadTree

PAST_TIMESTAMP = datetime(2024, 1, 1)
NOW = datetime(2024, 7, 1)
LATER = datetime(2024, 7, 2)
STATUS_MATCH = 0xFF00

EXPLICIT = b"1.2.840.10008.1.2.1"
IMPLICIT = b"1.2.840.10008.1.2"
BIG_ENDIAN = b"1.2.840.10008.1.2.2"
UNDEFINED_LENGTH = 0xFFFFFFFF


def make_arrow_table(table_name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLES[table_name]))


def make_df(spark, table_name, *records):
    """Build a DataFrame with the table's declared schema; columns missing from a record are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLES[table_name]
    )


def write_export(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_seeded_catalog(spark, folder, **tables):
    return Catalog(
        spark, f"{folder}/catalog", seed=write_export(f"{folder}/seed", **tables)
    )


def make_site(folder, catalog):
    folders = [f"{folder}/{name}" for name in ("archives", "inventory", "state")]
    return Site(catalog, DownloadTree(f"{folder}/downloads"), *folders)


def patient(patient_id, **columns):
    return {
        "patient_id": patient_id,
        "date_created": PAST_TIMESTAMP,
        "date_modified": PAST_TIMESTAMP,
        **columns,
    }


def study(uid, patient_id, **columns):
    return {**patient(patient_id), "studyinstanceuid": uid, "studyid": uid, **columns}


def series(number, study_uid, **columns):
    keys = {
        "series_id": number,
        "seriesinstanceuid": f"s{number}",
        "studyinstanceuid": study_uid,
        "studyid": study_uid,
    }
    return {
        **keys,
        "date_created": PAST_TIMESTAMP,
        "date_modified": PAST_TIMESTAMP,
        **columns,
    }


def response(seq, level, query_key=None, status=STATUS_MATCH, run_id=1, **tags):
    request = {"run_id": run_id, "level": level, "query_key": query_key}
    return {
        "seq": seq,
        **request,
        "status": status,
        "tags": tags,
        "received_at": PAST_TIMESTAMP,
    }


def attempt(seq, uid, outcome, **columns):
    return {
        "seq": seq,
        "seriesinstanceuid": uid,
        "worker": "w1",
        "started_at": PAST_TIMESTAMP,
        "outcome": outcome,
        **columns,
    }


def event(seq, uid, status, ts=PAST_TIMESTAMP):
    return {"seq": seq, "seriesinstanceuid": uid, "status": status, "ts": ts}


def stored(path, **columns):
    """Build a download tree row; a trailing '/' in the path marks a directory."""
    return {
        "path": path.rstrip("/"),
        "is_dir": path.endswith("/"),
        "length": 0,
        "modified_at": PAST_TIMESTAMP,
        **columns,
    }


def make_received_record(path, content, at=PAST_TIMESTAMP):
    return {"path": path, "content": content, "received_at": at}


def encode_element(tag, form, value, explicit=True, length=None):
    value += (b"\0" if form == b"UI" else b" ") * (len(value) % 2)
    tag_bytes = struct.pack("<HH", tag >> 16, tag & 0xFFFF)
    length = len(value) if length is None else length
    if not explicit:
        return tag_bytes + struct.pack("<I", length) + value
    is_long_vr = form in (b"OB", b"OW", b"SQ", b"UN", b"UT")
    return (
        tag_bytes + form + struct.pack("<2xI" if is_long_vr else "<H", length) + value
    )


def encode_undefined_length_sequence(tag, content, explicit=True, form=b"SQ"):
    """Encode a single-item DICOM sequence in which both the sequence and the item have undefined length."""
    item = encode_element(
        0xFFFEE000, b"", content, False, UNDEFINED_LENGTH
    ) + encode_element(0xFFFEE00D, b"", b"", False)
    return encode_element(
        tag,
        form,
        item + encode_element(0xFFFEE0DD, b"", b"", False),
        explicit,
        UNDEFINED_LENGTH,
    )


def make_dicom_bytes(
    patient_id="P",
    description="Scan",
    uid="s1",
    instance="i1",
    frames=None,
    syntax=EXPLICIT,
    utf8=True,
    extra=b"",
    pixels=b"px",
):
    """Build a DICOM file as bytes. Tags set to None are omitted; `extra` is inserted before the patient id."""
    explicit = syntax != IMPLICIT

    def encode_text(tag, form, value):
        return (
            b""
            if value is None
            else encode_element(
                tag, form, value.encode("utf-8" if utf8 else "latin-1"), explicit
            )
        )

    return b"".join(
        [
            bytes(128) + b"DICM" + encode_element(0x00020010, b"UI", syntax),
            encode_text(0x00080005, b"CS", "ISO_IR 192" if utf8 else None),
            encode_text(0x00080018, b"UI", instance),
            encode_text(0x0008103E, b"LO", description),
            extra,
            encode_text(0x00100020, b"LO", patient_id),
            encode_text(0x0020000E, b"UI", uid),
            encode_text(0x00280008, b"IS", frames),
            encode_element(0x7FE00010, b"OW", pixels, explicit),
        ]
    )


def write_tree(root, files):
    Path(root).mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        Path(root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, path).write_bytes(content)
    return str(root)


def read_tree(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def read_zip_members(path):
    with zipfile.ZipFile(path) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def rows(df, *columns):
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*columns or "*").collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_sql(export_folder, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{export_folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, ignoring row order. Doubles are compared to ten significant digits."""

    def to_row_multiset(table):
        records = zip(*[column.to_pylist() for column in table.columns])
        return Counter(
            tuple(
                f"{value:.10g}" if isinstance(value, float) else value for value in row
            )
            for row in records
        )

    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    unexpected = to_row_multiset(actual) - to_row_multiset(expected)
    missing = to_row_multiset(expected) - to_row_multiset(actual)
    assert (sorted(unexpected, key=str)[:3], sorted(missing, key=str)[:3]) == ([], [])
