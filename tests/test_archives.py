import io
import os
import random
import zipfile

import pytest

from scanledger.plans.archive import archive_patients
from scanledger.sources.downloads import DownloadTree
from tests import builders as b
from tests.builders import read_zip_members, read_tree, rows, write_tree

FILES = {"A/Scan/1.dcm": b"one", "A/é [x]/.notes": b"", "AB/Scan/2.dcm": b"two"}


@pytest.fixture
def run_archive(spark, tmp_path):
    patient_ids = ["A", "EMPTY", "ABSENT", "L" * 250]
    catalog = b.make_seeded_catalog(
        spark,
        tmp_path,
        patients=[b.patient(key) for key in patient_ids],
        studies=[b.study(key, key) for key in patient_ids],
        series=[
            b.series(series_id, key, download_status="complete")
            for series_id, key in enumerate(patient_ids)
        ],
    )
    root = write_tree(tmp_path / "tree", FILES)
    for folder in ("EMPTY", patient_ids[-1]):
        (tmp_path / "tree" / folder).mkdir()
    tree = DownloadTree(root)
    return lambda **options: archive_patients(
        catalog, tree, f"{tmp_path}/zips", f"{tmp_path}/manifest", **options
    )


def test_archives_each_eligible_patient_exactly_once(run_archive, tmp_path):
    write_tree(tmp_path / "zips", {"A__seriesCount0.zip": b"an older version"})
    assert rows(run_archive(), "outcome", "n_files", "n_bytes") == [
        ("no_folder", 0, 0),
        ("unsafe_name", 0, 0),
        ("written", 0, 0),
        ("written", 2, 3),
    ]
    assert read_zip_members(tmp_path / "zips/A__seriesCount1.zip") == {
        "A/Scan/1.dcm": b"one",
        "A/é [x]/.notes": b"",
    }
    assert read_zip_members(tmp_path / "zips/EMPTY__seriesCount1.zip") == {}

    mtimes = {
        path.name: path.stat().st_mtime_ns for path in (tmp_path / "zips").iterdir()
    }
    assert rows(run_archive().filter("outcome = 'written'")) == []
    assert {
        path.name: path.stat().st_mtime_ns for path in (tmp_path / "zips").iterdir()
    } == mtimes
    assert len(mtimes) == 3


def test_unreadable_file_fails_only_its_own_archive(run_archive, tmp_path):
    (tmp_path / "tree/A" / os.fsdecode(b"not utf-8 \xe9")).touch()
    assert dict(rows(run_archive(), "patient_id", "outcome"))["A"] == "unreadable_file"
    assert list(read_tree(tmp_path / "zips")) == ["EMPTY__seriesCount1.zip"]


def test_truncated_zip_is_rebuilt(run_archive, tmp_path):
    write_tree(
        tmp_path / "zips", {"A-v1.zip": b"PK\3\4 and no more", "a folder/notes": b""}
    )
    run_archive(delimiter="-v")
    assert len(read_zip_members(tmp_path / "zips/A-v1.zip")) == 2


def test_merges_only_requested_index_subtrees_with_folder_listing(spark, tmp_path):
    paths = ("A/", "A/old.dcm", "A/both.dcm", "AB/other.dcm", "C/D/deep.dcm")
    index = b.make_df(spark, "stored_files", *map(b.stored, paths))
    tree = DownloadTree(write_tree(tmp_path, {"A/both.dcm": b"new"}), index)
    files = tree.files_below(
        spark.createDataFrame([("A",), ("C/D",), (None,)], "patient_id string")
    )
    assert rows(files, "path") == [
        ("A",),
        ("A/both.dcm",),
        ("A/old.dcm",),
        ("C/D/deep.dcm",),
    ]
    assert rows(files.filter("path = 'A/both.dcm'"), "length") == [(3,)]


class OffsetBytes(io.BytesIO):
    """A BytesIO whose positions are offset as if `padding` bytes preceded the content."""

    def __init__(self, content, padding):
        super().__init__(content)
        self.padding = padding

    def seek(self, offset, whence=io.SEEK_SET):
        return self.padding + super().seek(
            offset - self.padding if whence == io.SEEK_SET else offset, whence
        )

    def tell(self):
        return self.padding + super().tell()
