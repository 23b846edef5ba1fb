import hashlib
import os

import pytest
from pyspark.sql import functions as F

from scanledger.operators.placement import LENIENT, STRICT, plan_layout_dry_run
from scanledger.operators.storage import find_duplicate_instances
from scanledger.plans.transfer import store_instances
from scanledger.plans.upkeep import refresh_file_index
from scanledger.sources import listing, trees
from scanledger.sources.file_tasks import PARTIAL_SUFFIX, FileTree
from tests import builders as b
from tests.builders import make_dicom_bytes, read_tree, rows, write_tree

FIRST = make_dicom_bytes(pixels=b"1111")
SECOND = make_dicom_bytes(pixels=b"2222")


def test_list_tree_includes_hidden_files_and_skips_partial_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "ROOT_PASS_ENTRIES", 3)
    monkeypatch.setattr(listing, "PASS_ENTRIES", 4)
    files = {f"_d{n % 3}/.e {n % 2}/[é]%20:/{n}.dcm": bytes(n) for n in range(30)}
    partial_name = f".{'0a' * 16}{PARTIAL_SUFFIX}"
    write_tree(
        tmp_path, files | {partial_name: b"", f"a user's own{PARTIAL_SUFFIX}": b""}
    )
    (tmp_path / "empty/inside").mkdir(parents=True)
    expected = [
        (
            str(path.relative_to(tmp_path)),
            path.is_dir(),
            len(files.get(str(path.relative_to(tmp_path)), b"")),
        )
        for path in tmp_path.rglob("*")
        if path.name != partial_name
    ]
    (tmp_path / "loop").symlink_to(tmp_path)
    assert rows(
        listing.list_tree(spark, str(tmp_path)), "path", "is_dir", "length"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"suffix": ".dcm"}, ["a.dcm", "d", "d/c.dcm"]),
        (
            {"suffix": ".dcm", "ignore_case": True, "recursive": False},
            ["a.dcm", "b.DCM", "d"],
        ),
        ({"suffix": ".zip"}, ["d", "z.zip"]),
    ],
)
def test_listing_options(spark, tmp_path, options, expected):
    root = write_tree(
        tmp_path, dict.fromkeys(["a.dcm", "b.DCM", "adcm", "z.zip", "d/c.dcm"], b"")
    )
    assert rows(listing.list_image_files(spark, root, **options), "path") == [
        (path,) for path in expected
    ]


def test_list_folders_returns_only_requested_folders_without_duplicates(
    spark, tmp_path
):
    write_tree(
        tmp_path,
        dict.fromkeys(
            ["root/a/1", "root/a/b/2", "root/other/3", "root/file", "outside/4"], b""
        ),
    )
    requested = [
        "a",
        "a",
        "a/b",
        "absent",
        "file",
        "file/below",
        "../outside",
        "",
        None,
    ]
    listing_df = listing.list_folders(
        spark.createDataFrame([(path,) for path in requested], "f string"),
        f"{tmp_path}/root",
    )
    assert rows(listing_df, "path", "is_dir") == [
        ("a", True),
        ("a/1", False),
        ("a/b", True),
        ("a/b/2", False),
    ]


def test_index_reports_non_utf8_filename(spark, tmp_path):
    (tmp_path / os.fsdecode(b"caf\xe9.dcm")).write_bytes(make_dicom_bytes())
    index_df = trees.index_tree(spark, str(tmp_path))
    assert rows(index_df, "path", "error") == [
        ("caf\ufffd.dcm", "cannot be opened: FileNotFoundError")
    ]


def test_file_tree_supports_non_local_filesystem():
    tree = FileTree("mock:///")
    with tree.create("a b/x.dcm.gz") as stream:
        stream.write(FIRST)
    assert [entry[:3] for entry in tree.entries("a b")] == [
        ("a b/x.dcm.gz", False, len(FIRST))
    ]
    assert list(tree.entries("absent")) == [] and tree.is_blocked("a b")
    with tree.open("a b/x.dcm.gz") as stream:
        assert stream.read() == FIRST


def test_missing_root_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        trees.index_tree(spark, f"{tmp_path}/misspelt")


def test_index_refresh_reads_only_changed_files(spark, tmp_path):
    root = write_tree(
        tmp_path / "tree",
        {
            "same.dcm": make_dicom_bytes("A"),
            "changed.dcm": make_dicom_bytes("A"),
            "gone.dcm": make_dicom_bytes("A"),
        },
    )
    refresh_file_index(spark, root, f"{tmp_path}/index")

    # Change the content but preserve the size and mtime to detect whether the file is re-read.
    original_stat = os.stat(f"{root}/same.dcm")
    write_tree(
        root,
        {
            "same.dcm": make_dicom_bytes("B"),
            "changed.dcm": make_dicom_bytes("B"),
            "new.dcm": make_dicom_bytes("B"),
        },
    )
    os.utime(
        f"{root}/same.dcm", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    (tmp_path / "tree/gone.dcm").unlink()
    index_df = refresh_file_index(spark, root, f"{tmp_path}/index")
    assert rows(index_df, "path", "patient_id") == [
        ("changed.dcm", "B"),
        ("new.dcm", "B"),
        ("same.dcm", "A"),
    ]


def test_index_refresh_retries_files_that_failed_to_open(spark, tmp_path):
    root = write_tree(tmp_path, {"locked.dcm": make_dicom_bytes("A")})
    error_columns = {
        "error": F.lit("cannot be opened: PermissionError"),
        "patient_id": F.lit(None).cast("string"),
    }
    index_df = trees.index_tree(
        spark, root, previous=trees.index_tree(spark, root).withColumns(error_columns)
    )
    assert rows(index_df, "patient_id", "error") == [("A", None)]


def make_path_of_length(length):
    """Build a nested directory path with the given total length in bytes."""
    return ("x" * 99 + "/") * (length // 100 - 1) + "x" * (100 + length % 100)


def test_index_reports_paths_exceeding_length_limit(spark, tmp_path, monkeypatch):
    folder = tmp_path / make_path_of_length(4000 - len(str(tmp_path)))
    folder.mkdir(parents=True)
    with monkeypatch.context() as patch:
        patch.chdir(folder)
        write_tree(
            ".",
            {"f" * 200: make_dicom_bytes(), f"{'d' * 200}/inside": make_dicom_bytes()},
        )
    index_df = trees.index_tree(spark, str(tmp_path)).filter("NOT is_dir")
    assert rows(index_df, "error") == [("cannot be opened: PathTooLong",)] * 2


def test_copying_few_packed_files_does_not_shuffle_content(
    spark, sample_export, tmp_path, monkeypatch
):
    plans = []
    original_write_files = trees._write_files

    def capture_plan(tasks_df, *args):
        plans.append(tasks_df._jdf.queryExecution().executedPlan().toString())
        return original_write_files(tasks_df, *args)

    monkeypatch.setattr(trees, "_write_files", capture_plan)
    inbox_df = spark.read.parquet(f"{sample_export}/inbox_files.parquet")
    routes_df = (
        trees.read_headers(inbox_df)
        .selectExpr("path AS src", "md5(path) AS dest")
        .orderBy("src")
        .limit(5)
    )
    trees.copy_files(routes_df, inbox_df, str(tmp_path))
    content_plan, exchange_plan = plans[0].split("Exchange")
    assert "content" in content_plan and "content" not in exchange_plan
    assert len(read_tree(tmp_path)) == 5


def test_interrupted_write_preserves_existing_file(tmp_path):
    tree = FileTree(f"file:{write_tree(tmp_path, {'a/x': b'old'})}")
    with pytest.raises(InterruptedError), tree.create("a/x") as stream:
        stream.write(b"half of the new")
        raise InterruptedError
    assert read_tree(tmp_path) == {"a/x": b"old"}


@pytest.mark.parametrize("path", ["../x", "/x", "a/../../x"])
def test_create_rejects_paths_outside_root(tmp_path, path):
    with pytest.raises(ValueError, match="below its root"), FileTree(
        f"file:{tmp_path}/root"
    ).create(path):
        pass


def test_store_instances_is_idempotent(spark, tmp_path):
    inbox_dir = write_tree(
        tmp_path / "inbox",
        {"a": FIRST, "b": SECOND, "c": make_dicom_bytes(description=None), "d/e": b""},
    )
    os.utime(f"{inbox_dir}/b", (0, 0))
    for action in ("stored", "replaced"):
        manifest_df = store_instances(
            listing.list_inbox(spark, inbox_dir),
            f"{tmp_path}/tree",
            f"{tmp_path}/manifest",
        )
        assert rows(manifest_df, "src", "action") == [
            ("a", action),
            ("b", "superseded"),
            ("c", action),
            ("d/e", "rejected"),
        ]
        assert read_tree(tmp_path / "tree") == {
            "P/Scan/i1.dcm": FIRST,
            "P/Unknown_Series/i1.dcm": make_dicom_bytes(description=None),
        }


def test_blocked_destination_is_reported_without_failing_job(spark, tmp_path):
    root = write_tree(tmp_path / "tree", {"A": b"a file", "B/Scan/i1.dcm/inside": b""})
    long_path_record = b.make_received_record(
        "D", make_dicom_bytes("D", "/".join(["x" * 200] * 30))
    )
    inbox_df = b.make_df(
        spark,
        "inbox_files",
        *[
            b.make_received_record(patient_id, make_dicom_bytes(patient_id))
            for patient_id in "ABC"
        ],
        long_path_record,
    )
    assert rows(
        store_instances(inbox_df, root, f"{tmp_path}/manifest"),
        "src",
        "action",
        "reason",
    ) == [
        ("A", "rejected", "blocked_path"),
        ("B", "rejected", "blocked_path"),
        ("C", "stored", None),
        ("D", "rejected", "blocked_path"),
    ]


@pytest.fixture
def unsorted(tmp_path):
    source_files = {
        "_a/x.dcm": FIRST,
        "b/x.dcm": SECOND,
        "b/.taken.dcm": FIRST,
        "b/bad.dcm": b"",
        "b/notes.txt": b"",
    }
    return write_tree(tmp_path / "in", source_files), write_tree(
        tmp_path / "out", {"P/Scan___s1/.taken.dcm": b"there"}
    )


def test_content_audits_support_files_on_disk(spark, unsorted):
    source_dir, dest_dir = unsorted
    index_df = trees.read_digests(trees.index_tree(spark, source_dir))
    plan_df = plan_layout_dry_run(
        index_df, trees.read_digests(listing.list_tree(spark, dest_dir))
    )
    assert rows(plan_df.filter("loses_data"), "src") == [
        ("b/.taken.dcm",),
        ("b/x.dcm",),
    ]
    assert rows(
        find_duplicate_instances(index_df), "copies", "folders", "versions"
    ) == [(3, 2, 2)]
