from types import SimpleNamespace

import pytest

from scanledger.scratch import new_scratch_path, temporary_folder
from scanledger.session import build_session, shuffles_sized_to_cluster
from scanledger.sources.locations import Location

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_explicit_config_overrides_defaults(spark):
    assert build_session().conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_temporary_folder_deletes_only_its_own_files(spark):
    sibling = Location(spark, new_scratch_path(spark, "segments"))
    sibling.touch()
    with temporary_folder(spark, "segments") as temp_dir:
        (Location(spark, temp_dir) / "part").touch()
    assert sibling.exists() and not Location(spark, temp_dir).exists()


def test_shuffle_partitions_use_default_parallelism_unless_configured(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, 5)
    with shuffles_sized_to_cluster(session):
        assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "5"

    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    with shuffles_sized_to_cluster(session):
        assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == str(
            spark.sparkContext.defaultParallelism
        )
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
