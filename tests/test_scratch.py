from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from spotwatt.scratch import materialize, scratch_scope, get_scratch_root
from spotwatt.session import run_concurrently


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir)
        for file in get_input_files(materialize(spark.range(3)))
    )


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: get_input_files(materialize(spark.range(3)))
        )
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
