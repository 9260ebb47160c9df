from unittest.mock import Mock

import pytest

from claimtide.plans import preparation
from claimtide.workspace import (
    CHECKPOINT_DIR_KEY,
    run_in_parallel,
    materialize,
    get_shared_dir,
)


def make_session_without_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_session_without_shared_dir("yarn"))


def test_local_mode_sets_default_checkpoint_dir():
    session = make_session_without_shared_dir("local[2]")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_outputs_default_to_shared_dir(spark, odd_data):
    output_files = preparation.policy_profile(spark, odd_data).inputFiles()
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert output_files and all(shared_dir in path for path in output_files)


def test_materialize_truncates_lineage(spark, tmp_path):
    source_path = tmp_path / "numbers.txt"
    source_path.write_text("1\n")
    materialized_df = materialize(spark.read.text(str(source_path)))
    source_path.write_text("2\n")
    spark.catalog.clearCache()
    assert materialized_df.collect() == [("1",)]


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)
