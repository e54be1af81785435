"""Tests that intermediate results are written to the shared folder and only library-managed folders are removed."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from benefitmart import storage, workspace
from benefitmart.errors import BenefitMartError
from tests.samples import get_input_files, local_path, collect_sorted_rows


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    """Return a stub SparkSession for a YARN cluster with the given settings."""
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_checkpoint_dir_on_cluster():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.get_shared_folder(session) == "hdfs:///shared/benefitmart_app_1"


def test_shared_folder_has_no_local_fallback_on_cluster():
    with pytest.raises(BenefitMartError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session({}))


def test_staged_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with workspace.staged(spark.range(3)) as staged_df:
        files = get_input_files(staged_df)
        assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]
    assert files
    assert all(
        file.is_relative_to(local_path(workspace.get_shared_folder(spark)))
        for file in files
    )
    assert not any(map(Path.exists, files))


def test_temporary_folder_is_removed_on_error_and_siblings_are_preserved(
    spark, tmp_path
):
    (tmp_path / "neighbour").touch()
    with pytest.raises(InterruptedError), storage.temporary_folder(
        spark, str(tmp_path), "work"
    ) as folder:
        Path(folder).mkdir()
        raise InterruptedError
    assert storage.list_child_names(spark, str(tmp_path)) == ["neighbour"]


def test_remove_managed_folder_rejects_folder_not_created_by_current_process(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="not made by this process"):
        storage.remove_managed_folder(spark, str(tmp_path))


def test_cleaned_up_removes_materialized_results_and_scratch_tables(spark):
    with workspace.cleaned_up(spark):
        table = workspace.new_scratch_table_name(spark, "scratch")
        spark.range(3).write.saveAsTable(table)
        files = get_input_files(
            workspace.materialize(spark.range(3))
        ) | get_input_files(spark.table(table))
    assert files
    assert not any(map(Path.exists, files))
    assert not spark.catalog.tableExists(table)
