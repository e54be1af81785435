"""Tests that the data volume per task stays bounded as the input grows."""

from uuid import uuid4

import pytest

from benefitmart.columns import BENEFICIARY_ID, MONTH
from benefitmart.quality import deliveries, integrity
from benefitmart.session import configured
from benefitmart.tables import writes
from tests.samples import FACT, PAYMENTS, collect_sorted_rows

N_FILES = 12


@pytest.fixture
def run_on_large_files(spark, tmp_path):
    """Return a function that runs a check on files Spark treats as 16 MB each.

    The function returns the result rows and the highest task count of any stage.
    """
    for file_index in range(N_FILES):
        duplicate_row = {"file": file_index % 2}
        PAYMENTS.write(
            tmp_path / f"{file_index}.parquet",
            duplicate_row,
            {**duplicate_row, "id": f"only {file_index}"},
        )
    large_file_conf = {
        "spark.sql.files.openCostInBytes": "16m",
        "spark.sql.files.minPartitionNum": "1",
    }
    context = spark.sparkContext
    job_group = uuid4().hex

    def run_check(check):
        conf_before = spark.conf.getAll
        context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            with configured(spark, large_file_conf):
                rows = collect_sorted_rows(check(spark.read.parquet(str(tmp_path))))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        assert spark.conf.getAll == conf_before
        tracker = context.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return rows, max(
            info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )

    return run_check


def test_find_duplicates_keeps_task_size_bounded(run_on_large_files):
    rows, n_tasks = run_on_large_files(
        lambda df: integrity.find_duplicates(df).select("n_copies", "n_files")
    )
    assert rows == [(N_FILES, 2)]
    assert n_tasks >= N_FILES


def test_profile_extracts_keeps_task_size_bounded(run_on_large_files):
    rows, n_tasks = run_on_large_files(
        lambda df: deliveries.profile_extracts(df, [BENEFICIARY_ID])
    )
    assert rows == [(file, BENEFICIARY_ID, 12, 0, 0, 7, 7) for file in range(2)]
    assert n_tasks >= N_FILES


def test_settings_are_restored_when_contexts_exit_out_of_order(spark):
    key = "spark.sql.files.maxPartitionBytes"
    first = configured(spark, {key: "1m"})
    second = configured(spark, {key: "2m"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "2m"
    assert spark.conf.get(key, None) is None


def test_create_table_writes_without_sorting(spark, table, monkeypatch):
    original_overwrite = writes.overwrite_partitions
    plans = []

    def explain_and_overwrite(df, table_info):
        statement = f"EXPLAIN INSERT OVERWRITE {table_info.name} SELECT * FROM {{rows}}"
        plans.append(df.sparkSession.sql(statement, rows=df).first()[0])
        original_overwrite(df, table_info)

    monkeypatch.setattr(writes, "overwrite_partitions", explain_and_overwrite)
    fact_df = FACT.frame(spark, {}, {"month": 202606}, {}, {"month": None})
    writes.create_table(fact_df, table)
    [plan] = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_sorted_rows(
        spark.table(table), *fact_df.columns
    ) == collect_sorted_rows(fact_df)
    assert len(spark.table(table).inputFiles()) == 3


@pytest.mark.parametrize("atomic", [False, True])
def test_create_table_resolves_unqualified_name_in_current_database(
    spark, table, atomic
):
    database, table_name = table.split(".")
    original_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        writes.create_table(
            FACT.frame(spark, {}, {"month": 202606}), table_name, atomic=atomic
        )
    finally:
        spark.catalog.setCurrentDatabase(original_database)
    assert collect_sorted_rows(spark.table(table), MONTH) == [(202606,), (202607,)]
