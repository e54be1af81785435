"""Test converting an unpartitioned table to a partitioned table."""

import pytest

from benefitmart.columns import GENDER, MONTH
from benefitmart.errors import RowCountError
from benefitmart.tables import convert
from benefitmart.tables.catalog import describe_table, scan_table
from benefitmart.tables.periods import replace_periods
from tests.samples import FACT, get_input_files, collect_sorted_rows


@pytest.fixture
def history(spark, table):
    df = FACT.frame(
        spark, {}, {}, {"month": None}, {"month": 202613}
    ).withColumnRenamed(GENDER, "Genero")
    df.write.saveAsTable(table)
    return df


@pytest.mark.parametrize("lasting", [False, True])
def test_converted_table_preserves_rows_and_schema_and_accepts_loads(
    spark, table, history, monkeypatch, lasting
):
    monkeypatch.setattr(convert, "has_metastore", lambda _: lasting)
    assert convert.convert_table(spark, table)
    converted_df = scan_table(spark, table)
    assert dict(converted_df.dtypes) == dict(history.dtypes)
    original_df = spark.table(table + convert.ORIGINAL_SUFFIX)
    assert (
        collect_sorted_rows(converted_df, *history.columns)
        == collect_sorted_rows(original_df)
        == collect_sorted_rows(history)
    )

    files = get_input_files(converted_df)
    assert not convert.convert_table(spark, table)
    assert get_input_files(scan_table(spark, table)) == files
    replace_periods(FACT.frame(spark, {}), table)
    assert collect_sorted_rows(scan_table(spark, table), MONTH) == [
        (202607,),
        (202613,),
        (None,),
    ]


@pytest.mark.parametrize("renames_done", [0, 1])
def test_interrupted_conversion_completes_on_retry(
    spark, table, history, monkeypatch, renames_done
):
    allowed_renames = iter([convert._rename] * renames_done)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(convert, "_rename", lambda *args: next(allowed_renames)(*args))
        convert.convert_table(spark, table)
    assert convert.convert_table(spark, table)
    assert collect_sorted_rows(
        scan_table(spark, table), *history.columns
    ) == collect_sorted_rows(history)


def test_mismatched_copy_does_not_replace_original_table(
    spark, table, history, monkeypatch
):
    original_create_table = convert.create_table
    monkeypatch.setattr(
        convert,
        "create_table",
        lambda df, name, **options: original_create_table(
            df.distinct(), name, **options
        ),
    )
    with pytest.raises(RowCountError):
        convert.convert_table(spark, table)
    assert describe_table(spark, table).partition_columns == ()


def test_comparison_task_count_scales_with_table_size(spark, table, monkeypatch):
    sc = spark.sparkContext
    n_rows = 100 + 10 * sc.defaultParallelism
    df = FACT.frame(spark, *({"code": code} for code in range(n_rows)))
    df.coalesce(1).write.saveAsTable(table)
    monkeypatch.setitem(vars(convert), "_COMPARED_PER_TASK", 2)
    sc.setLocalProperty("spark.jobGroup.id", table)
    try:
        assert convert.convert_table(spark, table)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(table)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        sum(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )
        >= n_rows
    )
    assert collect_sorted_rows(
        scan_table(spark, table), *df.columns
    ) == collect_sorted_rows(df)
