"""Crash recovery: no rows are lost if a job fails between deleting a partition and committing its replacement."""

import shutil
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from benefitmart import workspace
from benefitmart.columns import MUNICIPALITY_CODE, BENEFICIARY_COUNT, MONTH
from benefitmart.tables.catalog import register_table, scan_table
from benefitmart.tables.layout import compact_table, zorder_table
from benefitmart.tables.merge import upsert_rows, restate_uplift
from benefitmart.tables.periods import delete_periods, replace_periods
from benefitmart.tables.writes import append_with_schema_evolution, create_table
from tests.samples import FACT, collect_sorted_rows

JUNE_ROWS = [(202606, 1), (202606, 2)]


@pytest.fixture
def location(spark, table, tmp_path):
    """Create a table whose only partition has two files and a stale uplift, and return its directory."""
    table_dir = tmp_path / "fact table"
    create_table(
        FACT.frame(spark, {"month": 202606, "code": 1}), table, location=str(table_dir)
    )
    append_with_schema_evolution(FACT.frame(spark, {"month": 202606, "code": 2}), table)
    return table_dir


@pytest.fixture
def stopping_in_june(location, monkeypatch):
    original_insert = DataFrameWriter.insertInto

    def insert_and_fail_on_june_change(writer, table, overwrite=None):
        partition_dir = location / f"{MONTH}=202606"
        files_before = set(partition_dir.iterdir())
        original_insert(writer, table, overwrite)
        if set(partition_dir.iterdir()) != files_before:
            shutil.rmtree(partition_dir)
            raise InterruptedError

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
            patcher.setattr(
                DataFrameWriter, "insertInto", insert_and_fail_on_june_change
            )
            yield

    return simulate_crash


def merge_one_row(spark, table):
    upsert_rows(
        FACT.frame(spark, {"month": 202606, "code": 2}),
        table,
        [MONTH, MUNICIPALITY_CODE],
    )


@pytest.mark.parametrize(
    "rewrite", [compact_table, zorder_table, restate_uplift, merge_one_row]
)
def test_interrupted_rewrite_can_be_retried_in_new_session(
    spark, table, location, stopping_in_june, rewrite
):
    with stopping_in_june():
        rewrite(spark, table)
    reregistered_table = workspace.new_scratch_table_name(spark, "again")
    register_table(spark, reregistered_table, str(location))
    rewrite(spark, reregistered_table)
    assert (
        collect_sorted_rows(
            scan_table(spark, reregistered_table), MONTH, MUNICIPALITY_CODE
        )
        == JUNE_ROWS
    )


def test_interrupted_rewrite_does_not_revert_later_writes(
    spark, table, stopping_in_june
):
    with stopping_in_june():
        compact_table(spark, table)
    replace_periods(FACT.frame(spark, {"month": 202606, "count": 7}), table)
    compact_table(spark, table)
    assert collect_sorted_rows(scan_table(spark, table), BENEFICIARY_COUNT) == [(7,)]

    with stopping_in_june():
        restate_uplift(spark, table)
    delete_periods(spark, table, [202606])
    compact_table(spark, table)
    assert scan_table(spark, table).isEmpty()


def test_append_recovers_interrupted_rewrite_first(spark, table, stopping_in_june):
    with stopping_in_june():
        compact_table(spark, table)
    append_with_schema_evolution(FACT.frame(spark, {"month": 202606, "code": 3}), table)
    assert collect_sorted_rows(scan_table(spark, table), MONTH, MUNICIPALITY_CODE) == [
        *JUNE_ROWS,
        (202606, 3),
    ]


def test_successful_rewrite_leaves_no_staging_directory(spark, table, location):
    compact_table(spark, table)
    assert [path.name for path in location.iterdir() if path.is_dir()] == [
        f"{MONTH}=202606"
    ]
