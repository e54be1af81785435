"""Tests that table writes change only the targeted data and leave all other files untouched."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from benefitmart import workspace
from benefitmart.columns import (
    MUNICIPALITY_CODE,
    GENDER,
    BENEFICIARY_COUNT,
    MONTH,
    STATE,
    UPLIFTED_TOTAL,
)
from benefitmart.errors import InvalidPeriodError, TableError
from benefitmart.session import configured
from benefitmart.tables.catalog import register_table, read_fact, scan_table
from benefitmart.tables.merge import upsert_rows, restate_uplift
from benefitmart.tables.periods import delete_periods, replace_periods
from benefitmart.tables.swap import RETENTION_SETTING, list_superseded_folders
from benefitmart.tables.writes import (
    append_with_schema_evolution,
    create_table,
    prepare_table_for_write,
    rewrite_partitions,
)
from tests.samples import FACT, get_input_files, local_path, collect_sorted_rows

STORED_ROWS = [
    {"month": 202606},
    {"month": 202606},
    {},
    {"state": "BA"},
    {"month": None},
]
UNTOUCHED_PERIODS = [202606, None]


@pytest.fixture(params=["managed", "external", "atomic"])
def stored(spark, table, tmp_path, request):
    """Create a managed, external or atomic table containing STORED_ROWS and return its name."""
    location = str(tmp_path / "fact table") if request.param == "external" else None
    create_table(
        FACT.frame(spark, *STORED_ROWS),
        table,
        location=location,
        atomic=request.param == "atomic",
    )
    return table


def test_replace_periods_overwrites_only_target_partitions(spark, stored):
    untouched_files = get_input_files(scan_table(spark, stored, UNTOUCHED_PERIODS))
    for _ in range(2):
        assert replace_periods(
            FACT.frame(spark, {"count": 7}, {"month": 202608}), stored
        ) == [202607, 202608]
    expected = [(202606, 1), (202606, 1), (202607, 7), (202608, 1), (None, 1)]
    assert (
        collect_sorted_rows(scan_table(spark, stored), MONTH, BENEFICIARY_COUNT)
        == expected
    )
    assert (
        get_input_files(scan_table(spark, stored, UNTOUCHED_PERIODS)) == untouched_files
    )


def test_deleted_rows_do_not_reappear_after_append(spark, stored):
    untouched_files = get_input_files(scan_table(spark, stored, UNTOUCHED_PERIODS))
    for _ in range(2):
        delete_periods(spark, stored, [202607, 203001])
    assert get_input_files(scan_table(spark, stored)) == untouched_files

    append_with_schema_evolution(FACT.frame(spark, {"state": "RS"}), stored)
    assert collect_sorted_rows(scan_table(spark, stored, [202607]), STATE) == [("RS",)]


def test_upsert_replaces_all_matching_rows_and_preserves_others(spark, stored):
    append_with_schema_evolution(
        FACT.frame(spark, {"code": None}, {"code": 12}), stored
    )
    untouched_files = get_input_files(scan_table(spark, stored, UNTOUCHED_PERIODS))
    updates_df = FACT.frame(
        spark, {"count": 5}, {"code": None, "count": 6}, *[{"code": 13, "count": 7}] * 2
    )
    for _ in range(2):
        assert upsert_rows(updates_df, stored, [MONTH, MUNICIPALITY_CODE, GENDER]) == [
            202607
        ]
    expected = [(12, 1), (13, 7), (13, 7), (643, 5), (None, 6)]
    assert (
        collect_sorted_rows(
            scan_table(spark, stored, [202607]), MUNICIPALITY_CODE, BENEFICIARY_COUNT
        )
        == expected
    )
    assert (
        get_input_files(scan_table(spark, stored, UNTOUCHED_PERIODS)) == untouched_files
    )


def test_failed_write_leaves_table_unchanged(spark, stored):
    files_before = get_input_files(scan_table(spark, stored))
    df = scan_table(spark, stored)
    failing_df = df.withColumn(
        STATE, when(col(STATE) == "BA", raise_error("lost")).otherwise("RS")
    )
    with pytest.raises(Exception, match="lost"):
        rewrite_partitions(failing_df, prepare_table_for_write(spark, stored))
    prepare_table_for_write(spark, stored)
    assert get_input_files(scan_table(spark, stored)) == files_before


def test_append_adds_new_column_without_rewriting_files(spark, table):
    create_table(FACT.frame(spark, {}), table)
    files_before = get_input_files(scan_table(spark, table))
    append_with_schema_evolution(
        FACT.frame(spark, {}).withColumn("lote", lit("B")), table
    )
    assert collect_sorted_rows(scan_table(spark, table), "lote") == [("B",), (None,)]
    assert files_before < get_input_files(scan_table(spark, table))


def test_batch_is_aligned_to_table_schema_by_column_name(spark, table):
    fact_df = FACT.frame(spark, {"count": 7})
    create_table(fact_df.limit(0), table)
    string_columns = [
        col(name).cast("string").alias(name.upper())
        for name in reversed(fact_df.columns)
    ]
    replace_periods(fact_df.select(*string_columns), table)
    assert read_fact(spark, table).dtypes == fact_df.dtypes
    assert collect_sorted_rows(read_fact(spark, table)) == collect_sorted_rows(fact_df)


@pytest.mark.parametrize("month", [None, 202613])
def test_replace_periods_rejects_invalid_month(spark, table, month):
    with pytest.raises(InvalidPeriodError):
        replace_periods(FACT.frame(spark, {}, {"month": month}), table)
    assert not spark.catalog.tableExists(table)


@pytest.mark.parametrize("partitions", [[], [STATE], [MONTH], [MONTH, STATE]])
def test_replace_periods_rejects_table_that_overwrite_would_truncate(
    spark, table, partitions
):
    FACT.frame(spark, *STORED_ROWS).coalesce(1).write.partitionBy(
        *partitions
    ).saveAsTable(table)
    with pytest.raises(TableError):
        replace_periods(FACT.frame(spark, {}), table)
    assert scan_table(spark, table).count() == len(STORED_ROWS)


def test_scan_rejects_missing_table_and_create_rejects_existing_table(spark, table):
    with pytest.raises(TableError, match="does not exist"):
        scan_table(spark, table)
    create_table(FACT.frame(spark), table)
    with pytest.raises(TableError, match="already exists"):
        create_table(FACT.frame(spark), table)


def test_restate_uplift_rewrites_only_changed_partitions(spark, table):
    create_table(
        FACT.frame(spark, {}, {"month": 202608, "uplifted": None}, {"month": None}),
        table,
    )
    untouched_files = get_input_files(scan_table(spark, table, [202607]))
    assert set(restate_uplift(spark, table)) == {202608, None}
    assert restate_uplift(spark, table) == []
    uplifted = Decimal("115.04")
    assert collect_sorted_rows(scan_table(spark, table), MONTH, UPLIFTED_TOTAL) == [
        (202607, uplifted),
        (202608, uplifted),
        (None, 100),
    ]
    assert get_input_files(scan_table(spark, table, [202607])) == untouched_files


def test_existing_location_can_be_registered_under_another_name(spark, table, tmp_path):
    location = str(tmp_path / "fact table")
    register_table(spark, table, location, create=True)
    append_with_schema_evolution(FACT.frame(spark, *STORED_ROWS), table)
    append_with_schema_evolution(
        FACT.frame(spark, {"month": 202608}).withColumn("lote", lit("B")), table
    )
    delete_periods(spark, table, [202606])

    second_table = workspace.new_scratch_table_name(spark, "again")
    for _ in range(2):
        register_table(spark, second_table, location)
    assert collect_sorted_rows(
        read_fact(spark, second_table, "lote")
    ) == collect_sorted_rows(read_fact(spark, table, "lote"))
    with pytest.raises(TableError, match="already exists"):
        register_table(spark, second_table, str(tmp_path / "elsewhere"))


def test_register_table_rejects_folder_with_unrelated_files(spark, table, tmp_path):
    FACT.write(tmp_path / "loose.parquet", {})
    with pytest.raises(TableError, match="does not hold a table"):
        register_table(spark, table, str(tmp_path), create=True)


def test_atomic_table_retains_superseded_files_for_active_readers(spark, table):
    create_table(FACT.frame(spark, *STORED_ROWS), table, atomic=True)
    files_in_use = get_input_files(scan_table(spark, table, [202606, 202607]))
    replace_periods(FACT.frame(spark, {"count": 7}), table)
    delete_periods(spark, table, [202606])
    assert all(map(Path.exists, files_in_use))
    assert set(map(local_path, list_superseded_folders(spark, table))) == {
        file.parent for file in files_in_use
    }


def test_retention_expires_only_versions_written_by_current_process(spark, table):
    create_table(FACT.frame(spark, *STORED_ROWS), table, atomic=True)
    (old_file,) = get_input_files(scan_table(spark, table, [202607]))
    other_run_file = Path(
        FACT.write(
            old_file.parents[2]
            / f"version_of_another_run/{MONTH}=202607/part-0.parquet",
            {},
        )
    )
    with configured(spark, {RETENTION_SETTING: "0"}):
        for count in (7, 8):
            replace_periods(FACT.frame(spark, {"count": count}), table)
    assert list(map(local_path, list_superseded_folders(spark, table))) == [
        other_run_file.parent
    ]
    assert collect_sorted_rows(scan_table(spark, table), MONTH, BENEFICIARY_COUNT) == [
        (202606, 1),
        (202606, 1),
        (202607, 8),
        (None, 1),
    ]


def test_atomic_table_readers_never_see_partially_written_partitions(spark, table):
    periods = [202606, 202607, 202608]

    def make_version_df(version: int):
        rows = [
            {"month": period, "code": code, "count": version}
            for period in periods
            for code in range(version * 10)
        ]
        return FACT.frame(spark, *rows)

    create_table(make_version_df(1), table, atomic=True)
    reader_session = spark.newSession()
    query = f"SELECT {MONTH}, {BENEFICIARY_COUNT}, count(*) FROM {table} GROUP BY ALL"
    with ThreadPoolExecutor(1) as writer:
        futures = [
            writer.submit(replace_periods, make_version_df(version), table)
            for version in (2, 3, 4)
        ]
        while not futures[-1].done():
            observed_rows = collect_sorted_rows(reader_session.sql(query))
            assert [period for period, _, _ in observed_rows] == periods
            assert all(n_rows == version * 10 for _, version, n_rows in observed_rows)
    assert [future.result() for future in futures] == [periods] * 3
    assert collect_sorted_rows(reader_session.sql(query)) == [
        (period, 4, 40) for period in periods
    ]
