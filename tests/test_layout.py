"""Compaction and clustering preserve all rows and measurably improve the file layout."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    expr,
    format_string,
    lit,
    shiftright,
    sort_array,
)

from benefitmart import workspace
from benefitmart.columns import MUNICIPALITY_CODE, GENDER, MONTH
from benefitmart.sources.datasets import Datasets
from benefitmart.tables.catalog import (
    register_table,
    create_table_if_not_exists,
    scan_table,
)
from benefitmart.tables.layout import (
    Layout,
    compact_table,
    read_file_stats,
    optimize_table,
    zorder_table,
)
from benefitmart.tables.periods import replace_periods
from benefitmart.tables.writes import append_with_schema_evolution
from tests.samples import FACT, get_input_files, collect_sorted_rows


def insert_unclustered(df, table, n_files):
    spark = df.sparkSession
    create_table_if_not_exists(spark, table, df.schema)
    df.select(*spark.table(table).columns).coalesce(1).repartition(
        n_files
    ).write.insertInto(table)


def get_files_by_period(spark, table):
    file_names = sort_array(collect_set("_metadata.file_name"))
    return dict(scan_table(spark, table).groupBy(MONTH).agg(file_names).collect())


def test_default_layout_narrows_both_key_ranges_and_writes_one_file_per_task(
    spark, datasets, table
):
    insert_unclustered(Datasets(spark, datasets["sf0.01"]).fact(), table, 4)
    report = zorder_table(spark, table)
    span_exprs = avg(
        col(f"max_{MUNICIPALITY_CODE}") - col(f"min_{MUNICIPALITY_CODE}")
    ), avg(expr(f"int(min_{GENDER} < max_{GENDER})"))
    before, after = (
        ranges_df.agg(*span_exprs).first()
        for ranges_df in (report.ranges_before, report.ranges_after)
    )
    assert all(
        span_after < 0.85 * span_before
        for span_after, span_before in zip(after, before, strict=True)
    )
    task_ids = [
        name.split("-")[1]
        for file_names in get_files_by_period(spark, table).values()
        for name in file_names
    ]
    assert len(task_ids) == len(set(task_ids))


def test_compaction_sets_files_per_partition_from_row_count(spark, table):
    insert_unclustered(
        FACT.frame(spark, *[{}] * 250, *[{"month": None}] * 30, {"month": 202613}),
        table,
        6,
    )
    original_rows = collect_sorted_rows(scan_table(spark, table))
    already_compact_files = get_files_by_period(spark, table)[202613]
    layout = Layout(rows_per_file=100)

    report = compact_table(spark, table, layout=layout)
    files = get_files_by_period(spark, table)
    assert (report.files_before, report.files_after) == (13, 5)
    assert (len(files[202607]), len(files[None]), files[202613]) == (
        3,
        1,
        already_compact_files,
    )
    assert collect_sorted_rows(scan_table(spark, table)) == original_rows

    assert compact_table(spark, table, layout=layout).periods == []
    assert get_files_by_period(spark, table) == files


def test_zorder_enables_file_skipping_on_either_key(spark, table):
    x = col("id") % 128
    y = format_string("%03d", shiftright("id", 7))
    insert_unclustered(
        spark.range(128 * 128).select(
            x.alias("x"), y.alias("y"), lit(202607).alias(MONTH)
        ),
        table,
        16,
    )
    original_rows = collect_sorted_rows(scan_table(spark, table))

    def compute_avg_files_scanned(ranges_df, key, values):
        file_bounds = collect_sorted_rows(ranges_df, f"min_{key}", f"max_{key}")
        return sum(
            low <= value <= high for value in values for low, high in file_bounds
        ) / len(values)

    report = zorder_table(
        spark, table, layout=Layout(keys=("x", "y"), rows_per_file=1024)
    )
    for key, values in {
        "x": range(128),
        "y": [f"{number:03d}" for number in range(128)],
    }.items():
        assert compute_avg_files_scanned(report.ranges_before, key, values) > 15
        assert compute_avg_files_scanned(report.ranges_after, key, values) < 9
    assert collect_sorted_rows(scan_table(spark, table)) == original_rows


def test_zorder_clusters_fact_by_gender_and_municipality_code(spark, table):
    genders = ["Feminino"] * 4 + ["Masculino"]
    insert_unclustered(
        FACT.frame(
            spark,
            *({"code": code**2, "gender": g} for code in range(200) for g in genders),
        ),
        table,
        5,
    )
    file_stats = zorder_table(
        spark, table, layout=Layout(min_files=5)
    ).ranges_after.collect()
    assert (
        sum(stats[f"min_{GENDER}"] == stats[f"max_{GENDER}"] for stats in file_stats)
        >= 4
    )
    assert (
        sum(
            stats[f"min_{MUNICIPALITY_CODE}"]
            <= 75**2
            <= stats[f"max_{MUNICIPALITY_CODE}"]
            for stats in file_stats
        )
        <= 3
    )


@pytest.mark.parametrize("atomic", [False, True])
def test_rows_are_written_in_clustering_order(spark, table, atomic):
    keys = [
        (gender, code) for gender in ("Feminino", "Masculino") for code in range(20)
    ]
    fact_df = FACT.frame(
        spark,
        *({"gender": gender, "code": code} for gender, code in keys[::-2] + keys[::2]),
    )
    create_table_if_not_exists(spark, table, fact_df.schema, atomic=atomic)
    replace_periods(fact_df, table, Layout(min_files=1))
    (file,) = get_input_files(scan_table(spark, table))
    assert [
        tuple(row.values())
        for row in pq.ParquetFile(file).read([GENDER, MUNICIPALITY_CODE]).to_pylist()
    ] == keys


def test_skewed_key_is_split_across_files(spark, table):
    insert_unclustered(
        FACT.frame(spark, *[{}] * 800, {"code": None, "gender": None}), table, 8
    )
    optimize_table(spark, table, layout=Layout(rows_per_file=200))
    row_counts = [stats.n_rows for stats in read_file_stats(spark, table).collect()]
    assert sum(row_counts) == 801
    assert max(row_counts) < 800


def test_optimize_reclusters_only_changed_partitions(spark, table):
    replace_periods(FACT.frame(spark, {"month": 202606}, {}), table)
    assert optimize_table(spark, table) == []

    append_with_schema_evolution(FACT.frame(spark, {}, {"month": None}), table)
    assert optimize_table(spark, table, [202606]) == []
    assert Counter(optimize_table(spark, table)) == Counter([202607, None])
    assert optimize_table(spark, table) == []


def test_clustering_state_survives_loss_of_catalog_entry(spark, table, tmp_path):
    register_table(spark, table, str(tmp_path), create=True)
    replace_periods(FACT.frame(spark, {"month": 202606}, {}), table)
    reregistered_table = workspace.new_scratch_table_name(spark, "again")
    register_table(spark, reregistered_table, str(tmp_path))
    assert optimize_table(spark, reregistered_table) == []

    metadata_file = tmp_path / "_clustered"
    metadata_file.write_bytes(metadata_file.read_bytes()[:-20])
    assert optimize_table(spark, reregistered_table) == [202607]


def test_clustering_requires_at_least_one_key(spark, table):
    with pytest.raises(ValueError, match="keys"):
        replace_periods(FACT.frame(spark, {}), table, Layout(keys=()))
