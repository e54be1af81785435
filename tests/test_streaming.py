"""Streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from benefitmart.columns import (
    AMOUNT,
    BENEFICIARY_ID,
    FILE_ID,
    BENEFICIARY_COUNT,
    MONTH,
    TOTAL_PAID,
)
from benefitmart.session import configured
from benefitmart.streaming import facts, payments
from benefitmart.streaming.feed import Feed
from benefitmart.tables import logs
from benefitmart.tables.catalog import scan_table
from benefitmart.tables.writes import create_table
from tests.samples import (
    FACT,
    LANDING,
    MUNICIPALITIES,
    PAYMENTS,
    RESENT,
    SLICES,
    get_input_files,
    collect_sorted_rows,
)


@pytest.fixture
def run(tmp_path):
    """Return a runner that writes a file and restarts the query for each batch, then replays the last batch."""
    source = Feed(
        str(tmp_path / "arrived [new]"),
        str(tmp_path / "checkpoint"),
        state_partitions=2,
    )
    file_counter = count()

    def run_batches(start_query, sample_factory, *batches):
        for rows in batches:
            sample_factory.write(
                Path(source.folder, f"{next(file_counter)}.parquet"), *rows
            )
            start_query(source).awaitTermination()
        # Simulate a crash after the output is written but before the batch is committed to the checkpoint.
        for commit_file in Path(source.checkpoint, "commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        replay_query = start_query(source)
        replay_query.awaitTermination()
        assert any(progress.numInputRows for progress in replay_query.recentProgress)

    return run_batches


def test_streaming_fact_rounds_once_across_batches(spark, table, run):
    run(
        lambda source: facts.stream_monthly_fact(spark, source, table),
        PAYMENTS,
        [{"amount": 0.004, "code": None}, {}, {"month": 202606, "amount": None}],
        [{"amount": 0.004, "code": None}, {"month": 0}],
    )
    expected = [(202606, 1, None), (202607, 1, 600), (202607, 2, Decimal("0.01"))]
    assert (
        collect_sorted_rows(
            scan_table(spark, table), MONTH, BENEFICIARY_COUNT, TOTAL_PAID
        )
        == expected
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_drops_late_arriving_duplicates(spark, table, run):
    run(
        lambda source: payments.stream_deduplicated_payments(spark, source, table),
        PAYMENTS,
        [{}, {}, {"id": ""}, {"amount": None}],
        [{"month": None}],
        [
            {"code": "643", "name": "OUTRO", "file": 9},
            {"id": ""},
            {"amount": None},
            {"id": "002"},
            {"id": "002"},
        ],
    )
    expected = [("", 600), ("", 600), ("001", 600), ("001", None), ("002", 600)]
    assert (
        collect_sorted_rows(
            payments.read_deduplicated_payments(spark, table), BENEFICIARY_ID, AMOUNT
        )
        == expected
    )


def test_balances_accumulate_across_batches_and_only_updates_are_written(
    spark, table, run
):
    run(
        lambda source: payments.stream_balances(spark, source, table),
        PAYMENTS,
        [{"amount": 0.004}, {"id": "002", "amount": None}, {"id": None}],
        [{"amount": 0.004}, {"month": 202501, "amount": 1.0}],
    )
    expected = [
        ("001", 202501, 202607, 2, 3, Decimal("1.01")),
        ("002", 202607, 202607, 1, 1, 0),
    ]
    assert collect_sorted_rows(payments.read_current_balances(spark, table)) == expected
    assert collect_sorted_rows(scan_table(spark, table, [1]), BENEFICIARY_ID) == [
        ("001",)
    ]


def test_delivery_monitor_counts_rows_by_file_arrival_week(spark, table, run):
    sunday = datetime(2026, 8, 9, 23, 59)
    monday = datetime(2026, 8, 10)
    files_df = LANDING.frame(
        spark, {"file": 1, "arrived": sunday}, {"file": 2, "arrived": monday}
    )
    municipalities_df = MUNICIPALITIES.frame(spark, {})
    run(
        lambda source: payments.stream_delivery_monitor(
            spark, source, lambda: files_df, lambda: municipalities_df, table
        ),
        PAYMENTS,
        [{"file": 2, "code": "x"}, {"month": 202606}, {"file": 404}],
        [{"code": "5555"}, {"code": None}],
    )
    expected = [
        (date(2026, 8, 3), 3, 0, 1, 1, 1800),
        (date(2026, 8, 10), 1, 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(payments.read_weekly_report(spark, table)) == expected


def test_new_checkpoint_cannot_overwrite_existing_log(spark, table, tmp_path):
    for i in range(2):
        PAYMENTS.write(tmp_path / f"arrived/{i}.parquet", {"id": str(i)})
    old_source, new_source = (
        Feed(str(tmp_path / "arrived"), str(tmp_path / name), files_per_batch=1)
        for name in ("old", "new")
    )
    payments.stream_deduplicated_payments(spark, old_source, table).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        payments.stream_deduplicated_payments(
            spark, new_source, table
        ).awaitTermination()
    assert collect_sorted_rows(
        payments.read_deduplicated_payments(spark, table), BENEFICIARY_ID
    ) == [("0",), ("1",)]


def test_keeps_latest_slice_by_arrival_time_regardless_of_processing_order(
    spark, table, run
):
    create_table(FACT.frame(spark, {"month": 202605}, {"month": 202606}, {}), table)
    files_df = LANDING.frame(
        spark,
        *(
            {"file": file_id, "arrived": datetime(2026, 8, 9 - file_id)}
            for file_id in (1, 2)
        ),
    )
    run(
        lambda source: facts.stream_replace_months(
            spark, source, lambda: files_df, table
        ),
        SLICES,
        [{"file": 1, "count": 10}, {"file": 404, "month": 202605}],
        [{"file": 2, "count": 20}, {"file": 2, "count": 21, "month": 202606}],
        [{"file": 1, "count": 10}],
    )
    expected = [(202605, None, 1), (202606, 2, 21), (202607, 1, 10), (202607, 1, 10)]
    assert (
        collect_sorted_rows(scan_table(spark, table), MONTH, FILE_ID, BENEFICIARY_COUNT)
        == expected
    )


def test_skips_backups_and_loads_or_quarantines_remaining_rows(spark, table, tmp_path):
    landing_dir = tmp_path / "dim_ and unificado"
    sample_factory = RESENT.without("file", "remark")
    schema = ", ".join(f"{name} string" for name in sample_factory.schema.names)
    source = Feed(str(landing_dir), str(tmp_path / "checkpoint"), schema=schema)
    # The malformed amount is synthetic test data.
    sample_factory.write(
        landing_dir / "julho + revisão.parquet", {}, {}, {"amount": "600,00"}
    )
    PAYMENTS.write(landing_dir / "copia_UNIFICADO.parquet", {})
    (landing_dir / "notas.txt").write_text("not a table")
    facts.stream_monthly_fact(spark, source, table).awaitTermination()
    assert collect_sorted_rows(
        scan_table(spark, table), BENEFICIARY_COUNT, TOTAL_PAID
    ) == [(2, 1200)]
    assert collect_sorted_rows(
        spark.read.parquet(source.quarantine), "bad_amount", "batch"
    ) == [(True, 0)]


def test_schema_mismatch_fails_stream_until_file_is_replaced(spark, table, tmp_path):
    source = Feed(str(tmp_path / "arrived"), str(tmp_path / "checkpoint"))
    path = tmp_path / "arrived/july.parquet"
    PAYMENTS.write(path, {}, headers=[*PAYMENTS.schema.names[:-1], "Valor Parcela"])
    with pytest.raises(
        StreamingQueryException, match="july.parquet lacks the declared columns"
    ):
        facts.stream_monthly_fact(spark, source, table).awaitTermination()
    assert scan_table(spark, table).isEmpty()

    PAYMENTS.without("file", "tax_number").write(path, {})
    facts.stream_monthly_fact(spark, source, table).awaitTermination()
    assert collect_sorted_rows(
        scan_table(spark, table), BENEFICIARY_COUNT, TOTAL_PAID
    ) == [(1, 600)]


def test_new_batch_does_not_reread_earlier_inputs_or_outputs(spark, table, tmp_path):
    source = Feed(
        str(tmp_path / "arrived"),
        str(tmp_path / "checkpoint"),
        files_per_batch=1,
        state_partitions=1,
    )
    for i in range(19):
        PAYMENTS.write(tmp_path / f"arrived/{i}.parquet", {}, {"id": str(i)})
    payments.stream_deduplicated_payments(spark, source, table).awaitTermination()

    # Deliberately corrupt the earlier input and output files so that any batch reading them fails.
    for file in [
        *get_input_files(scan_table(spark, table)),
        *Path(source.folder).iterdir(),
    ]:
        file.write_bytes(b"unreadable")
    PAYMENTS.write(tmp_path / "arrived/19.parquet", {}, {"id": "19"})
    payments.stream_deduplicated_payments(spark, source, table).awaitTermination()
    assert collect_sorted_rows(
        scan_table(spark, table).filter("batch = 19"), BENEFICIARY_ID
    ) == [("19",)]


def test_log_compaction_keeps_row_count_bounded(spark, table, run, monkeypatch):
    monkeypatch.setattr(logs, "SLOTS", 2)
    municipalities_df = MUNICIPALITIES.frame(spark, {})
    run(
        lambda source: payments.stream_delivery_monitor(
            spark, source, None, lambda: municipalities_df, table
        ),
        RESENT,
        *[[{}]] * 5,
    )
    assert payments.read_weekly_report(spark, table).groupBy().sum(
        "n_rows", "total_paid"
    ).first() == (5, 3000)
    assert scan_table(spark, table).count() <= 3


def test_plain_paths_are_filtered_without_per_row_decoding(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "benefitmart.streaming.feed.path_below",
        lambda *args: raise_error(args[-1]).cast("string"),
    )
    source = Feed(
        str(tmp_path / "arrived"), str(tmp_path / "checkpoint"), state_partitions=1
    )
    PAYMENTS.write(Path(source.folder, "July/part-0.parquet"), {}, {"month": 0})
    payments.stream_balances(spark, source, table).awaitTermination()
    assert collect_sorted_rows(
        payments.read_current_balances(spark, table), BENEFICIARY_ID, "n_payments"
    ) == [("001", 1)]


def test_excluded_paths_do_not_affect_state_or_quarantine(spark, table, tmp_path):
    source = Feed(
        str(tmp_path / "revisão [1] dim_"),
        str(tmp_path / "checkpoint"),
        state_partitions=1,
    )
    included_paths = [
        "A.PARQUET",
        "a.parquet",
        "b.parquet/0",
        "x]im_.parquet",
        "é +.parquet",
    ]
    for path in [
        *included_paths,
        "DIM_a.parquet",
        "Unificado/a.parquet",
        "a dim_.parquet",
        "dimenſ.parquet",
        "a.parquet.old",
    ]:
        PAYMENTS.write(Path(source.folder, path), {"id": path}, {"month": 0})
    payments.stream_balances(spark, source, table).awaitTermination()
    assert collect_sorted_rows(
        payments.read_current_balances(spark, table), BENEFICIARY_ID
    ) == [(path,) for path in included_paths]
    assert spark.read.parquet(source.quarantine).count() == len(included_paths)


def test_terminating_query_snapshots_state_to_avoid_changelog_replay(
    spark, table, tmp_path
):
    source = Feed(
        str(tmp_path / "arrived"), str(tmp_path / "checkpoint"), state_partitions=1
    )
    PAYMENTS.write(tmp_path / "arrived/0.parquet", {})
    with configured(
        spark,
        {
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
        },
    ):
        payments.stream_deduplicated_payments(spark, source, table).awaitTermination()
    PAYMENTS.write(tmp_path / "arrived/1.parquet", {}, {"id": "002"})
    payments.stream_deduplicated_payments(spark, source, table).awaitTermination()

    assert collect_sorted_rows(
        payments.read_deduplicated_payments(spark, table), BENEFICIARY_ID
    ) == [("001",), ("002",)]
    state_files = {
        file.name
        for file in Path(source.checkpoint, "state").rglob("*")
        if file.suffix in (".changelog", ".zip")
    }
    assert state_files == {"1.changelog", "2.zip"}
