"""Test the CLI commands as a scheduler would invoke them."""

import pytest

from benefitmart import workspace
from benefitmart.cli import main
from benefitmart.columns import MONTH, UPLIFTED_TOTAL
from benefitmart.tables.catalog import describe_table
from tests.samples import FACT, PAYMENTS, RESENT, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_command(*args) -> str:
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


def test_lifecycle_of_table_identified_only_by_location(spark, run, tmp_path):
    raw_dir = tmp_path / "raw"
    landing_dir = tmp_path / "landing"
    location = tmp_path / "fact"
    for period in (202606, 202607):
        PAYMENTS.write(raw_dir / f"{period}_fato.parquet", {"month": period})

    def make_table_args() -> list:
        """Return CLI arguments with a fresh table name, since a new session's catalog would not have the previous one."""
        return [workspace.new_scratch_table_name(spark, "fact"), "--location", location]

    assert "202607_fato_redz.parquet" in run("prepare", raw_dir, landing_dir)
    assert "Wrote 1 slices and kept 1" in run("backfill", raw_dir, landing_dir)
    assert "Replaced months: [202606, 202607]" in run(
        "load", landing_dir, *make_table_args()
    )
    assert "Replaced months: [202607]" in run(
        "close", raw_dir, *make_table_args(), "--min-month-share", "0.8"
    )
    assert "Files after: 2" in run("compact", *make_table_args())
    assert "max_cod_municipio_siafi" in run(
        "zorder", *make_table_args(), "--months", 202606
    )
    assert "Rewritten months: [202607]" in run(
        "restate", *make_table_args(), "--uplift-factor", 2
    )
    run("delete", *make_table_args(), "--months", 202606)
    assert "202606" not in run("totals", *make_table_args())
    assert collect_sorted_rows(
        spark.read.parquet(str(location)), MONTH, UPLIFTED_TOTAL
    ) == [(202607, 1200)]


def test_load_accepts_local_formats_only_with_repair_flag(run, table, tmp_path):
    # The locale-formatted amount is synthetic test data.
    RESENT.write(tmp_path / "july.parquet", {}, {"amount": "1.050,00"})
    assert "|600.00" in run("load", tmp_path, table)
    assert "|1650.00" in run("load", tmp_path, table, "--repair-local-formats")


def test_follow_ingests_only_new_files(spark, run, table, tmp_path):
    for name in ("first", "second"):
        PAYMENTS.write(tmp_path / f"arrived/{name}.parquet", {})
        output = run(
            "follow", tmp_path / "arrived", tmp_path / "checkpoint", table, "--atomic"
        )
    assert "1200.00" in output
    assert describe_table(spark, table).atomic


def test_query_prints_or_writes_results(spark, run, datasets, tmp_path):
    assert "soma_valor_pago" in run("query", "operators.stored_totals", datasets["odd"])
    run(
        "query",
        "operators.stored_preview",
        datasets["odd"],
        "--out",
        tmp_path / "preview",
    )
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 5


def test_failed_command_prints_error_and_returns_nonzero_exit_code(
    capsys, table, tmp_path
):
    assert main(["load", str(tmp_path), table]) == 1
    assert "no fact files" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        ["delete", "t"],
        ["delete", "t", "--months", "202613"],
        ["restate", "t", "--uplift-factor", "1,15"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_preview_convert_and_sync_unpartitioned_table(spark, run, table, tmp_path):
    FACT.frame(spark, {"month": 202606}).write.saveAsTable(table)
    for period in (202606, 202607):
        PAYMENTS.write(tmp_path / f"raw/{period}_fato.parquet", {"month": period})
    landing_dir = tmp_path / "landing"
    assert "202606_fato_redz" in run(
        "prepare", tmp_path / "raw", landing_dir, "--extract", "202606_fato.parquet"
    )
    assert "Would replace: [202606]" in run("preview", landing_dir, table)
    assert "Converted" in run("convert", table)
    assert "Rewritten months: [202606]" in run(
        "sync", landing_dir, table, "--min-files", 2
    )
    assert "Rewritten months: []" in run("sync", landing_dir, table)
    assert run("superseded", table).strip() == ""
