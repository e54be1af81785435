"""Landing file discovery and classification on a real filesystem."""

from pathlib import Path

import pytest
from benefitmart.sources.landing import classify_files, get_latest_extract, list_landing
from tests.samples import PAYMENTS, collect_sorted_rows


def create_landing_files(root, *paths):
    for path in paths:
        PAYMENTS.write(root / path, {})
    return str(root)


def get_file_verdicts(spark, root):
    return dict(
        collect_sorted_rows(
            classify_files(list_landing(spark, root)), "file_path", "verdict"
        )
    )


def test_reduced_files_take_precedence_over_all_raw_files(spark, tmp_path):
    expected = {
        "raw/202607_fato.parquet": "hidden",
        "novos/revisão 2/202606_REDZ.PARQUET": "selected",
        "Redz 100%/[antigo].parquet": "selected",
        "DIM_uf.parquet": "excluded",
        "t/0.checkpoint.parquet": "excluded",
        "notas_redz.txt": "not_parquet",
    }
    root = create_landing_files(
        tmp_path,
        *expected,
        "t/_delta_log/0.parquet",
        "t/_delta_log/1.json",
        "Dimensoes/202607_redz.parquet"
    )
    assert get_file_verdicts(spark, root) == expected | {
        "t/_delta_log": "excluded",
        "Dimensoes": "excluded",
    }


def test_listing_includes_hidden_and_empty_files_but_skips_internal_paths(
    spark, tmp_path
):
    (tmp_path / "empty.parquet").touch()
    hidden_paths = ["_novos/a.parquet", "_b.parquet", ".c.parquet"]
    root = create_landing_files(
        tmp_path,
        *hidden_paths,
        "_quarantine/x/part-0.parquet",
        "_writing_1/part-0.parquet",
        "out/_SUCCESS"
    )
    assert get_file_verdicts(spark, root) == dict.fromkeys(
        [*hidden_paths, "empty.parquet"], "selected"
    )


def test_root_directory_name_does_not_affect_classification(spark, tmp_path):
    root = create_landing_files(
        tmp_path / "dim_redz [ção] {x}", "a.parquet", "populacao_redz.parquet"
    )
    assert get_file_verdicts(spark, root + "/") == {
        "a.parquet": "selected",
        "populacao_redz.parquet": "excluded",
    }


def test_latest_extract_is_last_top_level_match_by_name(spark, tmp_path):
    paths = [
        "202608_a_fato.parquet",
        "202607_b_fato.parquet",
        "z/202609_fato.parquet",
        "202610_FATO.parquet",
    ]
    latest_df = get_latest_extract(
        list_landing(spark, create_landing_files(tmp_path, *paths))
    )
    assert collect_sorted_rows(latest_df, "file_path", "name_period") == [
        (paths[0], 202608)
    ]
