"""Header normalization, column alias resolution and schema alignment."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from benefitmart.columns import COLUMN_ALIASES
from benefitmart.errors import HeaderError
from benefitmart.operators.batches import canonicalize_headers
from benefitmart.operators.headers import (
    align_to_schema,
    normalize_header,
    normalize_headers,
    resolve_aliases,
)
from benefitmart.quality.queries import header_report
from tests.compare import run_sql
from tests.samples import PAYMENTS, frame, sort_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        ("MÊS COMPETÊNCIA", "mes_competencia"),
        ("\ufeffMês-Referência", "mes_referencia"),
        (" UF\t", "uf"),
        ("Nome\u00a0Município", "nome_municipio"),
        ("Nº  Doc.", "no__doc."),
    ],
)
def test_normalizes_header_variants(header, expected):
    assert normalize_header(header) == expected


@given(st.text())
def test_normalize_header_is_idempotent(header):
    assert normalize_header(normalize_header(header)) == normalize_header(header)


def test_normalize_headers_handles_dots_and_backticks(spark):
    df = normalize_headers(frame(spark, a=[1], b=[2]).toDF("Nº Doc.", "A`B"))
    assert (df.columns, df.collect()) == (["no_doc.", "a`b"], [(1, 2)])


def test_colliding_headers_raise_header_error(spark):
    with pytest.raises(HeaderError, match="' UF '"):
        normalize_headers(frame(spark, a=[1], b=[2]).toDF("UF", " UF "))


def test_alias_does_not_overwrite_canonical_column(spark):
    df = frame(
        spark, mes_competencia=[1], mes_referencia=[2], codigo_municipio_siafi=[3]
    )
    assert resolve_aliases(df).columns == [
        "mes_competencia",
        "mes_referencia",
        "cod_municipio_siafi",
    ]


def test_missing_required_column_raises_header_error(spark):
    with pytest.raises(HeaderError, match="valor_parcela"):
        canonicalize_headers(PAYMENTS.without("amount").frame(spark, {}))


def test_align_to_schema_applies_target_names_and_types_without_reordering(spark):
    df = frame(spark, extra=["x"], COUNT=["7"], uf=["SP"])
    aligned_df = align_to_schema(
        df, StructType.fromDDL("UF string, Count bigint, absent date")
    )
    assert aligned_df.dtypes == [
        ("extra", "string"),
        ("Count", "bigint"),
        ("UF", "string"),
    ]
    assert aligned_df.collect() == [("x", 7, "SP")]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_header_report_matches_load_behavior(spark, datasets, data):
    expected = []
    for file_id, headers in run_sql(
        "SELECT file_id, coalesce(header_names, []) FROM landing_files", datasets[data]
    ):
        names = [
            None if header is None else normalize_header(header) for header in headers
        ]
        layout = "reduced" if "total_beneficiarios" in names else "raw"
        for ordinal, (header, name) in enumerate(
            zip(headers, names, strict=True), start=1
        ):
            resolved = (
                COLUMN_ALIASES[name]
                if name in COLUMN_ALIASES and COLUMN_ALIASES[name] not in names
                else name
            )
            expected.append(
                (
                    file_id,
                    ordinal,
                    header,
                    name,
                    resolved,
                    name is not None and names.count(name) > 1,
                    layout,
                )
            )
    assert collect_sorted_rows(header_report(spark, datasets[data])) == sort_rows(
        expected
    )
