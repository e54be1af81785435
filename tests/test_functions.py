"""Test the month, code, money and name functions on boundary values. The malformed values are synthetic."""

import random
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, when

from benefitmart import Rules
from benefitmart.functions import codes, money, months, names
from benefitmart.session import configured
from tests.samples import frame, collect_sorted_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply_to_values(column_fn, values, data_type=None) -> dict:
        df = frame(spark, value=pa.array(list(values), data_type))
        return dict(
            zip(
                values,
                (row[0] for row in df.select(column_fn("value")).collect()),
                strict=True,
            )
        )

    return apply_to_values


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_cast_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def to_micros(value: float | str) -> int:
    return int(Decimal(str(value)).scaleb(6).to_integral_value(ROUND_HALF_UP))


@pytest.mark.usefixtures("any_cast_mode")
@pytest.mark.parametrize(
    "expected",
    [
        {
            190001: 190001,
            299912: 299912,
            189912: None,
            300001: None,
            202600: None,
            202613: None,
            None: None,
        },
        {
            " 202607 ": 202607,
            "0202607": None,
            "+202607": None,
            "202607\n": None,
            "07/2026": None,
        },
        {"": None, "２０２６０７": None},
        {202607.0: 202607, 202607.5: None, 1e300: None},
        {2**32 + 202607: None},
    ],
)
def test_to_period_accepts_only_valid_months(evaluate, expected):
    assert evaluate(months.to_period, expected) == expected


def test_period_to_date_returns_first_day_of_month(evaluate):
    expected = {
        202612: date(2026, 12, 1),
        190001: date(1900, 1, 1),
        202613: None,
        None: None,
    }
    assert evaluate(months.period_to_date, expected) == expected


def test_month_numbers_are_consecutive_and_round_trip(spark):
    periods = [
        year * 100 + month for year in (1999, 2000, 2001) for month in range(1, 13)
    ]
    month_number = months.month_number("period")
    rows = collect_sorted_rows(
        frame(spark, period=periods).select(
            month_number, months.number_to_period(month_number)
        )
    )
    assert rows == list(enumerate(periods, start=rows[0][0]))


def test_period_from_name_extracts_first_six_consecutive_digits_of_file_name(evaluate):
    expected = {
        "a/202607_fato.parquet": 202607,
        "202501/x.parquet": None,
        "lote_20261019": 202610,
        "12345_6": None,
    }
    assert evaluate(months.period_from_name, expected) == expected


@pytest.mark.usefixtures("any_cast_mode")
def test_municipality_codes_must_have_one_to_nine_digits(evaluate):
    valid_codes = {
        "0643": 643,
        "643": 643,
        " 643 ": 643,
        "999999999": 999_999_999,
        None: None,
    }
    assert evaluate(codes.municipality_key, valid_codes) == valid_codes
    assert not any(evaluate(codes.is_malformed_code, valid_codes).values())
    assert all(
        evaluate(
            codes.is_malformed_code,
            ["", " ", "x", "-1", "+1", "1.0", "643\t", "0000000001"],
        ).values()
    )
    assert evaluate(codes.is_malformed_code, [643, -1, 10**9]) == {
        643: False,
        -1: True,
        10**9: True,
    }


def test_first_non_null_code_takes_precedence(spark):
    df = frame(spark, first=["1", None, "x", None], second=["x", "2", "3", None])
    is_malformed = codes.is_malformed_code("first", "second")
    result = df.select(
        is_malformed, when(~is_malformed, codes.municipality_key("first", "second"))
    ).collect()
    assert result == [(False, 1), (False, 2), (True, None), (False, None)]


@pytest.mark.usefixtures("any_cast_mode")
def test_amounts_must_be_plain_decimals_below_one_trillion(evaluate):
    assert not any(
        evaluate(
            money.is_malformed_amount, ["600", " -0.5 ", "0000999999999999.99", None]
        ).values()
    )
    assert all(
        evaluate(
            money.is_malformed_amount,
            ["", "600,00", "NaN", "1e3", ".5", "5.", "1" + "0" * 12],
        ).values()
    )
    assert not any(
        evaluate(money.is_malformed_amount, [0.0, -999_999_999_999.99, None]).values()
    )
    assert all(
        evaluate(
            money.is_malformed_amount, [1e12, -1e12, float("nan"), float("inf")]
        ).values()
    )


@pytest.mark.usefixtures("any_cast_mode")
def test_to_micros_matches_decimal_rounding_at_every_magnitude(evaluate):
    rng = random.Random(0)
    amount_strings = [
        "0.0000005",
        "-0.0000005",
        "0.00000049999999999999999",
        "999999999.9999995",
        "999999999999.999999",
    ]
    for _ in range(2000):
        integer_part = rng.randrange(10 ** rng.randint(1, 12))
        fractional_part = "".join(rng.choices("0459", k=rng.randint(1, 9)))
        amount_strings.append(
            f"{rng.choice(['', '-'])}{integer_part}.{fractional_part}"
        )
    for values in (amount_strings, [float(text) for text in amount_strings]):
        assert evaluate(money.to_micros, values) == {
            value: to_micros(value) for value in values
        }


def test_sums_are_exact_beyond_int64_range(spark):
    micros = [999_999_999_999_999_999] * 50 + [-1, -1_000_001, 7, None]
    df = frame(spark, key=[1] * len(micros) + [2], micros=[*micros, None])
    sums_df = df.groupBy("key").agg(
        money.exact_sum("micros"), money.sum_micros("micros")
    )
    assert collect_sorted_rows(sums_df) == [
        (1, Decimal("49999999999998.999955"), Decimal("49999999999999.00")),
        (2, None, 0),
    ]


def test_amounts_round_half_away_from_zero(evaluate):
    expected = {
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        2.675: Decimal("2.68"),
        0.0049995: Decimal("0.01"),
    }
    assert (
        evaluate(
            lambda value: money.to_money(money.from_micros(money.to_micros(value))),
            expected,
        )
        == expected
    )


def test_uplift_applies_from_effective_month(evaluate):
    total = lit(Decimal("1350.50"))
    expected = {
        202606: Decimal("1350.50"),
        202607: Decimal("1553.62"),
        None: Decimal("1350.50"),
    }
    assert (
        evaluate(lambda period: money.apply_uplift(total, period), expected) == expected
    )

    custom_rules = Rules(uplift_since=202606, uplift_factor=Decimal(2))
    assert evaluate(
        lambda period: money.apply_uplift(total, period, custom_rules), [202606]
    ) == {202606: 2701}


def test_first_token_splits_only_on_ascii_space(evaluate):
    expected = {
        "  ana  teste": "ana",
        "ANA\tLUZ X": "ANA\tLUZ",
        "ANA\u00a0LUZ": "ANA\u00a0LUZ",
        "  ": "",
        None: None,
    }
    assert evaluate(names.first_token, expected) == expected


def test_gender_label_is_feminine_only_for_names_ending_in_ascii_a(evaluate):
    assert set(evaluate(names.gender_label, ["MARIA", "ana", "LUCA"]).values()) == {
        "Feminino"
    }
    assert set(
        evaluate(
            names.gender_label, ["TAINÁ", "TAINA\u0301", "ANA\n", "", None]
        ).values()
    ) == {"Masculino"}


def test_ascii_folding_matches_nfkd_normalisation(evaluate):
    texts = [
        " São João ",
        "Sa\u0303o\u00a0Joa\u0303o",
        "ﬁm²",
        "ß名",
        "",
        "".join(map(chr, range(1, 0x250))),
    ]
    ascii_by_text = {
        text: "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))
        for text in texts
    }
    expected = {None: None} | {
        text: ascii_text.strip(" ").upper()
        for text, ascii_text in ascii_by_text.items()
    }
    assert evaluate(names.fold, expected) == expected


def test_gender_label_and_municipality_key_handle_uncleaned_input(spark):
    primary_codes = pa.array(["x", "-5", None])
    fallback_codes = pa.array(["643", None, "0643"])
    df = frame(
        spark,
        name=["MARIA ", " JOSE ", None],
        first=primary_codes,
        second=fallback_codes,
    )
    result = df.select(
        names.gender_label("name"), codes.municipality_key("first", "second")
    ).collect()
    assert result == [("Feminino", None), ("Masculino", None), ("Masculino", 643)]
