"""Loading from the landing directory into the fact table."""

import pytest
from benefitmart.columns import MONTH, TOTAL_PAID
from benefitmart.plans.strict import load_all_or_nothing
from benefitmart.tables import catalog
from benefitmart.tables.catalog import scan_table
from benefitmart.tables.writes import create_table
from tests.samples import FACT, RESENT, SLICES, collect_sorted_rows

SLICE_FILE = SLICES.without("file", "layout", "other_code")


def test_single_invalid_row_rejects_entire_delivery(spark, table):
    create_table(FACT.frame(spark, {"month": 202606}, {}, {}), table)
    deliveries_df = RESENT.frame(
        spark,
        {"file": 1},
        {"file": 2, "month": "202606"},
        {"file": 2, "amount": "600,00"},
    )
    loaded, rejected = load_all_or_nothing(deliveries_df, table)
    assert (loaded.status, loaded.reason, loaded.table_rows, loaded.table_total) == (
        "loaded",
        None,
        2,
        700,
    )
    assert (rejected.status, rejected.n_rows, rejected.n_bad, rejected.table_total) == (
        "refused",
        2,
        1,
        700,
    )
    assert "malformed amount" in rejected.reason
    assert collect_sorted_rows(scan_table(spark, table), MONTH, TOTAL_PAID) == [
        (202606, 100),
        (202607, 600),
    ]
