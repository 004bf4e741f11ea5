import pytest

from tallyard import Warehouse
from tallyard.operators.checks import ChecksFailed, report, assert_checks_passed
from tallyard.plans.assertions import key_checks
from tests.rows import account
from tests.support import by_key, frame, sources


def test_blank_and_duplicate_keys_are_violations(spark):
    tables = sources(
        spark,
        crm_accounts=[{"account_id": key} for key in ("A", " A", None, "  ")],
        fx_rates_daily=[
            ("2026-06-30", "EUR", 1),
            ("2026-06-30", "EUR", 2),
            (None, "EUR", 1),
            ("2026-06-30", "GBP", 1),
        ],
    )
    failed_df = report(key_checks(Warehouse(tables))).filter("NOT passed")
    assert by_key(failed_df, "check_name", "violations") == {
        "accounts_key_not_null": 2,
        "accounts_unique_key": 2,
        "fx_unique_key": 2,
    }


def test_duplicate_accounts_do_not_fan_out_in_hierarchy(spark):
    accounts = [account("root"), account("child", parent_account_id="root")] * 30
    hierarchy_df = Warehouse(sources(spark, crm_accounts=accounts)).account_hierarchy
    assert by_key(hierarchy_df, "account_id", "hierarchy_depth") == {
        "root": 0,
        "child": 1,
    }


def test_data_quality_error_lists_all_failed_checks(spark):
    checks_df = report(
        [
            frame(
                spark,
                "check_name string, violations long",
                [("one", 2), ("two", 0), ("three", 5)],
            )
        ]
    )
    with pytest.raises(ChecksFailed) as exc_info:
        assert_checks_passed(checks_df)
    assert str(exc_info.value).splitlines()[1:] == [
        "  one: expected 0, actual 2",
        "  three: expected 0, actual 5",
    ]
    assert_checks_passed(checks_df.filter("passed"))
