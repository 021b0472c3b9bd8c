"""Test report boundary conditions on small, manually verified datasets."""

from collections import Counter
from decimal import Decimal

import pytest

from duebook.controls.jobs import raw_row_sample
from duebook.reports import budget, duplicates, jobs, matching
from duebook.sql_definitions import with_definitions
from tests.support import (
    account,
    create_books,
    invoice,
    collect_dict,
    order,
    payment,
    create_raw_df,
    collect_rows,
    run_sql,
    settings,
    write_tables,
)


def test_match_status_uses_exact_variance_and_exception_type_uses_rounded(spark):
    billed_amounts = {"a": "1050.00", "b": "1050.04", "c": "1050.05", "d": "949.95"}
    orders = [order(po_id, po_amount="1000") for po_id in billed_amounts]
    orders += [order("negative", po_amount="-100"), order("zero", po_amount="0")]
    amounts = billed_amounts | {"negative": "-200", "zero": "1"}
    invoices = [
        invoice(po_id, po_id=po_id, amount=amount) for po_id, amount in amounts.items()
    ]
    books = create_books(spark, raw_purchase_orders=orders, raw_invoices=invoices)
    report_df = matching.build_match_report(
        books.orders, books.invoices, books.versions
    )
    assert collect_rows(
        report_df, "po_id", "pct_variance", "match_status", "exception_type"
    ) == [
        ("a", 5, "Matched", "Within tolerance"),
        ("b", 5, matching.EXCEPTION, "Within tolerance"),
        ("c", Decimal("5.01"), matching.EXCEPTION, matching.OVER_BILLED_ADVICE),
        ("d", Decimal("-5.01"), matching.EXCEPTION, matching.UNDER_BILLED_ADVICE),
        ("negative", 100, "Matched", matching.OVER_BILLED_ADVICE),
        ("zero", None, "Cannot assess - zero or missing PO value", "Unassessable"),
    ]


def test_partial_invoices_are_aggregated_before_matching(spark):
    invoices = [invoice("I2", amount="70"), invoice("I10", amount="30")]
    books = create_books(spark, raw_purchase_orders=[order()], raw_invoices=invoices)
    report_df = matching.build_match_report(
        books.orders, books.invoices, books.versions
    )
    assert collect_rows(report_df, "invoice_ids", "match_status") == [
        ("I10, I2", "Matched")
    ]


def test_duplicates_pair_within_three_days_and_cluster_transitively(spark):
    days = {"d": "01", "a": "04", "b": "07", "far": "11"}
    rows = [
        invoice(invoice_id, invoice_date=f"2026-01-{day}")
        for invoice_id, day in days.items()
    ]
    invoices_df = create_books(spark, raw_invoices=rows).invoices
    pairs_df = duplicates.find_suspected_pairs(invoices_df)
    assert collect_rows(pairs_df, "invoice_1", "invoice_2", "days_apart") == [
        ("a", "b", 3),
        ("a", "d", 3),
    ]
    cases = collect_rows(
        duplicates.group_duplicate_cases(invoices_df),
        "invoice_id",
        "cluster_id",
        "cluster_exposure_usd",
    )
    assert cases == [("a", "d", 200), ("b", "d", 200), ("d", "d", 200)]


def test_all_spend_is_reported_as_budgeted_or_unbudgeted(spark):
    books = create_books(
        spark,
        raw_gl_accounts=[account("A1"), account("A2", department="Lab")],
        raw_invoices=[
            invoice(account_id, gl_account_id=account_id)
            for account_id in ("A1", "A2", "A3")
        ],
    )
    budget_df = create_raw_df(
        spark, "budget_lines", [{"department": " Plant", "budget_usd": Decimal(80)}]
    )
    tables = budget.spend_per_account(books.invoices), books.accounts, budget_df
    assert collect_rows(budget.compare_to_budget(*tables))[0] == (
        False,
        "Plant",
        80,
        100,
        20,
        0.25,
        "Over",
    )
    unbudgeted = collect_dict(budget.unbudgeted_spend(*tables), "reason", "actual_usd")
    assert unbudgeted == {"NO_BUDGET": 100, "UNKNOWN_ACCOUNT": 100}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
class TestEstimates:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    def test_distinct_counts_are_within_five_percent(self, spark, data_dir):
        exact_sql = """
            SELECT department, period, count(*), count(DISTINCT vendor_id), count(DISTINCT po_id)
            FROM (
                SELECT coalesce(department, 'Unknown') AS department, vendor_id, po_id,
                       unnest([year(invoice_date + INTERVAL 9 MONTH)::VARCHAR, 'All']) AS period
                FROM clean_invoices LEFT JOIN clean_accounts ON account_id = gl_account_id
            ) GROUP BY ALL
        """
        exact_counts = sorted(run_sql(data_dir, with_definitions(exact_sql))[1])
        estimates = collect_rows(jobs.approx_active_vendors(spark, data_dir))
        assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
        for estimated_row, exact_row in zip(estimates, exact_counts):
            assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05)

    def test_finds_all_dominant_vendors_within_error_bound(self, spark, data_dir):
        exact_sql = """
            SELECT vendor_id, sum(amount_usd) FROM clean_invoices WHERE amount_usd > 0 GROUP BY 1
        """
        exact_spend = dict(run_sql(data_dir, with_definitions(exact_sql))[1])
        total_spend = sum(exact_spend.values())
        estimates = collect_rows(jobs.approx_dominant_vendors(spark, data_dir))
        assert {row[0] for row in estimates} >= {
            key for key in exact_spend if exact_spend[key] >= total_spend / 500
        }
        for vendor_id, estimate, reported_total in estimates:
            assert reported_total == total_spend
            assert exact_spend[vendor_id] >= total_spend * Decimal("0.0015")
            assert abs(estimate - exact_spend[vendor_id]) <= total_spend * Decimal(
                "0.0005"
            )

    def test_sample_is_subset_of_source_and_deterministic_per_seed(
        self, spark, data_dir
    ):
        all_rows_sql = """
            SELECT table_name, array_to_string([coalesce(cell, '') FOR cell IN cells], '|')
            FROM extract_rows
        """
        source_rows = run_sql(data_dir, with_definitions(all_rows_sql))[1]
        sample = collect_rows(raw_row_sample(spark, data_dir))
        assert Counter((name, row) for name, _, row in sample) <= Counter(source_rows)
        table_names = sorted({name for name, _ in source_rows})
        assert [row[:2] for row in sample] == [
            (name, n) for name in table_names for n in range(1, 6)
        ]
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
            assert collect_rows(raw_row_sample(spark, data_dir)) == sample
        assert (
            not source_rows
            or collect_rows(raw_row_sample(spark, data_dir, seed=1)) != sample
        )


def test_duplicate_rows_are_sampled_in_proportion_to_frequency(spark, tmp_path):
    rows = [account("common")] * 900 + [account(f"rare {i}") for i in range(100)]
    sample_df = raw_row_sample(
        spark, write_tables(tmp_path, raw_gl_accounts=rows), size=200
    )
    assert 160 < sample_df.filter("raw_row LIKE 'common%'").count() < 195
