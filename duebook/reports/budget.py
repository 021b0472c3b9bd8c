"""Budget versus actual invoiced spend, by department and cost centre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import TOTAL, null_to_zero, ratio, total
from duebook.functions.text import clean_text
from duebook.operators.subtotals import with_total_row


def spend_per_account(invoices: DataFrame) -> DataFrame:
    """Aggregate invoices of any status by account, giving the reports' ``account_spend`` input."""
    return invoices.groupBy(F.col("gl_account_id").alias("account_id")).agg(
        F.count("*").alias("invoice_count"), total("amount_usd").alias("actual_usd")
    )


def compare_to_budget(
    account_spend: DataFrame, accounts: DataFrame, budget_lines: DataFrame
) -> DataFrame:
    """Return budget, actual spend and variance for each budgeted department, with a total row.

    Spend outside these departments is reported by :func:`unbudgeted_spend`.
    """
    actuals = (
        accounts.join(account_spend, "account_id")
        .groupBy("department")
        .agg(total("actual_usd").alias("actual_usd"))
    )
    departments = _department_budgets(budget_lines).join(actuals, "department", "left")
    variance = (F.col("actual_usd") - F.col("budget_usd")).cast(TOTAL)
    return (
        with_total_row(departments, ["department"])
        .withColumns(
            {name: null_to_zero(name) for name in ("budget_usd", "actual_usd")}
        )
        .withColumns(
            {
                "variance_usd": variance,
                "variance_ratio": null_to_zero(ratio(variance, "budget_usd")),
                "budget_status": F.when(variance > 0, "Over").otherwise("Within"),
            }
        )
    )


def unbudgeted_spend(
    account_spend: DataFrame, accounts: DataFrame, budget_lines: DataFrame
) -> DataFrame:
    """Return unbudgeted spend by department. The department is null for unknown accounts."""
    reason = F.when(F.isnull("department"), "UNKNOWN_ACCOUNT").otherwise("NO_BUDGET")
    return (
        account_spend.join(accounts, "account_id", "left")
        .groupBy("department", reason.alias("reason"))
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            total("actual_usd").alias("actual_usd"),
        )
        .join(_department_budgets(budget_lines), "department", "left_anti")
    )


def spend_by_cost_center(account_spend: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return spend per department and cost centre, including zero spend, with a total row."""
    group_cols = ["department", "cost_center"]
    measures = ["invoice_count", "actual_usd"]
    spend = accounts.join(account_spend, "account_id", "left")
    return with_total_row(spend.select(*group_cols, *measures), group_cols).withColumns(
        {name: null_to_zero(name) for name in measures}
    )


def _department_budgets(budget_lines: DataFrame) -> DataFrame:
    return (
        budget_lines.groupBy(clean_text("department").alias("department"))
        .agg(total("budget_usd").alias("budget_usd"))
        .filter("department IS NOT NULL")
    )
