"""Report, listing and audit jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables, loads only what
it reads and returns the result DataFrame unevaluated.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from razao import tables as T
from razao.operators import audits, balances, export, insights, listings, merchants, reports
from razao.operators import transfers
from razao.operators.store import read_categories, read_ledger
from razao.session import work_dir


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, folder)


def _categories(spark: SparkSession, folder: str) -> DataFrame:
    return read_categories(spark, folder)


def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Net cash flow per month: count, total and mean, newest first."""
    return reports.monthly_report(_ledger(spark, folder))


def category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and mean per category, smallest total first."""
    return reports.category_report(_ledger(spark, folder), _categories(spark, folder))


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every category with its row count and absolute net total."""
    return reports.category_stats(_ledger(spark, folder), _categories(spark, folder))


def category_month_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and mean per month and category."""
    return reports.category_month_report(_ledger(spark, folder), _categories(spark, folder))


def account_month_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and mean per account and month."""
    return reports.account_month_report(_ledger(spark, folder))


def top_descriptions_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent description keys of each category."""
    return reports.top_descriptions_per_category(_ledger(spark, folder),
                                                 _categories(spark, folder))


def latest_transactions(spark: SparkSession, folder: str, n=listings.DEFAULT_LISTING_SIZE
                        ) -> DataFrame:
    """The newest ``n`` transactions with their category names."""
    return listings.latest_transactions(_ledger(spark, folder), _categories(spark, folder), n)


def review_queue(spark: SparkSession, folder: str, as_of: str = "2026-06-30") -> DataFrame:
    """The newest 100 transactions that need a category review."""
    return listings.review_queue(_ledger(spark, folder), _categories(spark, folder), as_of)


def list_categories(spark: SparkSession, folder: str) -> DataFrame:
    """All categories ordered by name."""
    return listings.list_categories(_categories(spark, folder))


def transactions_with_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with its category name."""
    return listings.transactions_with_category(_ledger(spark, folder),
                                               _categories(spark, folder))


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Categorised descriptions with their category names."""
    return listings.training_examples(_ledger(spark, folder), _categories(spark, folder))


def duplicate_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that look saved twice."""
    return audits.duplicate_ledger_rows(_ledger(spark, folder))


def ledger_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key, reference and domain violations of the stored ledger."""
    return audits.ledger_integrity_check(_ledger(spark, folder), _categories(spark, folder))


def account_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Account names typed in several ways."""
    return audits.account_name_variants(
        _ledger(spark, folder), T.read_table(spark, folder, T.STATEMENT_FILES))


def frequent_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Description keys holding at least half a percent of the rows."""
    return audits.frequent_descriptions(_ledger(spark, folder))


def approx_distinct_descriptions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct description keys per month."""
    return audits.approx_distinct_descriptions_by_month(_ledger(spark, folder))


def approx_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per category."""
    return audits.approx_amount_quantiles_by_category(_ledger(spark, folder),
                                                      _categories(spark, folder))


def format_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-width display lines of the ledger."""
    return audits.format_statement_lines(_ledger(spark, folder))


def repair_double_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions with doubly encoded UTF-8 undone."""
    return audits.repair_descriptions(_ledger(spark, folder))


def featurize_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """The word tokens the categorizer sees for each description."""
    return audits.description_tokens(_ledger(spark, folder))


def running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Running balance of each account in date order."""
    return balances.running_balance(_ledger(spark, folder))


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants charged in three or more consecutive months, per account."""
    return insights.recurring_payments(_ledger(spark, folder))


def merchant_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Money spent at and received from each merchant, however its name is written."""
    return merchants.merchant_spending(_ledger(spark, folder))


def cash_flow_without_transfers(spark: SparkSession, folder: str, out_dir: str | None = None
                                ) -> DataFrame:
    """Income and spending per account and month, without moves between one's own accounts.

    The transfers found are written to the new folder ``transfers`` in
    ``out_dir``, as pairs of ledger ids.
    """
    ledger = _ledger(spark, folder)
    rows = transfers.transfer_rows(ledger)
    target = os.path.join(out_dir or work_dir(spark, "cash-flow"), "transfers")
    transfers.transfer_pairs(rows).write.parquet(target)
    return transfers.cash_flow(ledger, rows)


def category_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's monthly total against the previous month."""
    return insights.category_month_change(_ledger(spark, folder), _categories(spark, folder))


def export_reports(spark: SparkSession, folder: str, out_dir: str | None = None,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Write both reports as stamped CSV files and return their rows.

    ``run_ts`` stamps the file names; it defaults to the time of the call.
    """
    target = out_dir or work_dir(spark, "reports")
    when = run_ts or dt.datetime.now(dt.timezone.utc)
    return export.export_reports(_ledger(spark, folder), _categories(spark, folder), target, when)
