"""Runnable jobs: each takes a session and the folder holding the exported
tables (statement_files, statement_lines, category_replies, ledger_rows,
category_corrections, category_rules as Parquet) and returns its result as
a DataFrame.  Jobs that write tables write below the session's shared
folder (spark.checkpoint.dir)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import answers, audits, categorize, corrections, layouts, learn, quality, reports, spending, statements
from ledgerflow.operators.model import KeywordModel, categorize_with_model as ask_model
from ledgerflow.plans import merge
from ledgerflow.plans.ingest import ingest_statements as run_ingest
from ledgerflow.plans.ingest import recorded_replies
from ledgerflow.plans.ledger import Ledger
from ledgerflow.runtime import new_work_dir
from ledgerflow.sources import tables as T

log = logging.getLogger("ledgerflow.jobs")


def _st(spark, d):
    return T.statement_files(spark, d), T.statement_lines(spark, d)


# -- statement files -----------------------------------------------------------------


def list_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.list_statement_files(T.statement_files(spark, tables_dir))


def source_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.source_check(spark, T.statement_files(spark, tables_dir))


def csv_file_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.csv_file_filter(T.statement_files(spark, tables_dir))


def account_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.account_types(T.statement_files(spark, tables_dir))


def account_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.account_names(T.statement_files(spark, tables_dir))


def drop_layout_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.drop_layout_columns(T.statement_files(spark, tables_dir))


def canonical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.canonical_columns(T.statement_files(spark, tables_dir))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.header_layouts(T.statement_files(spark, tables_dir))


def read_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.read_statements(*_st(spark, tables_dir))


def empty_statement_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.empty_statement_check(*_st(spark, tables_dir))


def row_width_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.row_width_check(*_st(spark, tables_dir))


def null_token_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.null_token_cleanup(*_st(spark, tables_dir))


def amount_parse_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.amount_parse_check(*_st(spark, tables_dir))


def statement_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.statement_month(*_st(spark, tables_dir))


def period_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.period_labels(*_st(spark, tables_dir))


def statement_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.statement_problems(*_st(spark, tables_dir))


def normalize_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.normalize_statements(*_st(spark, tables_dir))


def union_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.union_accounts(*_st(spark, tables_dir))


def classifier_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.classifier_fields(normalize_statements(spark, tables_dir))


def pending_card_debits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.pending_card_debits(*_st(spark, tables_dir))


def duplicate_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_statement_files(*_st(spark, tables_dir))


def missing_statement_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.missing_statement_months(*_st(spark, tables_dir))


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    tz = spark.conf.get("spark.sql.session.timeZone")
    return audits.late_file_arrivals(*_st(spark, tables_dir), session_time_zone=tz)


def identical_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.identical_purchases(*_st(spark, tables_dir))


def chequing_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.chequing_balance_check(*_st(spark, tables_dir))


# -- categorising ---------------------------------------------------------------------


def transaction_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorize.transaction_text(classifier_fields(spark, tables_dir))


def category_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorize.category_prompt(classifier_fields(spark, tables_dir))


def distinct_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorize.distinct_prompts(classifier_fields(spark, tables_dir))


def clean_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorize.clean_category(T.category_replies(spark, tables_dir))


def category_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorize.category_errors(T.category_replies(spark, tables_dir))


def attach_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorize.attach_model_replies(T.category_replies(spark, tables_dir))


def rule_categorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorize.rule_categorize(T.ledger_rows(spark, tables_dir), T.category_rules(spark, tables_dir))


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorize.rule_coverage(T.ledger_rows(spark, tables_dir), T.category_rules(spark, tables_dir))


def unanswered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted statement lines with no recorded model reply; the ingest would
    store them with a null category."""
    norm = normalize_statements(spark, tables_dir)
    answered = T.category_replies(spark, tables_dir).select("file_id", "line_no").distinct()
    return norm.join(answered, ["file_id", "line_no"], "left_anti").select("file_id", "line_no", "MonthYear", "Description")


def categorize_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row categorised through the model backend; the offline
    keyword model built from the rule table answers in place of a remote
    language model."""
    rules = categorize.load_rules(T.category_rules(spark, tables_dir))
    ledger = T.ledger_rows(spark, tables_dir)
    out = ask_model(ledger, lambda: KeywordModel(rules))
    return out.select("txn_id", "Category", "failed")


def learned_categorizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = T.ledger_rows(spark, tables_dir)
    corrections = T.category_corrections(spark, tables_dir)
    trained = learn.train_categorizer(ledger, corrections)
    if trained.model is not None:
        path = new_work_dir(spark, "category-model")
        trained.model.write().overwrite().save(f"{path}/model")
        spark.createDataFrame(
            [(trained.accuracy, trained.baseline, trained.train_rows, trained.test_rows)],
            "accuracy double, majority_baseline double, train_rows long, test_rows long",
        ).write.parquet(f"{path}/held_out_metrics")
        log.info(
            "saved category model to %s; held-out accuracy %.4f (majority baseline %.4f)",
            path,
            trained.accuracy or 0.0,
            trained.baseline or 0.0,
        )
    return trained.predict(ledger)


def correction_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncorrected rows the learned categoriser confidently labels otherwise."""
    return learn.correction_backlog(T.ledger_rows(spark, tables_dir), T.category_corrections(spark, tables_dir))


def category_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorize.category_model_evaluation(
        T.ledger_rows(spark, tables_dir), T.category_corrections(spark, tables_dir)
    )


# -- ingest ---------------------------------------------------------------------------


def ingest_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full ingest into a new ledger, leaving out files with problems.  The
    recorded model replies stand in for live model calls."""
    files, lines = _st(spark, tables_dir)
    replies = T.category_replies(spark, tables_dir)
    ledger = Ledger.in_work_dir(spark, "ledger")
    result = run_ingest(spark, files, lines, recorded_replies(replies), ledger, skip_bad_files=True)
    return result.appended


def merge_statements_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All statements loaded into a new ledger under a key, each transaction once."""
    files, lines = _st(spark, tables_dir)
    return merge.merge_statements_once(Ledger.in_work_dir(spark, "ledger"), files, lines)


def reuse_model_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines have an answer already, and which prompts need a call or another try."""
    fields = statements.normalize_statements(*_st(spark, tables_dir))
    return answers.reuse_model_answers(fields, T.category_replies(spark, tables_dir))


# -- ledger reports -------------------------------------------------------------------


def _ledger(spark, d):
    return T.ledger_rows(spark, d)


def scan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.scan_transactions(_ledger(spark, tables_dir))


def card_debits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.scan_transactions(reports.card_debits(_ledger(spark, tables_dir)))


def absolute_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.absolute_amount(_ledger(spark, tables_dir))


def parse_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.parse_month_labels(_ledger(spark, tables_dir))


def month_label_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_label_check(_ledger(spark, tables_dir))


def monthly_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_expense(_ledger(spark, tables_dir))


def months_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.months_in_order(reports.monthly_expense(_ledger(spark, tables_dir)))


def monthly_expense_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report.  Labels that do not name a month are left out of
    the series and reported in the log."""
    path = new_work_dir(spark, "monthly-totals")
    reports.monthly_expense(_ledger(spark, tables_dir)).write.parquet(path)  # one row per label, read twice below
    totals = spark.read.parquet(path)
    bad = reports.unparsable_labels(totals).count()
    if bad:
        log.warning("%d statement labels are not months and are left out of the series (see the totals in %s)", bad, path)
    return reports.months_in_order(totals)


def monthly_spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_spend_by_category(_ledger(spark, tables_dir))


def category_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_drift_by_month(_ledger(spark, tables_dir))


def monthly_spend_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_spend_by_account(_ledger(spark, tables_dir))


def account_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_spend_share(_ledger(spark, tables_dir))


def net_flow_by_account_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.net_flow_by_account_month(_ledger(spark, tables_dir))


def rolling_expense_3m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_expense_3m(_ledger(spark, tables_dir))


def month_over_month_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_over_month_expense(_ledger(spark, tables_dir))


def top_merchants_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_merchants_by_month(_ledger(spark, tables_dir))


def largest_debits_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.largest_debits_per_month(_ledger(spark, tables_dir))


def refunds_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refunds_by_month(_ledger(spark, tables_dir))


def spend_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spend_by_weekday(_ledger(spark, tables_dir))


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_transactions(_ledger(spark, tables_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_amount_quantiles_by_category(_ledger(spark, tables_dir))


def approx_distinct_merchants_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_merchants_by_month(_ledger(spark, tables_dir))


def ledger_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ledger_profile(_ledger(spark, tables_dir))


def category_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.category_error_rate(_ledger(spark, tables_dir))


def off_vocabulary_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.off_vocabulary_categories(_ledger(spark, tables_dir))


def repeated_ingests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_ingests(_ledger(spark, tables_dir))


def merchant_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.merchant_category_mix(_ledger(spark, tables_dir))


def recurring_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.recurring_merchants(_ledger(spark, tables_dir))


def spending_after_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases net of refunds; refunds that match no purchase are written to a report table."""
    ledger = _ledger(spark, tables_dir)
    report = new_work_dir(spark, "unmatched-refunds")
    spending.unmatched_refunds(ledger).write.parquet(report)
    log.info("refunds that no purchase accounts for are listed in %s", report)
    return spending.spending_after_refunds(ledger)


def fine_tuning_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples for fine-tuning from users' corrections, also written as chats in JSON lines."""
    path = new_work_dir(spark, "fine-tuning")
    corrections.fine_tuning_examples(_ledger(spark, tables_dir), T.category_corrections(spark, tables_dir)).write.parquet(f"{path}/examples")
    examples = spark.read.parquet(f"{path}/examples")
    corrections.as_chats(examples).write.json(f"{path}/chats")
    log.info("wrote fine-tuning chats to %s/chats", path)
    return examples
