"""The statement ingest: check both folders, validate every file, normalise,
categorise each line, and append the rows to the ledger in one commit.

Every file is validated before anything is written.  By default one bad
file stops the run; with skip_bad_files only the bad files are left out.
The ingest never deduplicates: a re-downloaded copy is ingested again and a
second run appends every row again.  A restarted run (same run_id) skips
the files its earlier attempts already committed, recognised by file id.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.categorize import with_categories
from ledgerflow.operators.layouts import skipped_files, source_check
from ledgerflow.operators.statements import StatementSet
from ledgerflow.plans.ledger import Ledger
from ledgerflow.runtime import new_work_dir
from ledgerflow.schema import INGESTED_SCHEMA, SOURCES

log = logging.getLogger("ledgerflow.ingest")

Categorizer = Callable[[DataFrame], DataFrame]


class IngestError(RuntimeError):
    """The ingest stopped before writing anything to the ledger."""


@dataclass
class IngestResult:
    run_id: str
    commit_id: str
    appended: DataFrame
    problems: DataFrame
    skipped: DataFrame
    report_dir: str


@dataclass(frozen=True)
class RecordedReplies:
    """Takes each line's category from the model's recorded replies."""

    replies: DataFrame

    def __call__(self, rows: DataFrame) -> DataFrame:
        return with_categories(rows, self.replies)

    def of_files(self, files: DataFrame) -> "RecordedReplies":
        """Only the replies to lines of these files (file_id), so that no others are moved."""
        return RecordedReplies(self.replies.join(files, "file_id", "left_semi"))


def recorded_replies(replies: DataFrame) -> Categorizer:
    """A categoriser that takes each line's category from the model's recorded
    replies (latest answer wins, failures kept as 'Error: <message>')."""
    return RecordedReplies(replies)


def rule_categorizer(rules: DataFrame) -> Categorizer:
    """An offline categoriser: the ordered keyword rules, Miscellaneous otherwise."""
    from ledgerflow.operators.categorize import load_rules, rule_match
    from ledgerflow.schema import FALLBACK_LABEL

    compiled = load_rules(rules)
    return lambda rows: rows.withColumn("Category", rule_match(compiled, "category", FALLBACK_LABEL))


def check_sources(spark: SparkSession, files: DataFrame, sources=SOURCES) -> DataFrame:
    """Raise IngestError when an expected folder lists no file at all."""
    checked = source_check(spark, files, sources)
    empty = [r["source"] for r in checked.filter(~F.col("ok")).select("source").collect()]
    if empty:
        raise IngestError(f"no files found in: {', '.join(empty)}")
    return checked


def ingest_statements(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    categorize: Categorizer,
    ledger: Ledger,
    run_id: str | None = None,
    skip_bad_files: bool = False,
    report_dir: str | None = None,
    sources=SOURCES,
    need_files: bool = True,
    before_commit: Callable[[str, DataFrame], None] | None = None,
) -> IngestResult:
    """Run one ingest.

    Unless need_files is false, a source folder without any file stops it.
    before_commit is called with the commit id and the accepted files (file_id) just
    before their rows are stored."""
    run_id = run_id or uuid.uuid4().hex
    report_dir = report_dir or new_work_dir(spark, "ingest-report")
    ledger.create()
    # Each start of a run that still finds files to store adds one commit.
    commit_id = f"{run_id}.{len(ledger.commits(run_id))}"
    if need_files:
        check_sources(spark, files, sources)

    skipped_path = f"{report_dir}/skipped_files"
    skipped_files(files, sources).write.mode("overwrite").parquet(skipped_path)
    skipped = spark.read.parquet(skipped_path)
    n_skipped = skipped.count()
    if n_skipped:
        log.warning("skipping %d listed files whose names do not end in .csv (see %s)", n_skipped, skipped_path)

    st = StatementSet(files, lines, tuple(sources)).materialize()
    problems_path = f"{report_dir}/problems"
    st.problem_table().write.mode("overwrite").parquet(problems_path)
    problems = spark.read.parquet(problems_path)
    bad_files = problems.select("file_id").distinct().count()
    if bad_files and not skip_bad_files:
        raise IngestError(f"{bad_files} statement files have problems (see {problems_path}); nothing was written")
    if bad_files:
        log.warning("leaving out %d statement files with problems (see %s)", bad_files, problems_path)

    new_files = st.facts.filter("accepted").select("file_id").join(ledger.committed_files(run_id), "file_id", "left_anti").distinct()
    new_files = new_files.checkpoint(eager=True)  # one row per file, for the lines and the replies
    if isinstance(categorize, RecordedReplies):
        categorize = categorize.of_files(F.broadcast(new_files) if st.broadcast_ok else new_files)
    rows = categorize(st.normalized(wanted=new_files)).withColumn("ingest_run", F.lit(run_id))
    if before_commit:
        before_commit(commit_id, st.facts.filter("accepted").select("file_id"))
    ledger.append(rows, commit_id)
    appended = (
        ledger.table()
        .filter(F.col("ingest_commit") == commit_id)
        .select(*[f.name for f in INGESTED_SCHEMA.fields])
    )
    # The ledger rows themselves record which files a run committed (a restart
    # reads them back); this per-commit list is the readable record of it.
    appended.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")).withColumns(
        {"run_id": F.lit(run_id), "commit_id": F.lit(commit_id)}
    ).write.mode("overwrite").parquet(f"{report_dir}/committed_files")
    return IngestResult(run_id, commit_id, appended, problems, skipped, report_dir)


# -- reference SQL (DuckDB): the rows an ingest appends, leaving out bad files ----


def _ingested_sql() -> str:
    from ledgerflow.operators.categorize import ATTACH_MODEL_REPLIES_SQL
    from ledgerflow.operators.statements import STATEMENT_FACTS_SQL

    return STATEMENT_FACTS_SQL + f""",
cats AS ({ATTACH_MODEL_REPLIES_SQL})
SELECT norm.file_id, norm.line_no, MonthYear, Date, Description, SubDescription, TransactionType, Amount,
       AccountType, AccountName, cats.Category
FROM norm LEFT JOIN cats USING (file_id, line_no)"""


INGEST_STATEMENTS_SQL = _ingested_sql()
