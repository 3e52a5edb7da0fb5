"""Statement lines: per-file facts, checks and normalisation.

Every per-file fact that depends on the lines (first label, widest line, a bad
amount anywhere) comes from one pass with map-side partial aggregation, so a
file holding a large share of all lines never lands whole in one task.  The
result has one row per file and joins back to the lines by broadcast when the
file table is proven small enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import is_plain_number, parse_amount
from ledgerflow.functions.text import is_null_token, null_if_token, period_label, strip_space
from ledgerflow.operators.layouts import file_layouts, statement_manifest, with_account
from ledgerflow.runtime import BROADCAST_ROW_LIMIT, rows_at_most, shared_dir
from ledgerflow.schema import (
    CANONICAL_COLUMNS,
    CREDIT_CARD,
    LABEL_COLUMN,
    NORMALIZED_COLUMNS,
    NULL_TOKENS,
    SOURCES,
)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); rows sharing both are copies of one line.

    The copies are identical, so a distinct over all columns keeps one; unlike
    keeping the first row per key, it needs no array in an aggregation
    buffer and runs as a hash aggregate.  Partitioning by (file_id, line_no)
    first lets that distinct and any later join or aggregate on the same
    keys (such as attaching model replies) share one shuffle."""
    return lines.repartition("file_id", "line_no").distinct()


def cell_at(pos: Column) -> Column:
    """The line's cell at a 1-based position; null when the position is absent
    or the line is too short."""
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _join(big: DataFrame, small: DataFrame, on, how: str, broadcast_ok: bool) -> DataFrame:
    return big.join(F.broadcast(small) if broadcast_ok else small, on, how)


def is_blank_cell(c: Column) -> Column:
    """Missing, empty, all white space, or a missing-value token."""
    return c.isNull() | (strip_space(c) == "") | is_null_token(c)


@dataclass
class StatementSet:
    """The statement file table and its lines, with the per-file facts every
    check and the normalisation share.

    `layout` has one row per file with what its name and header tell: account
    fields and positions.  `facts` adds what its lines tell: whether it is
    loaded, its label and its list of problems.  Only facts read the lines."""

    files: DataFrame
    lines: DataFrame
    sources: tuple = SOURCES

    def __post_init__(self):
        self.broadcast_ok = rows_at_most(self.files, BROADCAST_ROW_LIMIT)

    @cached_property
    def layout(self) -> DataFrame:
        accounts = with_account(self.files)
        lay = file_layouts(self.files)
        lay = lay.select("file_id", *[c for c in lay.columns if c not in accounts.columns])
        has_filter = F.coalesce(F.col("filter_pos") > 0, F.lit(False))
        return _join(accounts, lay, "file_id", "left", self.broadcast_ok).withColumn("has_filter", has_filter)

    def materialize(self) -> "StatementSet":
        """Compute the per-file facts once and keep them in the checkpoint folder,
        for jobs that read them several times (problems, then normalisation)."""
        shared_dir(self.files.sparkSession)
        self.facts = self.facts.checkpoint(eager=True)
        return self

    def _line_facts(self) -> DataFrame:
        """Per file: its first line's label cell, its widest line and whether any amount
        cell is bad, from one pass over the lines.

        Lines are aggregated by file and label cell, which is blank below the first line,
        so few rows are left of each file when its first cell is picked."""
        lay = self.layout.select("file_id", "filter_pos", "Amount_pos")
        joined = _join(self.lines, lay, "file_id", "left", self.broadcast_ok)
        amount = null_if_token(cell_at(F.col("Amount_pos")))
        bad = amount.isNotNull() & ~is_plain_number(amount)
        by_label = joined.groupBy("file_id", cell_at(F.col("filter_pos")).alias("first_filter")).agg(
            F.min("line_no").alias("first_line"),
            F.max(F.size("fields")).alias("max_cells"),
            F.max(F.coalesce(bad, F.lit(False))).alias("bad_amount"),
        )
        file = Window.partitionBy("file_id")
        return (
            by_label.withColumns({"max_cells": F.max("max_cells").over(file), "bad_amount": F.max("bad_amount").over(file)})
            .withColumn("place", F.row_number().over(file.orderBy("first_line")))
            .filter("place = 1")
            .drop("place")
        )

    @cached_property
    def facts(self) -> DataFrame:
        f = _join(self.layout, self._line_facts(), "file_id", "left", self.broadcast_ok)
        has_header = F.col("header").isNotNull()
        has_lines = F.col("first_line").isNotNull()
        has_filter = F.col("has_filter")
        problems = F.array_compact(
            F.array(
                F.when(~has_header, F.lit("empty file")),
                F.when(has_header & ~has_lines, F.lit("no rows")),
                F.when(has_header & ~has_filter, F.lit("no label column")),
                F.when(has_header & (F.col("kept_count") != 5), F.lit("column count")),
                F.when(F.col("AccountName").isNull(), F.lit("no account name")),
                F.when(has_lines & has_filter & is_blank_cell(F.col("first_filter")), F.lit("blank label")),
                F.when(F.col("max_cells") > F.col("n_header"), F.lit("long row")),
                F.when(F.coalesce("bad_amount", F.lit(False)), F.lit("bad amount")),
            )
        )
        considered = F.col("folder").isin(*self.sources) & F.col("file_name").endswith(".csv")
        return (
            f.withColumn("has_lines", has_lines)
            .withColumn("label", F.when(has_filter, period_label(null_if_token(F.col("first_filter")))))
            .withColumn("problems", problems)
            .withColumn("considered", F.coalesce(considered, F.lit(False)))
            .withColumn("accepted", F.col("considered") & (F.size("problems") == 0))
            .drop("first_line")
        )

    # -- joins of lines to facts -------------------------------------------------

    def lines_of(self, files: DataFrame, columns: tuple, cells: dict[str, Column] | None = None, dedupe: bool = True) -> DataFrame:
        """Lines of the given files (rows of layout or facts), with some of their columns.

        cells replaces the line's fields by the ones wanted, so that no more is shuffled."""
        joined = _join(self.lines, files.select("file_id", *columns), "file_id", "inner", self.broadcast_ok)
        if cells is not None:
            kept = [c for c in columns if not c.endswith("_pos")]
            joined = joined.select("file_id", "line_no", *kept, *[cell.alias(name) for name, cell in cells.items()])
        # What a line gets depends on its file and cells alone, so deduplicating after
        # the join keeps one copy of each line.
        return dedupe_lines(joined) if dedupe else joined

    def problem_table(self) -> DataFrame:
        """One row per (file, problem) among the CSV files of the two folders."""
        return self.facts.filter("considered").select(
            "file_id", "folder", "file_name", F.explode("problems").alias("problem")
        )

    def normalized(self, accepted_only: bool = True, wanted: DataFrame | None = None) -> DataFrame:
        """The eight-column normalised layout, tagged with file_id and line_no.

        With wanted (distinct file_id), lines of other files are left out before they are moved."""
        keep = F.col("accepted") if accepted_only else (F.col("considered") & F.col("usable"))
        files = self.facts.filter(keep)
        if wanted is not None:
            files = _join(files, wanted, "file_id", "left_semi", self.broadcast_ok)
        columns = ("label", "AccountType", "AccountName", "folder", *[f"{c}_pos" for c in CANONICAL_COLUMNS])
        rows = self.lines_of(files, columns, {c: cell_at(F.col(f"{c}_pos")) for c in CANONICAL_COLUMNS})
        values = {c: null_if_token(F.col(c)) for c in CANONICAL_COLUMNS}
        values["Amount"] = parse_amount(values["Amount"])
        return rows.select(
            "file_id", "line_no", F.col("label").alias("MonthYear"), *[v.alias(c) for c, v in values.items()], "AccountType", "AccountName", "folder"
        )


def statement_problems(files: DataFrame, lines: DataFrame) -> DataFrame:
    return StatementSet(files, lines).problem_table()


def normalize_statements(files: DataFrame, lines: DataFrame) -> DataFrame:
    return StatementSet(files, lines).normalized().select("file_id", "line_no", *NORMALIZED_COLUMNS)


def union_accounts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Normalised chequing rows and card rows as one bag, tagged with the source folder."""
    norm = StatementSet(files, lines).normalized()
    return norm.select(
        "file_id", "line_no", F.col("folder").alias("source"), "AccountType", "AccountName", "MonthYear", "Amount"
    )


def classifier_fields(normalized: DataFrame) -> DataFrame:
    return normalized.select("file_id", "line_no", *CANONICAL_COLUMNS)


def statement_month(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of a file with a label column, stamped with the label cut from
    the Filter cell of the file's first line."""
    st = StatementSet(files, lines)
    return st.lines_of(st.facts.filter("has_filter"), ("label",), cells={})


def period_labels(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct non-empty Filter cell text with the label cut from it."""
    st = StatementSet(files, lines)
    cells = st.lines_of(st.layout.filter("has_filter"), ("filter_pos",), dedupe=False).select(
        cell_at(F.col("filter_pos")).alias("filter")
    )
    return cells.filter(F.col("filter").isNotNull() & (F.col("filter") != "")).distinct().select(
        "filter", period_label(F.col("filter")).alias("label")
    )


def _loadable(st: StatementSet) -> Column:
    return F.col("folder").isin(*st.sources) & F.col("file_name").endswith(".csv") & F.col("header").isNotNull()


def read_statements(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Cells bound to the file's own header names: one row per (file, line, position)."""
    st = StatementSet(files, lines)
    rows = st.lines_of(st.layout.filter(_loadable(st)), ("header",))
    return rows.select(
        "file_id", "line_no", "fields", F.posexplode("header").alias("p", "column")
    ).select(
        "file_id",
        "line_no",
        (F.col("p") + 1).cast("int").alias("position"),
        "column",
        F.try_element_at("fields", (F.col("p") + 1).cast("int")).alias("value"),
    )


def row_width_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with fewer or more cells than their file's header names."""
    st = StatementSet(files, lines)
    rows = st.lines_of(st.layout.filter(_loadable(st)), ("n_header",), {"cells": F.size("fields")})
    cells = F.col("cells")
    return rows.filter(cells != F.col("n_header")).select(
        "file_id",
        "line_no",
        F.when(cells < F.col("n_header"), F.lit("short")).otherwise(F.lit("long")).alias("kind"),
        cells.cast("int").alias("cells"),
        F.col("n_header").cast("int").alias("expected"),
    )


def empty_statement_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """CSV statements with no data line: zero-byte files and header-only files."""
    with_lines = lines.select("file_id").distinct()
    csv = statement_manifest(files).filter("is_csv")
    return csv.join(with_lines, "file_id", "left_anti").select(
        "file_id",
        "path",
        F.when(F.col("header").isNull(), F.lit("zero bytes")).otherwise(F.lit("header only")).alias("reason"),
    )


def null_token_cleanup(files: DataFrame, lines: DataFrame) -> DataFrame:
    """How many non-label cells become null per (column, missing-value token)."""
    cells = read_statements(files, lines)
    return (
        cells.filter((F.col("column") != LABEL_COLUMN) & F.col("value").isin(*NULL_TOKENS))
        .groupBy("column", F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def amount_parse_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Amount cells that are present but are not plain numbers, with their raw text."""
    st = StatementSet(files, lines)
    rows = st.lines_of(st.layout.filter(_loadable(st) & F.col("usable")), ("Amount_pos",), {"raw": cell_at(F.col("Amount_pos"))})
    present = null_if_token(F.col("raw"))
    return rows.filter(present.isNotNull() & ~is_plain_number(present)).select("file_id", "line_no", "raw")


def pending_card_debits(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Pending card debits of accepted card statements: counted as spending by
    the ingest, which drops the status column unread."""
    st = StatementSet(files, lines)
    rows = st.lines_of(
        st.facts.filter(F.col("accepted") & (F.col("AccountType") == CREDIT_CARD) & (F.col("status_pos") > 0)),
        ("label", "status_pos", "TransactionType_pos", "Amount_pos"),
    )
    status = cell_at(F.col("status_pos"))
    kind = cell_at(F.col("TransactionType_pos"))
    return rows.filter((F.lower(F.trim(status)) == "pending") & (kind == "Debit")).select(
        "file_id",
        "line_no",
        "label",
        parse_amount(null_if_token(cell_at(F.col("Amount_pos")))).alias("amount"),
    )


# -- reference SQL (DuckDB), an independent statement of the results above --------

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
# RE2 class equal to Unicode White_Space.
_WS_SQL = r"[\s\x{0b}\x{85}\p{Z}]"

STATEMENT_FACTS_SQL = f"""
WITH f AS (
  SELECT file_id, folder, file_name, byte_length, header, received_at,
         folder || '/' || file_name AS path,
         CASE WHEN contains(folder || '/' || file_name, 'debit_accounts') THEN 'Chequing' ELSE 'Credit Card' END AS AccountType,
         CASE WHEN regexp_matches(file_name, '_[0-9]') THEN regexp_extract(file_name, '(?s)^(.*?)_[0-9]', 1) END AS AccountName,
         folder IN ('debit_accounts', 'credit_accounts') AS listed,
         coalesce(suffix(file_name, '.csv'), false) AS is_csv
  FROM statement_files),
lay AS (
  SELECT file_id, len(header) AS n_header,
         coalesce(list_position(header, 'Filter'), 0) AS filter_pos,
         coalesce(list_position(header, 'Status'), 0) AS status_pos,
         list_filter(range(1, len(header) + 1), lambda i: header[i] IS DISTINCT FROM 'Filter'
             AND header[i] IS DISTINCT FROM (CASE WHEN AccountType = 'Chequing' THEN 'Balance' ELSE 'Status' END)) AS kept_idx
  FROM f WHERE header IS NOT NULL),
lay2 AS (
  SELECT *, len(kept_idx) AS kept_count,
         CASE WHEN len(kept_idx) = 5 THEN kept_idx[1] END AS date_pos,
         CASE WHEN len(kept_idx) = 5 THEN kept_idx[2] END AS desc_pos,
         CASE WHEN len(kept_idx) = 5 THEN kept_idx[3] END AS sub_pos,
         CASE WHEN len(kept_idx) = 5 THEN kept_idx[4] END AS type_pos,
         CASE WHEN len(kept_idx) = 5 THEN kept_idx[5] END AS amount_pos
  FROM lay),
lf AS (
  SELECT l.file_id, arg_min(l.fields, l.line_no) AS first_fields, max(len(l.fields)) AS max_cells,
         bool_or(CASE WHEN l.fields[y.amount_pos] IN ({_TOKENS_SQL}) THEN NULL ELSE l.fields[y.amount_pos] END IS NOT NULL
                 AND NOT regexp_full_match(trim(l.fields[y.amount_pos]), '[+-]?[0-9]+(\\.[0-9]+)?')) AS bad_amount
  FROM statement_lines l LEFT JOIN lay2 y USING (file_id)
  GROUP BY l.file_id),
facts0 AS (
  SELECT f.*, y.n_header, y.filter_pos, y.status_pos, y.kept_idx, y.kept_count,
         y.date_pos, y.desc_pos, y.sub_pos, y.type_pos, y.amount_pos,
         lf.first_fields IS NOT NULL AS has_lines, coalesce(y.filter_pos, 0) > 0 AS has_filter,
         CASE WHEN coalesce(y.filter_pos, 0) > 0 THEN lf.first_fields[y.filter_pos] END AS first_filter,
         lf.max_cells, coalesce(lf.bad_amount, false) AS bad_amount,
         y.kept_count = 5 AND coalesce(y.filter_pos, 0) > 0 AS usable
  FROM f LEFT JOIN lay2 y USING (file_id) LEFT JOIN lf USING (file_id)),
facts AS (
  SELECT *,
    CASE WHEN has_filter THEN split_part(CASE WHEN first_filter IN ({_TOKENS_SQL}) THEN NULL ELSE first_filter END, ',', 1) END AS label,
    list_filter([
      CASE WHEN header IS NULL THEN 'empty file' END,
      CASE WHEN header IS NOT NULL AND NOT has_lines THEN 'no rows' END,
      CASE WHEN header IS NOT NULL AND NOT has_filter THEN 'no label column' END,
      CASE WHEN header IS NOT NULL AND kept_count <> 5 THEN 'column count' END,
      CASE WHEN AccountName IS NULL THEN 'no account name' END,
      CASE WHEN has_lines AND has_filter AND (first_filter IS NULL
           OR regexp_replace(first_filter, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') = ''
           OR first_filter IN ({_TOKENS_SQL})) THEN 'blank label' END,
      CASE WHEN max_cells > n_header THEN 'long row' END,
      CASE WHEN bad_amount THEN 'bad amount' END], lambda p: p IS NOT NULL) AS problems,
    listed AND is_csv AS considered
  FROM facts0),
accepted AS (SELECT * FROM facts WHERE considered AND len(problems) = 0),
ul AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, fields FROM statement_lines),
norm AS (
  SELECT ul.file_id, ul.line_no, a.label AS MonthYear,
    CASE WHEN ul.fields[a.date_pos] IN ({_TOKENS_SQL}) THEN NULL ELSE ul.fields[a.date_pos] END AS Date,
    CASE WHEN ul.fields[a.desc_pos] IN ({_TOKENS_SQL}) THEN NULL ELSE ul.fields[a.desc_pos] END AS Description,
    CASE WHEN ul.fields[a.sub_pos] IN ({_TOKENS_SQL}) THEN NULL ELSE ul.fields[a.sub_pos] END AS SubDescription,
    CASE WHEN ul.fields[a.type_pos] IN ({_TOKENS_SQL}) THEN NULL ELSE ul.fields[a.type_pos] END AS TransactionType,
    CASE WHEN ul.fields[a.amount_pos] IN ({_TOKENS_SQL}) THEN NULL
         ELSE TRY_CAST(trim(ul.fields[a.amount_pos]) AS DECIMAL(18,2)) END AS Amount,
    a.AccountType, a.AccountName, a.folder
  FROM ul JOIN accepted a USING (file_id))
"""

NORMALIZE_STATEMENTS_SQL = STATEMENT_FACTS_SQL + """
SELECT file_id, line_no, MonthYear, Date, Description, SubDescription, TransactionType, Amount, AccountType, AccountName
FROM norm"""

STATEMENT_PROBLEMS_SQL = STATEMENT_FACTS_SQL + """
SELECT file_id, folder, file_name, unnest(problems) AS problem FROM facts WHERE considered"""

UNION_ACCOUNTS_SQL = STATEMENT_FACTS_SQL + """
SELECT file_id, line_no, folder AS source, AccountType, AccountName, MonthYear, Amount FROM norm"""

CLASSIFIER_FIELDS_SQL = STATEMENT_FACTS_SQL + """
SELECT file_id, line_no, Date, Description, SubDescription, TransactionType, Amount FROM norm"""

STATEMENT_MONTH_SQL = STATEMENT_FACTS_SQL + """
SELECT ul.file_id, ul.line_no, facts.label FROM ul JOIN facts USING (file_id) WHERE facts.has_filter"""

PERIOD_LABEL_SQL = STATEMENT_FACTS_SQL + """
SELECT DISTINCT l.fields[facts.filter_pos] AS filter, split_part(l.fields[facts.filter_pos], ',', 1) AS label
FROM statement_lines l JOIN facts USING (file_id)
WHERE facts.has_filter AND l.fields[facts.filter_pos] IS NOT NULL AND l.fields[facts.filter_pos] <> ''"""

READ_STATEMENTS_SQL = STATEMENT_FACTS_SQL + """
SELECT ul.file_id, ul.line_no, CAST(p AS INTEGER) AS position, facts.header[p] AS "column", ul.fields[p] AS value
FROM ul JOIN facts USING (file_id), range(1, len(facts.header) + 1) t(p)
WHERE facts.listed AND facts.is_csv AND facts.header IS NOT NULL"""

ROW_WIDTH_CHECK_SQL = STATEMENT_FACTS_SQL + """
SELECT ul.file_id, ul.line_no, CASE WHEN len(ul.fields) < facts.n_header THEN 'short' ELSE 'long' END AS kind,
       CAST(len(ul.fields) AS INTEGER) AS cells, CAST(facts.n_header AS INTEGER) AS expected
FROM ul JOIN facts USING (file_id)
WHERE facts.listed AND facts.is_csv AND facts.header IS NOT NULL AND len(ul.fields) <> facts.n_header"""

EMPTY_STATEMENT_CHECK_SQL = STATEMENT_FACTS_SQL + """
SELECT file_id, path, CASE WHEN header IS NULL THEN 'zero bytes' ELSE 'header only' END AS reason
FROM facts WHERE listed AND is_csv AND file_id NOT IN (SELECT file_id FROM statement_lines)"""

NULL_TOKEN_CLEANUP_SQL = STATEMENT_FACTS_SQL + f"""
SELECT facts.header[p] AS "column", ul.fields[p] AS token, count(*) AS cells
FROM ul JOIN facts USING (file_id), range(1, len(facts.header) + 1) t(p)
WHERE facts.listed AND facts.is_csv AND facts.header IS NOT NULL
  AND facts.header[p] IS DISTINCT FROM 'Filter' AND ul.fields[p] IN ({_TOKENS_SQL})
GROUP BY 1, 2"""

AMOUNT_PARSE_CHECK_SQL = STATEMENT_FACTS_SQL + f"""
SELECT ul.file_id, ul.line_no, ul.fields[facts.amount_pos] AS raw
FROM ul JOIN facts USING (file_id)
WHERE facts.listed AND facts.is_csv AND facts.usable
  AND ul.fields[facts.amount_pos] IS NOT NULL AND ul.fields[facts.amount_pos] NOT IN ({_TOKENS_SQL})
  AND NOT regexp_full_match(trim(ul.fields[facts.amount_pos]), '[+-]?[0-9]+(\\.[0-9]+)?')"""

PENDING_CARD_DEBITS_SQL = STATEMENT_FACTS_SQL + f"""
SELECT ul.file_id, ul.line_no, a.label,
       CASE WHEN ul.fields[a.amount_pos] IN ({_TOKENS_SQL}) THEN NULL
            ELSE TRY_CAST(trim(ul.fields[a.amount_pos]) AS DECIMAL(18,2)) END AS amount
FROM ul JOIN accepted a USING (file_id)
WHERE a.AccountType = 'Credit Card' AND a.status_pos > 0
  AND lower(trim(ul.fields[a.status_pos])) = 'pending' AND ul.fields[a.type_pos] = 'Debit'"""

UNANSWERED_LINES_SQL = STATEMENT_FACTS_SQL + """
SELECT norm.file_id, norm.line_no, norm.MonthYear, norm.Description
FROM norm LEFT JOIN (SELECT DISTINCT file_id, line_no FROM category_replies) r USING (file_id, line_no)
WHERE r.file_id IS NULL"""
