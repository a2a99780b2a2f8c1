"""Bringing the journal and the invoice list current from replicated changes.

Both merges reduce the feed to one record per key first, with ``max_by`` in a
grouped aggregate: Spark keeps only the winning record per key and partition
before the shuffle, so a key that changes many times costs one row. The
winner is decided by the source's own order (``change_seq``, or
``changed_at`` then ``update_id``), never by arrival, so an older change
never overwrites a newer one and a re-delivered record changes nothing.

The reduced feed then meets the base table in one join on the key. The base
is de-duplicated on the same key first, so the join reuses that partitioning.
Its rows are dealt by key before copies are dropped, so each line is moved and
sorted once; dropping copies in every input task as well would sort the whole table there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.ledger import TRIAL_BALANCE_SQL
from closebook.operators.receivables import COLLECTION_SCORECARD_SQL
from closebook.sources.schemas import CHANGE_IMAGE, INVOICES, JOURNAL

JOURNAL_COLUMNS = [f.name for f in JOURNAL.fields]
INVOICE_COLUMNS = [f.name for f in INVOICES.fields]


def latest_journal_changes(changes: DataFrame, image: list[str] = CHANGE_IMAGE) -> DataFrame:
    """One record per doc_no, with the ``image`` columns: the one with the highest change_seq (copies share it)."""
    record = F.struct("change_seq", "op", *image)
    return (
        changes.groupBy("doc_no")
        .agg(F.max_by(record, F.col("change_seq")).alias("change"))
        .select("doc_no", "change.*")
    )


def apply_journal_changes(journal: DataFrame, changes: DataFrame, deduplicate: bool = True) -> DataFrame:
    """The current journal: one row per surviving doc_no.

    For each doc_no in the feed the latest record decides: 'D' removes the
    line; 'I' or 'U' sets it to the record's image, keeping line_text from the
    existing line (null if there is none). An insert of an existing line and an
    update of a missing line both upsert; deleting a missing line does nothing.
    Lines not in the feed keep their values; replayed journal lines appear once
    (``deduplicate=False`` skips that step for a journal already keyed by doc_no).
    """
    base = journal.repartition("doc_no").dropDuplicates(["doc_no"]) if deduplicate else journal
    latest = latest_journal_changes(changes)
    joined = base.alias("b").join(latest.alias("c"), on="doc_no", how="full_outer")
    changed = F.col("c.change_seq").isNotNull()
    columns = [F.col("doc_no")]
    for name in JOURNAL_COLUMNS[1:]:
        if name == "line_text":
            columns.append(F.col("b.line_text").alias(name))
        else:
            columns.append(F.when(changed, F.col(f"c.{name}")).otherwise(F.col(f"b.{name}")).alias(name))
    surviving = joined.filter(~changed | (F.col("c.op") != "D"))
    return surviving.select(*columns)


def unchanged(lines: DataFrame) -> DataFrame:
    """Journal lines in the columns of a snapshot that holds no changes yet."""
    return lines.withColumns({"last_change_seq": F.lit(None).cast("long"), "deleted": F.lit(False)})


def uncompacted(journal: DataFrame) -> DataFrame:
    """Journal lines as a snapshot that holds no changes yet: once per doc_no, none deleted."""
    return unchanged(journal.repartition("doc_no").dropDuplicates(["doc_no"]))


def fold_changes(snapshot: DataFrame, changes: DataFrame, keys: tuple[str, ...] = ("doc_no",)) -> DataFrame:
    """A journal snapshot with ``changes`` folded in.

    Every doc_no keeps the number of the change that set it, deleted lines
    included, so changes may be folded in any order and any number of times: an
    older one that arrives later loses. Rows with ``deleted`` false are the
    current journal.

    Lines and changes are dealt to tasks together, by the first of ``keys``, and stay there. A table that
    keeps its lines in parts names the column of the part before doc_no; both sides need to have it.
    """
    lines = snapshot.select(*keys, F.struct(*(c for c in snapshot.columns if c not in keys)).alias("s"))
    records = changes.select(*keys, F.struct("change_seq", "op", *CHANGE_IMAGE).alias("c"))
    unknown = F.when(F.col("doc_no").isNull(), F.col("c").isNull()).alias("unknown")  # without a number nothing belongs together
    joined = (
        lines.unionByName(records, allowMissingColumns=True)
        .repartition(keys[0])
        .groupBy(*keys, unknown)
        .agg(F.first("s", ignorenulls=True).alias("s"), F.max_by("c", "c.change_seq").alias("c"))
    )
    newer = F.coalesce(F.col("c.change_seq") > F.coalesce("s.last_change_seq", F.lit(-1)), F.lit(False))
    deletes = F.col("c.op") == "D"
    image = [
        F.when(newer, F.when(~deletes, F.col(f"c.{name}"))).otherwise(F.col(f"s.{name}")).alias(name)
        for name in CHANGE_IMAGE
    ]
    return joined.select(
        *keys,
        *image,
        F.col("s.line_text").alias("line_text"),
        F.when(newer, F.col("c.change_seq")).otherwise(F.col("s.last_change_seq")).alias("last_change_seq"),
        F.when(newer, deletes).otherwise(F.col("s.deleted")).alias("deleted"),
    )


def unfolded_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The latest change of each doc_no whose line in ``snapshot`` does not show it yet, late arrivals included."""
    folded = snapshot.select("doc_no", F.coalesce("last_change_seq", F.lit(-1)).alias("folded_seq"))
    latest = latest_journal_changes(changes).join(folded, "doc_no", "left")
    return latest.where("folded_seq is null or change_seq > folded_seq").drop("folded_seq")


def changed_doc_numbers(changes: DataFrame) -> DataFrame:
    """The distinct doc_no values a feed touches."""
    return changes.select("doc_no").distinct()


def latest_status_updates(updates: DataFrame) -> DataFrame:
    """One update per invoice: greatest changed_at, ties to the greatest update_id."""
    order = F.struct("changed_at", "update_id")
    return updates.groupBy("invoice_no").agg(F.max_by(F.struct("status"), order).alias("update"))


def apply_status_updates(invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """The current invoice list: one row per invoice_no, with its latest status.

    An invoice with updates takes the latest update's status exactly as stored,
    null or off-list included; others keep their own. Updates naming unknown
    invoices are ignored; other columns are unchanged.
    """
    base = invoices.repartition("invoice_no").dropDuplicates(["invoice_no"])
    latest = latest_status_updates(updates)
    joined = base.alias("i").join(latest.alias("u"), on="invoice_no", how="left")
    status = F.when(F.col("u.update").isNotNull(), F.col("u.update.status")).otherwise(F.col("i.status"))
    return joined.select(
        *[F.col(f"i.{c}").alias(c) if c != "status" else status.alias("status") for c in INVOICE_COLUMNS]
    )


# Reference SQL (DuckDB) for the merges.
_IMAGE = ", ".join(CHANGE_IMAGE)

JOURNAL_CHANGE_MERGE_SQL = f"""
WITH base AS (SELECT DISTINCT ON (doc_no) * FROM gl_postings),
latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY doc_no ORDER BY change_seq DESC) AS rn
                 FROM gl_changes) WHERE rn = 1)
SELECT COALESCE(b.doc_no, c.doc_no) AS doc_no,
       {", ".join(f"CASE WHEN c.doc_no IS NOT NULL THEN c.{n} ELSE b.{n} END AS {n}" for n in CHANGE_IMAGE)},
       b.line_text
FROM base b FULL OUTER JOIN latest c ON b.doc_no = c.doc_no
WHERE c.doc_no IS NULL OR c.op <> 'D'
"""

JOURNAL_COMPACTION_SQL = f"""
WITH base AS (SELECT DISTINCT ON (doc_no) * FROM gl_postings),
latest AS (SELECT DISTINCT ON (doc_no) * FROM gl_changes ORDER BY doc_no, change_seq DESC)
SELECT COALESCE(b.doc_no, c.doc_no) AS doc_no,
       {", ".join(f"CASE WHEN c.op = 'D' THEN NULL WHEN c.op IS NOT NULL THEN c.{n} ELSE b.{n} END" for n in CHANGE_IMAGE)},
       b.line_text, c.change_seq, COALESCE(c.op = 'D', false)
FROM base b FULL OUTER JOIN latest c ON b.doc_no = c.doc_no
"""

INVOICE_STATUS_MERGE_SQL = """
WITH base AS (SELECT DISTINCT ON (invoice_no) * FROM ar_invoices),
latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_no ORDER BY changed_at DESC, update_id DESC) AS rn
                 FROM ar_status_updates) WHERE rn = 1)
SELECT b.invoice_no, b.post_date, b.due_date, b.profit_centre, b.invoice_amt,
       CASE WHEN u.invoice_no IS NOT NULL THEN u.status ELSE b.status END AS status
FROM base b LEFT JOIN latest u ON b.invoice_no = u.invoice_no
"""


def _with_view(name: str, view_sql: str, table: str, report_sql: str) -> str:
    """``report_sql`` reading view ``name`` (defined by ``view_sql``) in place of ``table``."""
    body = report_sql.replace(table, name).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {name} AS ({view_sql}),\n{body[5:]}"
    return f"WITH {name} AS ({view_sql})\n{body}"


def _over_current_journal(report_sql: str) -> str:
    return _with_view("current_journal", JOURNAL_CHANGE_MERGE_SQL, "gl_postings", report_sql)


def _over_current_invoices(report_sql: str) -> str:
    return _with_view("current_invoices", INVOICE_STATUS_MERGE_SQL, "ar_invoices", report_sql)


MERGED_TRIAL_BALANCE_SQL = _over_current_journal(TRIAL_BALANCE_SQL)

CURRENT_COLLECTION_SCORECARD_SQL = _over_current_invoices(COLLECTION_SCORECARD_SQL)
