"""Tables that a stream of changes keeps current on disk.

A table is split into buckets by a hash of its key, as many as its size asks for when it is
created. Each micro-batch rewrites only the buckets it changes, into a folder of
its own. A small manifest then names the folder of every bucket. It is a single file that
appears whole or not at all, so a stop at any moment leaves the last complete version in use, and
readers never see half a batch. Folders that no manifest names any more may be deleted
while no reader uses them; the stream leaves them alone.

Rows are dealt to tasks by bucket before copies are dropped and journal changes folded in, so
a journal line moves once on its way into a version.

Every row remembers the source order of the change that set it, removed rows included,
so an older change that arrives later loses and a replayed batch changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.operators.merge import INVOICE_COLUMNS, JOURNAL_COLUMNS, fold_changes, unchanged, unfolded_changes
from closebook.sources.schemas import JOURNAL

BUCKET_ROWS = 1_000_000  # about 128 MB of journal lines
_MANIFEST = "buckets int, schema string, folders map<int,string>, version long"
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a row by its key column."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def missing(spark: SparkSession, path: str) -> bool:
    """Whether no readable table stands at ``path`` yet."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return True
    return False


@dataclass
class BucketTable:
    """One version of a bucketed table: which folder holds each bucket."""

    path: str
    buckets: int
    schema: StructType
    folders: dict[int, str]
    version: int

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> BucketTable | None:
        """The last complete version, or None if the table was never completed."""
        try:
            manifests = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
        except AnalysisException:
            return None
        last = manifests.agg(F.max("version")).first()[0]
        if last is None:
            return None
        found = manifests.where(F.col("version") == last).first()
        return cls(path, found.buckets, StructType.fromJson(json.loads(found.schema)), found.folders, last)

    @classmethod
    def create(cls, rows: DataFrame, key: str, path: str, batch: DataFrame | None = None, apply: Merge | None = None) -> None:
        """Start a table from ``rows``, once per ``key``, unless it exists; with ``batch``, from ``apply(rows, batch)``.

        ``apply`` is as in ``merge_buckets``, and has to bear copies of rows.
        """
        if cls.latest(rows.sparkSession, path) is None:
            table = cls(path, rows.count() // BUCKET_ROWS + 1, rows.schema, {}, -1)
            rows = table.labelled(rows, key)
            if batch is None:
                table.replace(rows.repartition("bucket").dropDuplicates(["bucket", key]), key)
            else:
                table.replace(apply(rows, table.labelled(batch, key)), key)

    def labelled(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with the ``bucket`` they belong to."""
        return rows.withColumn("bucket", bucket_of(key, self.buckets))

    def read(self, spark: SparkSession, only: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        paths = [f"{self.path}/data/{folder}/bucket={b}" for b, folder in self.folders.items() if only is None or b in only]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, key: str) -> None:
        """Make a new version in which ``rows`` replace the buckets they fall into.

        ``rows`` have their ``bucket``, each in one task; files are sorted by key, which makes them smaller.
        """
        spark, name = rows.sparkSession, uuid.uuid4().hex
        bucketed = rows.sortWithinPartitions("bucket", key)
        bucketed.write.partitionBy("bucket").parquet(f"{self.path}/data/{name}")
        written = spark.read.schema(bucketed.schema).parquet(f"{self.path}/data/{name}")
        folders = self.folders | {row.bucket: name for row in written.select("bucket").distinct().collect()}
        manifest = spark.createDataFrame([(self.buckets, self.schema.json(), folders, self.version + 1)], _MANIFEST)
        manifest.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")


def merge_buckets(batch: DataFrame, key: str, path: str, apply: Merge) -> None:
    """Rewrite the buckets that ``batch`` touches with ``apply(stored rows, batch)``.

    Both have their ``bucket``; ``apply`` returns rows that have it too, with all of one bucket in the same task.
    """
    table = BucketTable.latest(batch.sparkSession, path)
    touched = [row.bucket for row in batch.select(bucket_of(key, table.buckets).alias("bucket")).distinct().collect()]
    if touched:
        stored = table.read(batch.sparkSession, touched)
        table.replace(apply(table.labelled(stored, key), table.labelled(batch, key)), key)


def create_journal(journal: DataFrame, path: str) -> None:
    """Start the journal table from ``journal``, once per doc_no, unless it exists."""
    BucketTable.create(unchanged(journal), "doc_no", path)


def _fold(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return fold_changes(stored, changes, keys=("bucket", "doc_no"))


def merge_journal(changes: DataFrame, path: str, journal: DataFrame | None = None) -> None:
    """Apply change records to the journal table; per doc_no the highest change_seq decides.

    If there is no table yet, it starts from ``journal`` with the changes folded in, so that its lines are written once.
    """
    if journal is not None and BucketTable.latest(changes.sparkSession, path) is None:
        BucketTable.create(unchanged(journal), "doc_no", path, changes, _fold)
    else:
        merge_buckets(changes, "doc_no", path, _fold)


def compact_journal(journal: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """The journal with all ``changes`` folded in, deleted lines included, kept as a snapshot at ``path``.

    The first run folds the whole log into ``journal``. Later ones start from the snapshot, take only changes it
    does not show yet and rewrite only the buckets those fall into. A stop leaves the previous snapshot in use.
    """
    spark = journal.sparkSession
    snapshot = BucketTable.latest(spark, path)
    merge_journal(changes if snapshot is None else unfolded_changes(snapshot.read(spark), changes), path, journal)
    return BucketTable.latest(spark, path).read(spark)


def current_journal(spark: SparkSession, path: str) -> DataFrame:
    """The journal lines that stand."""
    return BucketTable.latest(spark, path).read(spark).where("not deleted").select(*JOURNAL_COLUMNS)


def create_invoices(invoices: DataFrame, path: str) -> None:
    """Start the invoice table from ``invoices``, once per invoice_no, unless it exists."""
    order = F.lit(None).cast("struct<changed_at: timestamp_ntz, update_id: bigint>")
    BucketTable.create(invoices.withColumn("updated", order), "invoice_no", path)


def _changed_invoices(stored: DataFrame, updates: DataFrame) -> DataFrame:
    order = F.struct("changed_at", "update_id")
    latest = updates.groupBy("invoice_no").agg(F.max(order).alias("at"), F.max_by(F.struct("status"), order).alias("new"))
    joined = stored.join(latest, "invoice_no", "left")
    newer = F.col("at").isNotNull() & (F.col("updated").isNull() | (F.col("at") > F.col("updated")))
    return joined.withColumns({
        "status": F.when(newer, F.col("new.status")).otherwise(F.col("status")),
        "updated": F.when(newer, F.col("at")).otherwise(F.col("updated")),
    }).drop("at", "new").repartition("bucket")


def merge_invoices(updates: DataFrame, path: str) -> None:
    """Apply status updates to the invoice table; the latest stamp, then the greatest update_id, decides."""
    merge_buckets(updates, "invoice_no", path, _changed_invoices)


def current_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Every invoice with its latest status."""
    return BucketTable.latest(spark, path).read(spark).select(*INVOICE_COLUMNS)


def create_lines(spark: SparkSession, path: str) -> None:
    """Start the table of ingested lines without any, unless it exists."""
    if missing(spark, path):
        spark.createDataFrame([], JOURNAL).write.mode("overwrite").parquet(f"{path}/batch=-1/post_month=0")


def append_new_lines(lines: DataFrame, batch_id: int, path: str) -> None:
    """Append journal lines whose doc_no the table does not hold yet.

    Copies of a line share its posting date, so only the months in the batch
    are searched. Each batch has a folder of its own, which its replay overwrites.
    """
    dated = lines.dropDuplicates(["doc_no"]).withColumn("post_month", F.date_format("post_date", "yyyyMM").cast("int"))
    months = [row.post_month for row in dated.select("post_month").distinct().collect()]
    if not months:
        return
    spark = lines.sparkSession
    if not missing(spark, path):
        earlier = spark.read.parquet(path).where((F.col("batch") < batch_id) & F.col("post_month").isin(months))
        dated = dated.join(earlier.select("doc_no"), "doc_no", "left_anti")
    dated.select(*JOURNAL_COLUMNS, "post_month").write.mode("overwrite").partitionBy("post_month").parquet(
        f"{path}/batch={batch_id}"
    )
