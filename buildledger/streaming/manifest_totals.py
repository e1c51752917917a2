"""Bundle totals kept current while manifest rows stream in, in any order.

Per micro-batch, only what changed is computed:

* new distinct rows (after the size cast) are those no earlier batch carried, found by the
  stream's de-duplication state;
* new withdrawn ids are those not withdrawn by earlier batches;
* a new build adds to its bundle unless its entry id is withdrawn (by any batch so far);
* a newly withdrawn id removes the earlier builds that carry it;
* builds without an entry id count only while nothing is withdrawn, so the first
  withdrawal removes the earlier ones.

The per-bundle deltas (rows, sized rows, bytes) are merged into the previous totals and the
result is stored as a new version for the batch; readers take the newest version.  All
per-batch tables are partitioned by batch id and overwritten per partition, so a re-run
batch reproduces its own output and the result does not depend on batch boundaries or
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from buildledger.functions.manifest import BUILD, MANIFEST_COLUMNS
from buildledger.operators.reconcile import normalize_manifest, withdrawn_ids
from buildledger.session import ensure_conf
from buildledger.sources.tables import list_names, write_marker
from buildledger.streaming.common import read_batches, write_batch

_ROWS_SCHEMA = ("entry_id STRING, bundle_id STRING, component_id STRING, version STRING, size_bytes BIGINT, "
                "record_type STRING, supersedes_id STRING, recorded_at STRING, id_bucket INT")
_WITHDRAWN_SCHEMA = "entry_id STRING, id_bucket INT"
# Fixed for the life of a state folder: stored rows carry their bucket.  More buckets prune
# more finely but write more files per batch.
ID_BUCKETS = 16


def _id_bucket(col: str) -> F.Column:
    """Directory bucket of an entry id: stored rows and withdrawn ids are partitioned by it, so
    a join on (bucket, id) with a batch's few new ids reads only their buckets (dynamic
    partition pruning)."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(ID_BUCKETS)).cast("int")
_TOTALS_SCHEMA = "bundle_id STRING, artifact_count BIGINT, sized_count BIGINT, total_bytes BIGINT"


def _tables(state_dir: str) -> dict[str, str]:
    root = state_dir.rstrip("/")
    return {"rows": f"{root}/rows", "withdrawn": f"{root}/withdrawn", "totals": f"{root}/totals",
            "versions": f"{root}/totals_versions"}


def _bundle_delta(builds: DataFrame, sign: int) -> DataFrame:
    return builds.groupBy("bundle_id").agg(
        (F.count(F.lit(1)) * sign).alias("artifact_count"),
        (F.count("size_bytes") * sign).alias("sized_count"),
        (F.coalesce(F.sum(F.col("size_bytes").cast("decimal(38,0)")), F.lit(0)) * sign).alias("total_bytes"))


def update_totals(batch: DataFrame, stream_batch: int, state_dir: str, deduplicated: bool = False) -> None:
    """Fold one micro-batch of manifest rows into the stored totals (re-runnable).

    With ``deduplicated`` the batch holds only typed rows never seen before (the streaming
    job removes repeats with a state store); otherwise raw rows are cast and checked against
    the stored rows here.
    """
    spark = batch.sparkSession
    t = _tables(state_dir)
    rows_all = read_batches(spark, t["rows"], _ROWS_SCHEMA)
    rows_old = rows_all.filter(F.col("stream_batch") < stream_batch).drop("stream_batch")
    w_old = read_batches(spark, t["withdrawn"], _WITHDRAWN_SCHEMA).filter(
        F.col("stream_batch") < stream_batch).drop("stream_batch")

    if deduplicated:
        fresh_rows = batch.select(*MANIFEST_COLUMNS)
    else:
        typed = normalize_manifest(batch.select(*MANIFEST_COLUMNS)).distinct()
        old = rows_old.drop("id_bucket")
        fresh_rows = typed.join(old, [typed[c].eqNullSafe(old[c]) for c in MANIFEST_COLUMNS], "left_anti")
    # Each batch's new rows and new withdrawn ids are stored in the batch's own partitions and
    # read back, which also fixes them for the rest of the batch.
    # Clustering the batch by bucket first writes one file per bucket, not one per task and bucket.
    write_batch(fresh_rows.withColumn("id_bucket", _id_bucket("entry_id")).repartition(ID_BUCKETS, "id_bucket"),
                t["rows"], stream_batch, leading=["id_bucket"])
    new_rows = _batch_partition(spark, t["rows"], _ROWS_SCHEMA, stream_batch).drop("id_bucket")
    candidates = withdrawn_ids(new_rows).withColumn("id_bucket", _id_bucket("entry_id"))
    write_batch(candidates.join(w_old, ["id_bucket", "entry_id"], "left_anti").repartition(ID_BUCKETS, "id_bucket"),
                t["withdrawn"], stream_batch, leading=["id_bucket"])
    new_w = _batch_partition(spark, t["withdrawn"], _WITHDRAWN_SCHEMA, stream_batch)
    w_all = w_old.unionByName(new_w)
    had_withdrawals = not w_old.isEmpty()
    has_withdrawals = had_withdrawals or not new_w.isEmpty()

    new_builds = new_rows.filter(F.col("record_type") == BUILD)
    added = (new_builds.filter(F.col("entry_id").isNotNull()).withColumn("id_bucket", _id_bucket("entry_id"))
             .join(w_all, ["id_bucket", "entry_id"], "left_anti").drop("id_bucket"))
    if not has_withdrawals:
        added = added.unionByName(new_builds.filter(F.col("entry_id").isNull()))
    old_builds = rows_old.filter(F.col("record_type") == BUILD)
    removed = (old_builds.filter(F.col("entry_id").isNotNull())
               .join(new_w, ["id_bucket", "entry_id"], "left_semi").drop("id_bucket"))
    if has_withdrawals and not had_withdrawals:
        removed = removed.unionByName(old_builds.filter(F.col("entry_id").isNull()).drop("id_bucket"))

    delta = _bundle_delta(added, 1).unionByName(_bundle_delta(removed, -1))
    previous = _previous_totals(spark, state_dir, stream_batch)
    merged = (previous.unionByName(delta).groupBy("bundle_id")
              .agg(F.sum("artifact_count").alias("artifact_count"), F.sum("sized_count").alias("sized_count"),
                   F.sum("total_bytes").cast("bigint").alias("total_bytes"))
              .filter(F.col("artifact_count") > 0))
    write_batch(merged, t["totals"], stream_batch)
    # Every batch records its version, so that totals that became empty are not mistaken for
    # the previous batch's.
    write_marker(spark, f"{t['versions']}/{stream_batch:020d}", str(stream_batch), replace=True)


def _batch_partition(spark, path: str, schema: str, stream_batch: int) -> DataFrame:
    return read_batches(spark, path, schema).filter(F.col("stream_batch") == stream_batch).drop("stream_batch")


def _totals_version(spark, state_dir: str, before: int | None = None) -> DataFrame:
    """The stored totals of the newest batch (before ``before``, if given); empty if none."""
    t = _tables(state_dir)
    versions = [int(n) for n in list_names(spark, t["versions"]) if n.isdigit()]
    versions = [v for v in versions if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], _TOTALS_SCHEMA)
    return _batch_partition(spark, t["totals"], _TOTALS_SCHEMA, max(versions))


def _previous_totals(spark, state_dir: str, stream_batch: int) -> DataFrame:
    return _totals_version(spark, state_dir, before=stream_batch)


def start_manifest_totals(manifest: DataFrame, state_dir: str, checkpoint_location: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining bundle totals from a streaming manifest (raw text columns).

    Repeats are removed before each batch by ``dropDuplicates`` over the eight typed columns,
    whose state lives in the query checkpoint, so a batch costs work in proportion to its
    own rows rather than to every row seen so far.  (No watermark: a repeat may arrive at any
    time and must still change nothing.)
    """
    ensure_conf(manifest.sparkSession)
    fresh = normalize_manifest(manifest.select(*MANIFEST_COLUMNS)).dropDuplicates(MANIFEST_COLUMNS)

    def run(batch: DataFrame, stream_batch: int) -> None:
        update_totals(batch, stream_batch, state_dir, deduplicated=True)

    return (fresh.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_location)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_totals(spark, state_dir: str) -> DataFrame:
    """The newest stored bundle totals (total_bytes NULL when no build has a size)."""
    current = _totals_version(spark, state_dir)
    return current.select("bundle_id", F.col("artifact_count").cast("bigint"),
                          F.when(F.col("sized_count") > 0, F.col("total_bytes")).cast("bigint").alias("total_bytes"))
