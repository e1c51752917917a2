"""Audits of publishing runs: re-run stability and report comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from buildledger.operators.positions import with_positions

MASKED_RECEIPT = "RECEIPT=<id>"
ROW_GROUPS = 4096  # groups of rows that are compared by one fingerprint each


def mask_receipts(line: F.Column) -> F.Column:
    """Replace every 'RECEIPT=' and the run of non-space characters after it."""
    return F.regexp_replace(line, r"RECEIPT=[^ ]+", MASKED_RECEIPT)


def report_diff(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Line-by-line differences of two reports (bundle_pos, line_no, line) with ids masked.

    Lines are numbered pos = 1, 2, ... in (bundle_pos, line_no) order on each side; a pos
    present on only one side, or whose masked lines differ, is one output row.
    """
    def numbered(report: DataFrame, name: str) -> DataFrame:
        pos = with_positions(report.select("bundle_pos", "line_no", "line"),
                             [F.col("bundle_pos").asc(), F.col("line_no").asc()], "pos")
        return pos.select("pos", mask_receipts(F.col("line")).alias(name))

    joined = numbered(expected, "expected").join(numbered(actual, "actual"), "pos", "full_outer")
    return joined.filter(~F.col("expected").eqNullSafe(F.col("actual"))).select("pos", "expected", "actual")


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The lines that ``after`` lacks of ``before`` (REMOVED) or has besides (ADDED), with ids masked.

    Both reports list bundles in one order, each bundle once.  Lines of a bundle therefore pair up without
    changing order, so a bundle that comes or goes shows as its own two lines and leaves those after it alone.
    """
    def numbered(report: DataFrame, name: str) -> DataFrame:
        placed = with_positions(report.select("bundle_pos", "line_no", "bundle_id", "line"), [F.col("bundle_pos"), F.col("line_no")], name)
        return placed.select("bundle_id", "line_no", name, mask_receipts(F.col("line")).alias(f"{name}_line"))

    both = numbered(before, "old").join(numbered(after, "new"), ["bundle_id", "line_no"], "full_outer")
    sides = F.array(F.struct(F.lit("REMOVED").alias("change"), F.col("old").alias("pos"), F.col("old_line").alias("line")),
                    F.struct(F.lit("ADDED").alias("change"), F.col("new").alias("pos"), F.col("new_line").alias("line")))
    return both.filter(~F.col("old_line").eqNullSafe(F.col("new_line"))).select(F.inline(sides)).filter("pos IS NOT NULL")


def row_groups(columns: list[str], groups: int) -> F.Column:
    """The group that a row falls into by the hash of all its values."""
    return F.pmod(_row_hash(columns), F.lit(groups)).cast("int")


def _row_hash(columns: list[str], *seed: F.Column) -> F.Column:
    # The hash passes over NULLs, so where they stand is hashed as well.
    return F.xxhash64(*seed, *columns, *(F.col(c).isNull() for c in columns))


def group_fingerprints(table: DataFrame, groups: int) -> DataFrame:
    """One row per group of rows: how many there are, and a fingerprint that doesn't depend on their order.

    The fingerprint sums two 64-bit hashes of each row in halves, which can't overflow below two billion rows a group.
    Repeated rows count each time.
    """
    hashes = [_row_hash(table.columns, F.lit(n)) for n in (1, 2)]
    halves = [half for h in hashes for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    return table.groupBy(row_groups(table.columns, groups).alias("row_group")).agg(
        F.struct(F.count(F.lit(1)), *(F.sum(half) for half in halves)).alias("fingerprint"))


def changed_groups(before: DataFrame, after: DataFrame, groups: int) -> list[int]:
    """The groups whose rows differ between two tables of the same columns; at most ``groups`` numbers."""
    old, new = (group_fingerprints(t, groups).withColumnRenamed("fingerprint", name) for t, name in ((before, "old"), (after, "new")))
    return [r["row_group"] for r in old.join(new, "row_group", "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
            .select("row_group").collect()]


def table_changes(before: DataFrame, after: DataFrame, source: str, groups: int = ROW_GROUPS) -> DataFrame:
    """Rows ADDED or REMOVED between two snapshots of one table, compared as multisets.

    Rows are first compared by the fingerprints of their groups, which takes one scan of each snapshot and shuffles
    ``groups`` small rows.  Only the rows of groups that differ are then shuffled and compared one by one, so a few
    changes in a large table cost little more than reading it.
    """
    columns = before.columns
    after = after.select(*columns)
    changed = changed_groups(before, after, groups)
    if not changed:
        return before.sparkSession.createDataFrame([], "source STRING, change STRING, publication_id STRING")
    sides = [t.filter(row_groups(columns, groups).isin(changed)).withColumn("_times", F.lit(sign).cast("bigint"))
             for t, sign in ((after, 1), (before, -1))]
    differing = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("_times").alias("_times")).filter("_times != 0")
    return differing.select(
        F.lit(source).alias("source"), F.when(F.col("_times") > 0, "ADDED").otherwise("REMOVED").alias("change"), "publication_id",
        F.explode(F.sequence(F.lit(1), F.abs("_times"))).alias("_copy")).drop("_copy")


def receipt_count_mismatch(bundles: DataFrame, receipts: DataFrame) -> DataFrame:
    """One ('receipts', 'COUNT_MISMATCH', NULL) row unless every named bundle has exactly one receipt."""
    named = bundles.filter(F.col("bundle_id").isNotNull()).select("bundle_id")
    per_bundle = named.join(receipts.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("_n")), "bundle_id", "left")
    bad = (per_bundle.agg(F.count(F.when(F.coalesce("_n", F.lit(0)) != 1, 1)).alias("_bad"))
           .filter(F.col("_bad") > 0))
    return bad.select(F.lit("receipts").alias("source"), F.lit("COUNT_MISMATCH").alias("change"),
                      F.lit(None).cast("string").alias("publication_id"))


def rerun_audit(receipts_before: DataFrame, receipts_after: DataFrame, ledger_before: DataFrame,
                ledger_after: DataFrame, bundles: DataFrame) -> DataFrame:
    """Differences a second run made to receipts or ledger, plus the receipt count check."""
    return (table_changes(receipts_before, receipts_after, "receipts")
            .unionByName(table_changes(ledger_before, ledger_after, "ledger"))
            .unionByName(receipt_count_mismatch(bundles, receipts_after)))
