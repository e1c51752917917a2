"""Publishing from a stream of uploads: the same receipts however the files are grouped."""

import datetime

import pytest

from buildledger.sources.ledger import ledger_scan
from buildledger.streaming.upload_publish import read_published, start_upload_publishing
from test_publish import keys, state

HEADER = "entry_id,bundle_id,size_bytes,record_type,supersedes_id\n"
FILES = ["E1,B-1,5,BUILD,\nW2,B-2,,WITHDRAWAL,E2\n", "E2,B-2,7,BUILD,\nE3,B-3,n/a,BUILD,\n,B-9,1,BUILD,\n", "E3,B-3\n",
         "E4,B-2,8,BUILD,\nE5,B-3,9,BUILD,\nE6,,1,BUILD,\n", "W1,B-1,,WITHDRAWAL,E1\nE7,B-2,1,BUILD,\nE1,B-1,5,BUILD,\n"]
COLUMNS = "file_id BIGINT, received_at TIMESTAMP, csv_text STRING"


@pytest.mark.parametrize("groups", [[[0], [1], [2], [3], [4]], [[0, 1, 2], [3, 4]], [[0, 1, 2, 3, 4]]])
def test_each_bundle_is_published_after_the_first_file_with_its_builds(spark, key_pairs, tmp_dir, groups):
    s = state(tmp_dir)
    at = lambda k: datetime.datetime(2026, 1, 1, 0, k)
    for group in groups:  # the query is stopped and started again between groups
        rows = [(90 - k, at(k), HEADER + FILES[k]) for k in group]
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/uploads")
        source = spark.readStream.schema(COLUMNS).parquet(f"{tmp_dir}/uploads")
        start_upload_publishing(source, keys(spark), key_pairs["key-new"], s, "x", f"{tmp_dir}/tables", f"{tmp_dir}/checkpoint").awaitTermination()
    found = {r.bundle_id: (r.file_id, r.descriptor) for r in read_published(spark, s, f"{tmp_dir}/tables").collect()}
    assert found == {"B-1": (90, '{"artifact_count":1,"bundle_id":"B-1","total_bytes":5}'),
                     "B-2": (87, '{"artifact_count":1,"bundle_id":"B-2","total_bytes":8}'),
                     "B-3": (89, '{"artifact_count":1,"bundle_id":"B-3","total_bytes":0}')}
    assert ledger_scan(spark, s.ledger_path).count() == 3
    assert [r.reason for r in spark.read.parquet(f"{tmp_dir}/tables/quarantine").collect()] == ["BAD_FIELD_COUNT"]
    assert [r.failure for r in spark.read.parquet(f"{tmp_dir}/tables/failures").collect()] == ["NULL_BUNDLE_ID"]
