"""CSV uploads: tokenising, per-file checks and ingest by header name."""

import csv
import io

from hypothesis import given, settings, strategies as st

from buildledger.functions.csvtext import tokenize
from buildledger.operators import manifest_files as mf

HEADER = "entry_id,bundle_id,component_id,version,size_bytes,record_type,supersedes_id,recorded_at"


def files_df(spark, texts):
    import datetime
    t = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(i + 1, f"f{i}.csv", t, x) for i, x in enumerate(texts)],
                                 "file_id BIGINT, file_name STRING, received_at TIMESTAMP, csv_text STRING")


field = st.text(alphabet='ab,"\n é', max_size=6)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=4), min_size=1, max_size=5), st.booleans())
def test_tokenizer_matches_python_csv(records, crlf):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n" if crlf else "\n").writerows(records)
    text = buf.getvalue()
    expected = list(csv.reader(io.StringIO(text, newline="")))
    assert tokenize(text)[1] == expected


def test_checks_and_ingest_rules(spark):
    reordered = "recorded_at,notes,bundle_id,entry_id,size_bytes,record_type,version,component_id,supersedes_id\n" \
                'T1,"a, ""b""",B-1,E1,"10",BUILD,1.0,C1,\n' \
                'T2,,B-1,E1,"",BUILD,1.0,C1,\n'
    bom_crlf = "\ufeff" + HEADER + "\r\nE2,B-2,C,1,5,BUILD,,T\r\nE2,B-2,C,1,5,BUILD,,T\r\n"
    short = HEADER + "\nE3,B-3,C,1,5,BUILD,,T\nE4,B-3\n"
    header_only = HEADER + "\n"
    missing_cols = "entry_id,bundle_id\nE5,B-5\n"
    parsed = mf.parse_files(files_df(spark, [reordered, bom_crlf, short, header_only, missing_cols]))
    checks = {r["file_id"]: tuple(r)[1:] for r in mf.file_checks(parsed).collect()}
    assert checks == {1: (2, 0, 0, False, "ACCEPTED"), 2: (2, 0, 0, True, "ACCEPTED"),
                      3: (2, 1, 0, False, "REJECTED"), 4: (0, 0, 0, False, "ACCEPTED"),
                      5: (1, 0, 6, False, "ACCEPTED")}
    rows, rejected = mf.ingest_rows(parsed)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        (1, 1, "E1", "B-1", "C1", "1.0", "10", "BUILD", None, "T1"),
        (1, 2, "E1", "B-1", "C1", "1.0", None, "BUILD", None, "T2"),
        (2, 1, "E2", "B-2", "C", "1", "5", "BUILD", None, "T"),
        (2, 2, "E2", "B-2", "C", "1", "5", "BUILD", None, "T"),
        (5, 1, "E5", "B-5", None, None, None, None, None, None)]
    assert [tuple(r) for r in rejected.collect()] == [(3, "BAD_FIELD_COUNT")]


def test_empty_lines_and_lone_carriage_returns():
    assert tokenize("") == (False, []) and tokenize("\ufeff") == (True, [])
    assert tokenize("\na,b\n\r\n\n1,2\n\n")[1] == [["a", "b"], ["1", "2"]]
    assert tokenize('a\n""\n"x\n\ny"\n')[1] == [["a"], [""], ["x\n\ny"]]
    assert tokenize("a\rb,\r\r\nc,")[1] == [["a\rb", "\r"], ["c", ""]]
    assert tokenize('"a"b"c,d"e\n"open, still')[1] == [['ab"c', 'd"e'], ["open, still"]]


def test_quoted_line_breaks_stay_in_the_field(spark):
    text = HEADER + '\nE1,B-1,"C\r\nwith break",1,5,BUILD,,T\n'
    rows, _ = mf.ingest_rows(mf.parse_files(files_df(spark, [text])))
    assert rows.first()["component_id"] == "C\r\nwith break"


def test_manifest_csv_files_are_read_by_header(spark, tmp_dir):
    from buildledger.sources.manifest_csv import manifest_scan
    with open(f"{tmp_dir}/a.csv", "w") as fh:
        fh.write('bundle_id,entry_id,size_bytes,notes,record_type\nB-1,E1,"1""0",x,BUILD\nB-2,,,y,BUILD\n')
    rows = sorted((tuple(r) for r in manifest_scan(spark, f"{tmp_dir}/a.csv").collect()), key=str)
    assert rows == sorted([("E1", "B-1", None, None, '1"0', "BUILD", None, None),
                           (None, "B-2", None, None, None, "BUILD", None, None)], key=str)


def test_manifest_folder_binds_each_file_by_its_own_header(spark, tmp_dir, monkeypatch):
    from buildledger.sources import manifest_csv
    monkeypatch.setattr(manifest_csv, "BLOCK_BYTES", 7)  # so that records span blocks
    files = {"a.csv": "entry_id,bundle_id\nE1,B-1\n\nE2,\" B\r\n\"\"2\"\"\"\n",
             "b.csv": "\ufeffbundle_id,notes,entry_id\r\nB-3,\"x\ny\",E3\r\n\"é,\",,E4",
             "c.csv": "bundle_id,entry_id\n", "d.csv": "", "_hidden.csv": "entry_id\nno\n"}
    for name, text in files.items():
        with open(f"{tmp_dir}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    found = manifest_csv.manifest_scan(spark, tmp_dir)
    assert sorted((r.entry_id, r.bundle_id, r.version) for r in found.collect()) == [
        ("E1", "B-1", None), ("E2", ' B\r\n"2"', None), ("E3", "B-3", None), ("E4", "é,", None)]
    here = [r for name in files if name[0] != "_" for b in manifest_csv._file_batches(f"{tmp_dir}/{name}", ",") for r in b.to_pylist()]
    assert sorted(r["entry_id"] for r in here) == ["E1", "E2", "E3", "E4"]


def test_a_short_record_fails_the_scan(spark, tmp_dir):
    import pytest
    from buildledger.sources.manifest_csv import manifest_scan
    with open(f"{tmp_dir}/a.csv", "w") as fh:
        fh.write("entry_id,bundle_id\nE1,B-1\nE2\n")
    with pytest.raises(Exception, match="record 2 has 1 fields, the header 2"):
        manifest_scan(spark, tmp_dir).collect()
