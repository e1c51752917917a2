"""Quality rules, grades, near-duplicates and license notices."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from buildledger.llm import jobs
from buildledger.llm.components import connected_components
from buildledger.llm.grade_classifier import fit_grades, grade_documents, keep_high_grades
from buildledger.llm.license_scan import LICENSE_NOTICES, bands_needed, scan_licenses
from buildledger.llm.quality_rules import QualityRules, fit_quality_rules, judge_documents, keep_good_documents, text_statistics
from buildledger.llm.simhash import drop_near_duplicates, near_duplicates, near_links, simhash
from buildledger.llm.vantage_tree import Groups, build_tree, linked, route

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words, lines = WORD.findall(text), text.split("\n")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(WORD.search(line)) and line in lines[:k] for k, line in enumerate(lines)), len(repeated))


def test_text_statistics_equal_a_plain_count():
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choices(["ab", "c", " ", "\n", "é#", "|", "\t", "\x1c", " ", "\r"], k=rng.randint(0, 60)))
        assert text_statistics(text)[:5] == plain_statistics(text), repr(text)


def test_capitals_count_alike_in_short_and_long_texts():
    for phrase in ["ОЧЕНЬ ВАЖНО ", "Plain Words ", "ΑΒΓ é É "]:
        assert text_statistics(phrase * 50)[5] == 50 * text_statistics(phrase)[5] == 50 * sum(map(str.isupper, phrase))


def test_quality_rules_keep_every_row_and_extra_columns(odd_documents, no_documents):
    judged = judge_documents(odd_documents, QualityRules(None, float("inf")))
    rows = judged.select("text", "rules.*").collect()
    assert len(rows) == odd_documents.count()
    assert all(r.base_failed for r in rows if not r.text) and any(r.kept for r in rows)
    kept = keep_good_documents(odd_documents, QualityRules(None, float("inf")))
    assert kept.columns == odd_documents.columns and kept.count() == sum(r.kept for r in rows)
    assert judge_documents(no_documents, QualityRules(None, float("inf"))).count() == 0


def test_quality_rules_without_ratings_reject_nothing(odd_documents):
    ratings = odd_documents.select("doc_id", F.lit(True).alias("good"))
    assert fit_quality_rules(odd_documents, ratings.limit(0)).threshold == float("inf")
    assert fit_quality_rules(odd_documents, ratings).threshold == float("inf")


def test_quality_rules_on_rated_documents(spark, data_root):
    verdicts = jobs.rule_verdicts(spark, f"{data_root}/sf0.1").join(jobs.good_ratings(spark, f"{data_root}/sf0.1"), "doc_id").where("NOT base_failed")
    share = {r.good: r.share for r in verdicts.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[True] > 0.99 and share[False] < 0.2


def test_grades_of_held_out_documents(spark, data_root):
    docs, ratings = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"), jobs.grade_ratings(spark, f"{data_root}/sf0.1")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_grades(docs, ratings.where(~held_out), 2)
    assert model.thresholds == sorted(model.thresholds, reverse=True)
    graded = grade_documents(docs, model).join(ratings.where(held_out), "doc_id")
    kept = {r.grade: r.kept for r in graded.groupBy("grade").agg(F.avg(F.col("grading.kept").cast("int")).alias("kept")).collect()}
    assert kept[2] > 0.98 and kept[1] < 0.3 and kept[0] < 0.3


def test_grades_of_odd_documents(odd_documents, no_documents):
    ratings = odd_documents.select("doc_id", F.pmod("doc_id", F.lit(3)).cast("int").alias("grade"))
    model = fit_grades(odd_documents, ratings, 2)
    rows = grade_documents(odd_documents, model).select("grading.*").collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.top_chance <= r.expected_grade <= 2 for r in rows)
    assert keep_high_grades(odd_documents, model, 0.0).columns == odd_documents.columns
    assert keep_high_grades(odd_documents, fit_grades(odd_documents, ratings.limit(0), 2)).count() == odd_documents.count()
    assert grade_documents(no_documents, model).count() == 0
    graded = grade_documents(odd_documents.withColumnRenamed("rank", "grading"), model)
    assert graded.columns == ["doc_id", "text", "lang", "length", "grading"] and graded.select("grading.kept").count() == len(rows)


def plain_simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(odd_documents, no_documents):
    rows = odd_documents.collect()
    prints = [plain_simhash(r.text) for r in rows]
    assert [simhash(r.text) % (1 << 64) for r in rows] == prints
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = sorted((str(r.doc_id), p, smallest[g]) for r, p, g in zip(rows, prints, group))
    found = near_duplicates(odd_documents).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), r.component_id) for r in found) == expected
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len(set(group))
    assert near_duplicates(no_documents).count() == 0 and drop_near_duplicates(no_documents).count() == 0


def test_different_documents_with_one_id_stay(spark):
    # Made-up texts: two that share an id with each other, one of which has a copy under another id.
    a, b, c = ("one two three four", "nothing like the first text at all", "a third text of its own")
    rows = [(5, a, 1), (5, b, 2), (6, b, 3), (5, a, 4), (None, c, 5), (None, c, 6), (None, a, 7), (7, c + " d", 8)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, _fingerprint int"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(5, a), (5, b), (0, c), (7, c + " d")])


def test_large_leaves_are_searched_in_parts(spark):
    rng = np.random.default_rng(9)
    base = rng.integers(0, 1 << 62, 3000)
    prints = np.unique(np.concatenate([base, base[:900] ^ (1 << rng.integers(0, 62, 900)), base[:300] ^ 5]))
    exact = Groups(len(prints))
    exact.merge(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2))
    links = near_links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long"), 2, leaf_rows=1_000, cell_rows=400).toPandas()
    groups = Groups(len(prints))
    groups.merge(np.searchsorted(prints, links["a"]), np.searchsorted(prints, links["b"]))
    assert np.array_equal(groups.label, exact.label)


def test_vantage_trees_lose_no_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    near = base ^ (np.uint64(1) << rng.integers(0, 64, 1500, dtype=np.uint64))
    crowd = np.uint64(77) ^ rng.integers(0, 1 << 12, 2000, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, near, crowd]))
    exact = Groups(len(prints))
    exact.merge(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2))
    found, leaf, member = route(build_tree(prints[::4], 16), prints, 2)
    assert member.sum() == len(prints)
    groups = Groups(len(prints))
    for n in np.unique(leaf):
        a, b = linked(found[(leaf == n) & member], found[(leaf == n) & ~member], 2, leaf=64)
        groups.merge(np.searchsorted(prints, a), np.searchsorted(prints, b))
    assert np.array_equal(groups.label, exact.label)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(3, 3), (39, 7), (200, 201), (201, 200)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in range(7, 40)}, 200: 200, 201: 200}


def test_license_notices(spark, odd_documents, no_documents):
    mit, gpl = LICENSE_NOTICES["MIT"], LICENSE_NOTICES["GPL-3.0"]
    texts = [f"Some words first.\n{mit.upper()}. More, and again: {mit}!", f"x {gpl.replace('This', 'That')} y", mit.replace("MIT", "other"), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = scan_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(0, "MIT"), (0, "MIT"), (1, "GPL-3.0")]
    assert {texts[r.doc_id][r.start:r.start + r.n_chars].lower() for r in rows if r.doc_id == 0} == {mit.lower()}
    assert scan_licenses(odd_documents).count() == 0 and scan_licenses(no_documents).count() == 0
    assert 1 - (1 - 0.5 ** 2) ** bands_needed(0.5, 2) > 0.9999


def test_license_notices_after_letters_that_grow_in_lower_case(spark):
    text = "İstanbul " * 6 + "All rights reserved. " + LICENSE_NOTICES["MIT text"]
    rows = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {r.license: text[r.start:r.start + r.n_chars] for r in rows} == {"All-Rights-Reserved": "All rights reserved", "MIT text": LICENSE_NOTICES["MIT text"]}


def test_license_notices_equal_a_scan_of_all_windows(spark):
    rng = random.Random(1)
    words_of = lambda text: re.findall(r"[^\W_]+", text.lower())
    parts = list(LICENSE_NOTICES.values())
    texts = []
    for _ in range(40):
        words = " ".join(rng.choices(parts + ["and so on", "other words here"], k=4)).split()
        texts.append(" ".join("changed" if rng.random() < 0.02 else w for w in words))
    found = {}
    for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found.setdefault((r.doc_id, r.license), []).append(r.containment)
    for k, text in enumerate(texts):
        words = words_of(text)
        for name, notice in LICENSE_NOTICES.items():
            own = words_of(notice)
            n = min(5, len(own))
            shingles = lambda w: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
            shares = [len(shingles(own) & shingles(words[i:i + len(own)])) / len(shingles(own)) for i in range(len(words) - len(own) + 1)]
            assert max(found.get((k, name), [0])) == (max(shares) if shares and max(shares) >= 0.8 else 0), (k, name)


def test_license_notices_shorter_than_a_shingle(spark):
    texts = ["(c) A. Author.\nAll rights reserved.", "all RIGHTS, reserved; all rights reserved", "All rights", "reserved", "All rights are reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = scan_licenses(docs).collect()
    assert sorted((r.doc_id, r.license, texts[r.doc_id][r.start:r.start + r.n_chars]) for r in rows) == [
        (0, "All-Rights-Reserved", "All rights reserved"), (1, "All-Rights-Reserved", "all RIGHTS, reserved"), (1, "All-Rights-Reserved", "all rights reserved")]
    assert [(r.license, r.start) for r in scan_licenses(docs, {"one": "Author"}).collect()] == [("one", 7)]
