"""Web pages, conversations and nearest neighbours."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from buildledger.llm.chat_format import digest_conversations, format_conversations, read_turns
from buildledger.llm.page_template import deduce_templates, extract_main_text, main_text, slots, template_tokens
from buildledger.llm.prefix_forest import nearest_neighbours
from buildledger.llm.url_trust import judge_pages, spread

# Made-up chat turns, some holding the control strings of the format itself.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno"), (1, 2, "assistant", "<\\| <\\\\|"), (1, 3, None, None),
         (2, 5, "assistant", None), (2, 5, "assistant", None), (2, 1, "system", "<|im_sep|>"), (None, 0, "user", ""), (3, None, "user", "\n\n"), (3, 0, "us|er", "x\n"),
         (4, 0, "tool\n<|im_break|>\tx", "y")]


def test_conversations_read_back_as_they_were(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, turns string")
    made = format_conversations(turns)
    expected = {}
    for conv, turn, role, text in TURNS:
        expected.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    rows = made.withColumn("read", read_turns(F.col("formatted"))).collect()
    assert {r.conv_id: [tuple(t) for t in r["read"]] for r in rows} == {c: [t[1:] for t in sorted(own)] for c, own in expected.items()}
    assert all("".join(s.text for s in r.segments) == r.formatted for r in rows)
    one = next(r for r in rows if r.conv_id == 1)
    assert one.formatted.count("<|im_start|>assistant\n") == 1 and one.formatted.count("<|im_sep|>") == 1
    loss = next(r for r in digest_conversations(made).collect() if r.conv_id == 1)
    assert loss.loss_sha256 == hashlib.sha256((TURNS[1][3] + TURNS[2][3]).encode()).hexdigest() and loss.n_turns == 4
    assert digest_conversations(format_conversations(turns.limit(0))).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a < b) "<p>no</p>"</script></head><body><!-- <p>no</p> -->
<header><h1>Site</h1></header><nav><ul><li><a href='/x>y'>Menu</a></ul></nav><article class="post"><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three
<p>caf&eacute; &#8364;<div class="ad">buy</div><form><input value="1">Send</form></article><aside>side</aside><section id="comments">me too</section></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE, frozenset()) == "A & B one two three café €"
    assert main_text("", frozenset()) == "" and main_text("plain &lt; text", frozenset()) == "plain < text"


def test_labels_of_the_page_and_its_text_drop_nothing():
    page = "<html class=search><body class='no-sidebar'><{0} class='post comments-open share'><p>kept</p><div class='{1}'>box</div></{0}></body></html>"
    for name in ("article", "main"):
        assert main_text(page.format(name, "header-image"), frozenset()) == "kept box"
        assert main_text(page.format(name, "wide share"), frozenset()) == "kept"
    assert main_text("<body class='sidebar'>all of it</body>", frozenset()) == "all of it"


def test_labels_of_several_words():
    page = "<body><div class='{}'>box</div><p>kept</p></body>"
    for label in ("comment-list", "cookie-banner", "site-footer", "comments_area", "main-nav-bar nav"):
        assert main_text(page.format(label), frozenset()) == "kept", label
    for label in ("header-image", "no-sidebar", "content-sidebar-wrap", "article-list", "adventure"):
        assert main_text(page.format(label), frozenset()) == "box kept", label


def test_markup_that_ends_at_once_swallows_nothing():
    assert main_text("<p>a<svg/>b</p><object-x>c</object-x><iframe src='x' />d<script src=x></script>e", frozenset()) == "ab c de"
    assert main_text("<p>x" + "</1" * 100_000, frozenset()).startswith("x")


def test_template_equals_classes_found_in_memory(spark):
    rng = np.random.default_rng(2)
    texts = ["Read our letter.", "We set small files.", "News of the day"]
    rows = []
    for k in range(12):
        parts = [f"<div><p>{t}</p></div>" for t in texts if rng.random() < 0.8 or k < 3]
        rows.append((k, "http://a.example/", "<body><section>" + "".join(parts) + f"<p>own {k}</p></section></body>"))
    # By hand: a text is template if some tag stands on the same pages as often, and three pages or more hold both.
    counts = {}
    for k, _, page in rows:
        blocks = list(slots(page))
        for token, n in template_tokens(blocks).items():
            counts.setdefault(token, {})[k] = n
    tags = [own for (_, is_text), own in counts.items() if not is_text]
    expected = {key for (key, is_text), own in counts.items() if is_text and len(own) >= 3 and own in tags}
    found = deduce_templates(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {key for r in found for key in r.template} == expected


def test_text_shared_by_a_hosts_pages_is_template(spark):
    page = "<html><body><div>We set small files.</div><div class=text><p>{}</p></div></body></html>"
    rows = [(k, f"http://a.example/{k}", page.format(f"story {k}")) for k in range(5)]
    rows += [(9, "http://b.example/", page.format("alone")), (10, "http://c.example/1", page.format("copy")), (11, "http://c.example/2", page.format("copy")),
             (12, "http://c.example/3", page.format("copy")), (13, None, None), (None, "", ""), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    texts = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()]
    assert len(texts) == len(rows) and texts.count((0, "story 0", 7)) == 2
    assert {(9, "We set small files. alone", 25), (11, "We set small files. copy", 24), (13, "", 0), (None, "", 0)} <= set(texts)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_text_shared_by_a_hosts_articles_is_template(spark):
    page = "<html><body><div class=ad>{1}</div><{2}><p>Read our letter.</p><p>{0}</p></{2}></body></html>"
    rows = [(k, f"http://{tag}.example/{k}", page.format(f"story {k}", "buy", tag)) for tag in ("article", "main") for k in range(4)]
    rows += [(k, f"http://copies.example/{k}", page.format("one story", f"buy {k}", "article")) for k in range(4)]
    texts = {(r.url, r.text) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {(url, f"story {k}" if "copies" not in url else "Read our letter. one story") for k, url, _ in rows}


def test_url_rules_and_trust(spark):
    link = "<a class=x href='http://{}/z'>go</a>"
    urls = [("http://GOOD.org/a?b", link.format("friend.net")), ("http://bad.com/x", ""), ("https://ring.net/#p", link.format("bad.com")),
            ("ftp://friend.net", ""), ("//nothing", None), (None, None), ("http://bad.com/x/open", ""), ("http://bad.com/x/y", "")]
    pages = spark.createDataFrame([(k, *u, "clash") for k, u in enumerate(urls)], "page_id long, url string, html string, host string")
    rows = {r.page_id: r for r in judge_pages(pages, [("org/", "allow"), ("bad.com/x", "block"), ("bad.com/x/open", "allow")]).collect()}
    assert [(rows[k].host, rows[k].path, rows[k].rule, rows[k].verdict) for k in range(8)] == [
        ("good.org", "/a", "org/", "allow"), ("bad.com", "/x", "bad.com/x", "block"), ("ring.net", "/", None, "block"), ("friend.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("bad.com", "/x/open", "bad.com/x/open", "allow"), ("bad.com", "/x/y", "bad.com/x", "block")]
    assert rows[3].trust > 0 and rows[2].distrust > 0 and judge_pages(pages.limit(0), [("org/", "allow")]).count() == 0


def test_distrust_starts_from_every_host_with_blocked_pages(spark):
    link = "<a href='http://{}/'>go</a>"
    urls = [(f"http://half.com/{'x' if k < 4 else 'y'}/{k}", "") for k in range(10)] + [(f"http://few.com/{'x' if k < 1 else 'y'}/{k}", "") for k in range(10)]
    urls += [(f"http://fan{k}.net/", link.format("half.com")) for k in range(5)] + [("http://reader.net/", link.format("few.com"))]
    pages = spark.createDataFrame([(k, *u) for k, u in enumerate(urls)], "page_id long, url string, html string")
    rows = judge_pages(pages, [("com/x/", "block")]).where("rule IS NULL").collect()
    assert {(r.host, r.verdict) for r in rows} == {("half.com", "block"), ("few.com", "allow"), ("reader.net", "allow"), *((f"fan{k}.net", "block") for k in range(5))}
    assert all(r.distrust > 0 for r in rows)


def test_trust_equals_plain_power_iteration(spark):
    links = [("a", "b", 1.0), ("b", "c", 3.0), ("b", "a", 1.0), ("c", "a", 2.0), ("d", "c", 1.0)]
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("c", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in spread(spark.createDataFrame(links, "source string, target string, weight double"), seeds).collect()}
    for kind, start, edges in ((0, 0, links), (1, 2, [(t, s, w) for s, t, w in links])):
        move = np.zeros((4, 4))
        for source, target, weight in edges:
            move["abcd".index(target), "abcd".index(source)] = weight
        move /= np.maximum(move.sum(axis=0), 1e-300)
        rank = first = np.eye(4)[start]
        for _ in range(300):
            rank = 0.85 * move @ rank + 0.15 * first
        assert [found.get(h, (0, 0))[kind] for h in "abcd"] == pytest.approx(rank, abs=0.01)


def brute_force(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    cosine = lambda a, b: float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())))
    return {q: sorted((-cosine(usable[q], v), i) for i, v in usable.items() if i != q)[:k] for q in usable if q % 50 == 0}


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(k, rng.standard_normal(8).astype("f4").tolist()) for k in range(300)]
    rows += [(300 + k, rows[50][1]) for k in range(40)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (404, []), (None, rows[0][1]), rows[7], rows[50], (405, [float("inf")] * 8)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, block_rows=100).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert found == brute_force(rows, 5)
    few = vectors.where("vec_id IN (0, 1, 2)")
    assert few.count() == 3 and nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbour_recall(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    exact = brute_force([(r.vec_id, r.embedding) for r in vectors.collect()], 5)
    found = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, wanted=3_000).collect()
    hits = sum(r.vec_id in {i for _, i in exact[r.query_id]} for r in found)
    assert hits >= 0.9 * sum(map(len, exact.values()))
