"""Operators that link rows: components, similar vectors, page aliases and quoted messages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from premiumlake.llm import quotations, url_filter, vector_groups
from premiumlake.llm.components import connected_components


def smallest_reachable(nodes, edges):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("count", [0, 30, 120])
def test_components_equal_plain_search(spark, count):
    rng = random.Random(count)
    edges = [(rng.randrange(100), rng.randrange(100)) for _ in range(count)] + [(i, i + 1) for i in range(200, 230)]
    edges += [(300, i) for i in range(301, 330)]
    linked = [(a, b) for a, b in edges if a != b]
    found = connected_components(spark.createDataFrame([*edges, (1, None)], "a long, b long")).collect()
    want = smallest_reachable({n for e in linked for n in e}, linked)
    assert len(found) == len(want) and {r.node: r.component for r in found} == want


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "MEMBERS", 20)
    monkeypatch.setattr(vector_groups, "SEEKERS", 50)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(60, 16))
    rows = np.concatenate([base, base[:20] * 2, base[:40] + rng.normal(0, 0.2, (40, 16)), base[:5]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    pairs = [(i, j) for i, j in np.argwhere(unit @ unit.T >= 0.9).tolist() if i != j]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0]]
    data = [(i, x) for i, x in enumerate([*rows.tolist(), *odd])]
    found = {r.vec_id: r for r in vector_groups.similar_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    group = smallest_reachable(range(len(data)), pairs)
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_links for i, r in found.items()} == {i: sum(a == i for a, _ in pairs) for i in group}
    none = vector_groups.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert none.count() == 0


def test_vectors_of_each_length_are_linked(spark):
    rng = np.random.default_rng(1)
    data = [(0, rng.normal(size=50).tolist())]
    for width in (3, 16, 20):
        for row in rng.normal(size=(10, width)):
            data += [(len(data), row.tolist()), (len(data) + 1, (row * 3).tolist())]
    found = vector_groups.similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    unit = {i: np.array(x) / np.linalg.norm(x) for i, x in data}
    pairs = [(i, j) for i in unit for j in unit if i != j and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9]
    assert {r.vec_id: r.component_id for r in found} == smallest_reachable(unit, pairs)
    assert {r.vec_id: r.n_links for r in found} == {i: sum(a == i for a, _ in pairs) for i in unit}


def test_lists_with_neighbours_are_searched():
    rng = np.random.default_rng(2)
    one, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 5000, 64)))
    other -= (one * other).sum(axis=1, keepdims=True) * one
    near_one = 0.9 * one + np.sqrt(0.19) * other / np.linalg.norm(other, axis=1, keepdims=True)  # cosine 0.9
    index = vector_groups.fit_quantiser(one.astype(np.float32), len(one))
    searched, home = index.lists(one)[1], index.lists(near_one)[0]
    assert searched[np.arange(len(one)), home].mean() > 0.99


def test_block_decisions_reach_aliases(spark):
    urls = ["http://A.Net/x", "https://www.example.net/en/1?q", "http://e.org/de/", None, "no url", "http://far.io/b", "http://net?x",
            "http://open.io/", "http://open.org/fr/2"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    links = spark.createDataFrame([(urls[2], "http://hop.io"), ("http://hop.io", urls[0]), (urls[7], urls[0]), (urls[8], urls[5]),
                                   (urls[5], "http://b.net/")], "a string, b string")

    def judge(links):
        return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(
            pages, links, url_filter.rule_table(spark)).collect()}

    found = judge(links)
    assert found[0] == ("a.net", "/x", "net/", "block")
    assert found[1] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("e.org", "/de/", None, "block") and found[7][3] == "block"
    assert found[3] == found[4] == ("", "", None, "allow")
    assert found[5][3] == "allow"  # one of its aliases is allowed by a rule
    assert found[6] == ("net", "", None, "allow")
    assert judge(links.limit(0))[2][3] == "allow"


def test_links_declared_in_pages(spark):
    html = '<link rel="canonical" href="http://b.io/1"><meta http-equiv="refresh" content="0; url=http://c.io/">'
    pages = spark.createDataFrame([("u", html), ("v", None), ("w", "<p>")], "url string, html string")
    assert {tuple(r) for r in url_filter.page_links(pages).collect()} == {("u", "http://b.io/1"), ("u", "http://c.io/")}


def test_link_attributes_in_any_order_and_relative_addresses(spark):
    at = "https://a.io/x/y?q#f"
    tags = {'<link href="/page" rel="canonical">': "https://a.io/page", "<LINK HREF=../z?a=1&amp;b=2 data-rel=x REL='nofollow Canonical'/>": "https://a.io/z?a=1&b=2",
            '<link title="a > b" href="//b.io/1" rel=canonical>': "https://b.io/1", "<link rel=canonical href='?p=2'>": "https://a.io/x/y?p=2",
            '<link rel=canonical href=z>': "https://a.io/x/z", '<base href="/en/"><link rel=canonical href=z>': "https://a.io/en/z",
            """<meta content="5; URL='/new'" http-equiv=Refresh>""": "https://a.io/new", '<meta http-equiv="refresh" content="30">': None,
            '<link rel="icon" href="/i"><link href="/c" title="rel=canonical">': None, '<link rel=canonical href="mailto:x">': None}
    pages = spark.createDataFrame([(at, html) for html in tags], "url string, html string")
    assert sorted(r.b for r in url_filter.page_links(pages).collect()) == sorted(b for b in tags.values() if b)


def test_variants_of_a_url_share_a_block_decision(spark):
    urls = ["https://www.a.io/x?id=1&utm_source=feed#top", "http://M.a.io/x?id=1", "http://a.io/x?id=2", "http://b.io", "https://b.io/?gclid=5", "ftp://a.io/x?id=1"]
    title = "<title>Home</title>"
    pages = spark.createDataFrame([(i, u, title) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = url_filter.rule_table(spark, [("block", "m.a.io", "/"), ("block", "www.c.io", "/")])
    links = spark.createDataFrame([(urls[3], "http://c.io/1"), ("http://www.c.io/1#a", "http://d.io/")], "a string, b string")
    found = {r.page_id: r.verdict for r in url_filter.judge_pages(pages, links, rules).collect()}
    assert found == {0: "block", 1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow"}


def test_conversations_from_quotes(spark):
    # Messages made up for this test.
    rows = [(1, 0, "user", "Where is the cup?\nThe blue one."), (1, 1, "assistant", "> Where is the cup?\n> The  BLUE one.\nOn the shelf."),
            (1, 2, "user", ">> Where is the cup?\n> On the shelf.\n\nThanks."), (1, 3, "user", "Something else"),
            (1, 4, "assistant", "> lost message\n> > On the shelf.\nNoted."), (1, 5, "user", None), (None, 6, "user", "> x\nhi"),
            (2, 1, "user", "> On the shelf.\nother thread")]
    found = {(r.conv_id, r.turn): (r.first_turn, r.depth, r.reply_to, r.text) for r in quotations.link_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {(1, 0): (0, 0, None, "Where is the cup?\nThe blue one."), (1, 1): (0, 1, 0, "On the shelf."),
                     (1, 2): (0, 2, 1, "Thanks."), (1, 3): (3, 0, None, "Something else"), (1, 4): (0, 2, 1, "Noted."),
                     (1, 5): (5, 0, None, ""), (None, 6): (6, 0, None, "hi"), (2, 1): (1, 0, None, "other thread")}


def test_quotes_of_repeated_lines_answer_the_latest_writer(spark):
    # Messages made up for this test.
    texts = ["Hello", "Thanks!", "> Thanks!\nSure", "Fine\nMore", "Thanks!", "> Thanks!\nAny time", "Fine", "> Fine\n> More\nWhat else?", "Thanks!"]
    rows = [(1, i, text) for i, text in enumerate(texts)] + [(2, i, "> ok\nok") for i in range(300)]
    found = {(r.conv_id, r.turn): r.reply_to for r in quotations.reply_links(
        spark.createDataFrame(rows, "conv_id long, turn int, text string").repartition(7)).collect()}
    assert found == {(1, 2): 1, (1, 5): 4, (1, 7): 3} | {(2, i): i - 1 for i in range(1, 300)}
