"""URL rules, and trust that spreads over links."""

import pytest

from textsieve.llm.url_filter import judge_urls, spread_trust

SCHEMA = "page_id long, url string, html string"


URLS = [
    ("https://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/12#t", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("ftp://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://x.com/de/a://b", "x.com", "/de/a://b", "com/de/", "block"),
    ("http://x.net?q=/a", "x.net", "", None, "allow"),
    ("//a.com/de/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
]


def test_rules(frame):
    got = judge_urls(frame([(i, u[0], None) for i, u in enumerate(URLS)], SCHEMA)).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: u[1:] for i, u in enumerate(URLS)}


def test_distrust_reaches_hosts_that_link_to_blocked_ones(frame):
    link = lambda *hosts: "".join(f'<p><a class="x" href="https://{h}/a">t</a>' for h in hosts)
    pages = frame([(1, "http://bad.com/de/1", link("fine.net")), (2, "http://farm.net/", link("BAD.com")),
                   (3, "http://fine.net/", None), (4, "http://good.org/", link("liked.net")),
                   (5, "http://liked.net/", link("bad.com")), (5, "http://bad.com/en/", "")],
                  SCHEMA).unionAll(frame([(6, "http://bad.com/de/2", "")], SCHEMA))
    got = {r.host: r.verdict for r in judge_urls(pages).where("rule is null").collect()}
    assert got == {"farm.net": "block", "fine.net": "allow", "liked.net": "allow", "bad.com": "block"}


def test_distrust_reaches_every_one_of_many_linkers(frame):
    link = lambda *hosts: "".join(f'<a href="http://{h}/">t</a>' for h in hosts)
    pages = [(0, "http://bad.com/de/1", "")] + [(i, f"http://farm{i}.net/", link("bad.com")) for i in range(1, 301)]
    pages += [(400, "http://second.net/", link("farm7.net")), (401, "http://list.net/", link("bad.com", *["a.net"] * 99))]
    got = {r.host: r.verdict for r in judge_urls(frame(pages, SCHEMA)).collect()}
    assert got.pop("list.net") == "allow"
    assert set(got.values()) == {"block"} and len(got) == 302


def test_ranks_equal_a_loop(frame):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("d", "c", 3)]
    got = spread_trust(frame([("trust", "a"), ("distrust", "c")], "kind string, host string"),
                       frame(links, "source string, target string, n long"), tolerance=1e-9, rounds=60)
    shares = [(a, b, n / sum(m for x, _, m in links if x == a)) for a, b, n in links]
    for kind, seed, flows in (("trust", "a", shares), ("distrust", "c", [(b, a, s) for a, b, s in shares])):
        rank = dict.fromkeys("abcd", 0.0)
        for _ in range(61):
            new = {h: 0.15 * (h == seed) for h in rank}
            for a, b, share in flows:
                new[b] += 0.85 * rank[a] * share
            rank = new
        found = {r.host: r["rank"] for r in got.where(got.kind == kind).collect()}
        assert all(found.get(h, 0) == pytest.approx(r, abs=1e-4) for h, r in rank.items())


def test_empty_table(frame):
    assert judge_urls(frame([], SCHEMA)).count() == 0
