"""URL rules, host segmentation and the learned verdicts, on made-up pages."""

from itertools import product

from wattpanel.llm.url_filter import judge_urls, segment

RULES = [("com/", "allow"), ("bad.com/en/", "block"), ("www.bad.com/en/", "allow"), ("net/es/", "block")]


def test_segment():
    counts = {"cheap": 5, "pills": 5, "che": 1, "app": 5, "ills": 1}
    assert segment("cheappills", counts, 17) == ["cheap", "pills"]
    assert segment("", counts, 17) == []


def test_rules_and_verdicts(spark):
    urls = {
        "http://A.com/x?y": ("a.com", "/x", "com/", "allow"), "https://m.bad.com/en/1#t": ("m.bad.com", "/en/1", "bad.com/en/", "block"),
        "http://www.bad.com/en/": ("www.bad.com", "/en/", "www.bad.com/en/", "allow"), "http://notbad.com?q=/en/": ("notbad.com", "", None, "allow"),
        "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"), "http://x.net/esp": ("x.net", "/esp", None, "allow"),
        "http://casinowin.org/": ("casinowin.org", "/", None, "block"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    rows = [(k, u, "<p>Some good words of text and more text</p>", "x") for k, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert [got[k] for k in range(len(urls))] == list(urls.values())
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_rare_words_count_among_many(spark):
    """Made-up pages with 65,536 frequent words; the words of one host occur once, and one of them in a blocked URL."""
    many = " ".join(map("".join, product("bcdfghjklmnpqrst", repeat=4)))
    urls = ["http://x.net/es/zebra", "http://zebrakiosk.org/", *(f"http://good.com/about/{w}" for w in ["tea", "sea", "pea"] * 20)]
    rows = [(k, u, f"{many} {many} zebra kiosk" if k == 0 else "") for k, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, RULES).collect()}
    assert got == {k: "block" if k < 2 else "allow" for k in range(len(urls))}
