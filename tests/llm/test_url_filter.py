"""Page verdicts: the rules of a small hand-worked list, odd addresses and the vocabulary's boundaries."""

from kinrank.llm.url_filter import judge_urls

CASES = [
    (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("no scheme/de/", "", "", None, "allow"),
    ("HTTP://WWW.Example.ORG/es/1?x#y", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://casino.org", "casino.org", "", None, "block"), ("http://casino.org/", "casino.org", "/", "org/", "allow"),
    ("http://a.com/de/x", "a.com", "/de/x", "com/de/", "block"), ("http://a.com?/de/", "a.com", "", None, "allow"),
    ("http://essexcasinos.net/poker1", "essexcasinos.net", "/poker1", None, "allow"),
    ("http://a.net/free", "a.net", "/free", None, "allow"), ("http://a.net/free-free", "a.net", "/free-free", None, "allow"),
    ("http://a.net/free/BETS", "a.net", "/free/BETS", None, "block"), ("x://" + "a/" * 50_000, "a", "/" + "a/" * 49_999, None, "allow"),
    ("http://İ.net/é?q=xxx", "İ.net", "/é", None, "block"),
    *((f"http://a.net{path}", "a.net", path, None, "allow") for path in (
        "/adult-education", "/courses/Adult_Learning/2", "/same-sex-marriage", "/time-slots", "/gratis", "/sussex/middlesex", "/paris")),
    *((f"http://a.net{path}", "a.net", path, None, "block") for path in (
        "/adult-education/adult", "/adult-educational", "/sportwetten", "/apuestas-hoy", "/kredit-kostenlos", "/pas-cher/gratuit")),
]


def test_verdicts(spark):
    # ``host`` and ``verdict`` are columns of the input too, and every row comes twice.
    rows = [(i, c[0], "other", 1) for i, c in enumerate(CASES)] * 2
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string, verdict int")).collect()
    assert sorted((r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in found) == sorted(
        (i, *c[1:3], c[3] or "", c[4]) for i, c in enumerate(CASES) for _ in range(2))


def test_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
