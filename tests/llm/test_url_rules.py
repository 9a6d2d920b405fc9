import re

from starmart.llm import url_rules

RULES = url_rules.RULES + [("block", "net", "/"), ("allow", "net", "/"), ("allow", "a.net", ""), ("block", "net", "/e")]


def brute(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [
        (len(h + p), h.count("."), v, h + p)
        for v, h, p in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_equals_trying_every_rule(spark):
    hosts = ["net", "x.NET", "example.net", "b.example.net", "a.net", "aa.net", "network", "example.com", "x.org", "É.org"]
    paths = ["", "/", "/en/", "/en", "/en/a?q=/de/", "/de/x#y", "/fr/://z", "?/en/", "/e"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "net/", "://", "x://net/\n/y", "http://a..net/"]
    rows = [(i, u, "r") for i, u in enumerate(urls)] + [(0, urls[0], "r"), (None, urls[3], "r")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    for rules in (url_rules.RULES, RULES, []):
        got = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules), lanes=3).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(str((i, *brute(u, rules))) for i, u, _ in rows)
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark, RULES)).collect() == []
