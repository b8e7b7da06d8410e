import pytest

from ratingflow.llm.url_rules import UrlRule, judge_urls, whole_words

SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
RULES = [*(UrlRule(f"||{name}", verdict, 1) for name, verdict in SITES.items()), UrlRule("/login^", "block"),
         UrlRule("*track*", "block")]


@pytest.mark.parametrize("url, host, path, pattern, verdict", [
    ("https://a.COM/x?y#z", "a.com", "/x", "||com/", "allow"), ("http://example.com/en/1", "example.com",
                                                                "/en/1", "||example.com/en/", "block"),
    ("http://m.www.example.com/en/", "m.www.example.com", "/en/", "||www.example.com/en/", "allow"),
                                                               ("http://a.net/ES/", "a.net", "/ES/", None,
                                                                "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "||com/", "allow"),
                                                               ("http://a.com?b/c", "a.com", "", None,
                                                                "allow"),
    ("http://a.org/login", "a.org", "/login", "/login^", "block"), ("http://a.org/logins", "a.org", "/logins",
                                                                    None, "allow"),
    ("http://a.com/login", "a.com", "/login", "||com/", "allow"), ("http://a.org/x?backtracker=1", "a.org",
                                                                   "/x", "*track*", "block"),
    ("x://y://z/w", "y:", "//z/w", None, "allow"), ("no address/com/", "", "", None, "allow"),
                                                               (None, "", "", None, "allow"),
                                                               ("", "", "", None, "allow")])
def test_rules(spark, url, host, path, pattern, verdict):
    pages = spark.createDataFrame([(1, url, "a"), (1, url, "a"), (None, url, "b")],
                                  "page_id long, url string, host string")
    assert [tuple(r)[1:] for r in judge_urls(pages, RULES).collect()] == [(host, path, pattern, verdict)] * 3


def test_whole_words():
    assert whole_words("||example.com/en/") == ["example", "com", "en"]
    assert whole_words("*track*") == whole_words("ads") == [] and whole_words("/a*b/c^") == ["c"]


def test_an_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
