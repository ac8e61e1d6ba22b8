"""Host lists that are too long for one filter."""

from lectern.llm import url_filter


def test_long_lists_are_split_over_several_filters(spark, monkeypatch):
    urls = [f"http://h{i}.example.org/a/{i}" for i in range(60)] + ["http://h3.example.org/en/x", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([(f"h{i}.example.org",) for i in range(0, 90, 3)] + [(None,)], "host string")
    rules = [("allow", "example.org/en/"), ("block", "h1.example.org/")]

    def verdicts():
        return {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules, listed).collect()}

    whole = verdicts()
    assert len(whole) == len(urls) and whole[60] == ("example.org/en/", "allow") and whole[1][1] == "block"
    assert all(whole[i][1] == ("allow" if i % 3 else "block") for i in range(2, 60)) and whole[61] == (None, "allow")
    monkeypatch.setattr(url_filter, "MAX_LISTED", 8)
    assert verdicts() == whole
