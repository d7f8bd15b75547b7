"""URLs: hosts and paths, the longest rule, and models that tell two kinds of addresses apart."""

from urllib.parse import urlsplit

from bankwright.llm import urlfilter


def test_rules(spark):
    urls = {
        None: ("", "", None),
        "": ("", "", None),
        "no scheme": ("", "", None),
        "http://A.Example.COM": ("a.example.com", "", None),
        "http://example.com/en/x?y://z": ("example.com", "/en/x", "example.com/en/"),
        "https://www.example.com/en/#f": ("www.example.com", "/en/", "www.example.com/en/"),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://x.net/es/1": ("x.net", "/es/1", "net/es/"),
        "http://x.net/EN/1": ("x.net", "/EN/1", None),
        "http://com/": ("com", "/", "com/"),
    }
    df = spark.createDataFrame([(u, "own", "own") for u in urls], "url string, host string, verdict string")
    got = urlfilter.judge_urls(df, keep=["url"]).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in got} == urls
    assert all(r.verdict in ("allow", "block") for r in got)
    assert urlfilter.judge_urls(df.limit(0), keep=["url"]).count() == 0


def test_models_learn_from_ruled_addresses(spark):
    """Made-up addresses: two kinds of host names, some with a top-level domain that a rule decides."""
    rows = [f"http://garden{i}.{d}/home/{i}" for i in range(40) for d in ("good", "any")]
    rows += [f"http://xx-casino{i}.{d}/win/{i}" for i in range(40) for d in ("bad", "any")]
    rules = (("allow", "good", "/"), ("block", "bad", "/"))
    got = urlfilter.judge_urls(spark.createDataFrame([(r,) for r in rows], "url string"), rules=rules).collect()
    assert all(r.verdict == ("allow" if "garden" in r.url else "block") for r in got)


def test_hosts_of_a_table(spark, sf_small):
    for r in urlfilter.judge_urls(spark.read.parquet(f"{sf_small}/pages.parquet").select("url")).collect():
        parts = urlsplit(r.url)
        assert (r.host, r.path) == (parts.netloc, parts.path)
