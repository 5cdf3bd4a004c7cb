import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.llm.url_filters import RULES, build_cascade, judge_urls, page_verdicts


def judged_plainly(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule, verdict in rules.items():
        rule_host, rule_path = rule.split("/", 1)
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fitting.append((len(rule), rule, verdict))
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_plain_rules(spark):
    rng = random.Random(4)
    hosts = ["example.net", "EXAMPLE.com", "a.example.net", "net", "b.org", "org", "exampleXnet", "", ".net", "x.y.z.w.org", "É.net"]
    paths = ["", "/", "/en", "/en/", "/de/a/b/c", "//en/", "/fr/?q=/en/", "#/", "?a/b", "/en/\n/x"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += ["nothing", "", None, "a://b://example.net/en/", "http://" + "a." * 3000 + "net/" + "x/" * 3000, urls[0]]
    rules = {**RULES, "example.com/de/a/": "allow", "w.org/": "block"}
    got = judge_urls(spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string"), rules)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r.page_id: tuple(r)[2:] for r in got.collect()} == {i: judged_plainly(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(spark.createDataFrame([], "url string"), rules).count() == 0
    clash = judge_urls(spark.createDataFrame([("http://a.net/", 1, 2, 3)], "url string, keys int, Verdicts int, longest int"), rules).first()
    assert (clash["keys"], clash["Verdicts"], clash["longest"], clash["verdict"]) == (1, 2, 3, "block")
    assert judge_urls(spark.createDataFrame([("http://a.net/",)], "url string"), {}).first().verdict == "allow"
    with pytest.raises(ValueError):
        judge_urls(got, {"net": "block"})


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(40000).select(F.xxhash64("id").alias("key"), "id")
    cascade = build_cascade(universe.where("id % 7 = 0"), universe)
    rows = universe.collect()
    listed = cascade.listed(np.array([r.key for r in rows]).view(np.uint64))
    assert len(cascade.levels) > 2
    assert listed.tolist() == [r.id % 7 == 0 for r in rows]


def test_pages(spark, medium):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{medium}/pages.parquet").collect()}
    rows = page_verdicts(spark, medium).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: judged_plainly(u, RULES) for i, u in urls.items()}
