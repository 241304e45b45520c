import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from carehouse.llm import queries
from carehouse.llm.sql import URL_VERDICTS_SQL
from carehouse.llm.url_filter import (
    build_rule_list,
    find_rules,
    classify_urls,
    memory_map_shard,
)
from tests.llm.support import assert_same_as_sql, table, with_conflicting_columns
from tests.support import to_multiset, get_final_plan

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a#b",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://É.example.com/en/é\n?q",
    "/go?to=http://a.net/fr/x://y",
    "http://.net/es/",
    "http://" + "a." * 50_000 + "net/es/" + "x" * 500_000,
]


def rules(spark, rows):
    return table(spark, "verdict string, host string, path string", rows)


def pages(spark, urls):
    return with_conflicting_columns(
        table(spark, "page_id long, url string", enumerate(urls))
    )


def test_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    pages(spark, EDGE_CASE_URLS * 2).toPandas().to_parquet(tmp_path / "pages.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        assert_same_as_sql(
            queries.url_verdicts(spark, data_dir), data_dir, "pages", URL_VERDICTS_SQL
        )


def test_sharded_rule_lookup_matches_linear_scan(spark, tmp_path):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "".join(["/", *rng.choices("xé/", k=4)])[: rng.randint(0, 5)]

    verdict_by_rule = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    urls = [generate_host_and_path() for _ in range(1000)]

    def reference_classify(host, path):
        matches = [
            (h, p)
            for h, p in verdict_by_rule
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            host,
            path,
            longest and "".join(longest),
            verdict_by_rule.get(longest, "block"),
        )

    build_rule_list(
        rules(spark, [(v, *rule) for rule, v in verdict_by_rule.items()]),
        str(tmp_path),
        50,
    )
    docs = pages(spark, [f"http://{host}{path}" for host, path in urls])
    classified = classify_urls(docs, str(tmp_path), default="block")
    assert to_multiset(classified, "host", "path", "rule", "verdict") == Counter(
        reference_classify(*url) for url in urls
    )
    assert "Exchange" not in get_final_plan(classified)

    shards = [
        memory_map_shard(str(file)).to_pydict() for file in tmp_path.glob("*.arrow")
    ]
    assert len(shards) > 3 and all(
        shard["key"] == sorted(shard["key"]) for shard in shards
    )
    assert shards[0]["key"][0] % 2**64 == xxh64_intdigest(
        shards[0]["rule"][0].encode(), 42
    )


def test_hash_collisions_are_resolved_by_string_comparison():
    shard = pa.record_batch({"key": [-5, 7, 7, 7], "rule": ["a/", "b/", "c/", "d/"]})
    keys = np.array([7, 7, 7, -5, 9, -9])
    candidates = pa.array(["d/", "b/", "a/", "a/", "d/", "a/"])
    assert find_rules(shard, keys, candidates).tolist() == [3, 1, -1, 0, -1, -1]


def test_edge_case_rules(spark, tmp_path):
    rule_rows = [("allow", "A.org", None), ("block", "a.org", "")]
    rule_rows += [(None, "b.org", "/"), ("block", None, "")]
    build_rule_list(rules(spark, rule_rows), f"{tmp_path}/odd")
    classified = classify_urls(
        pages(spark, ["x://a.org", "x://b.org/", None]), f"{tmp_path}/odd"
    )
    assert to_multiset(classified, "rule", "verdict") == {
        ("a.org", "block"): 1,
        (None, "allow"): 2,
    }
    with pytest.raises(ValueError, match="more than 1 bytes"):
        classify_urls(classified, f"{tmp_path}/odd", max_list_bytes=1)
    with pytest.raises(Exception, match="malformed rule"):
        build_rule_list(
            rules(spark, [("block", "a.org", "no-slash")]), f"{tmp_path}/bad"
        )


def test_empty_tables(spark, location):
    build_rule_list(rules(spark, []), location)
    assert to_multiset(
        classify_urls(pages(spark, ["http://a.org/"]), location), "verdict"
    ) == {"allow": 1}
    assert classify_urls(pages(spark, []), location).collect() == []
