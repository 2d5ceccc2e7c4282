"""Toxicity on held-out texts; secrets, shards and URL trust against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from crimescope.llm import secret_ledger, shards, toxicity, url_trust


def test_chain_without_labels_or_with_one_value(spark):
    schema = "doc_id long, text string, low_quality int, toxic int"
    rows = spark.createDataFrame([(1, "a b", 0, 0), (2, None, 0, 0), (3, "c", None, 1)], schema)
    for frame in (rows, rows.limit(0)):
        chain = toxicity.fit_chain(frame, frame, ("low_quality", "toxic"))
        assert {row["p_toxic"] < 0.01 for row in toxicity.score_documents(rows, chain).collect()} == {True}


def test_texts_are_read_by_words_stems_and_shared_stems():
    texts = ["Vileness vileform other", "vileness vileness other", "vile", "", None, "vilely vileness vileform vile"]
    places = {feature: i for i, feature in enumerate(["other", "vile", "vile-", "vile--", "vilen-", "vilen--"])}
    reader = toxicity._Reader(places)
    for text in texts + texts:
        assert reader.read(text) == sorted(places[f] for f in toxicity._features(text) if f in places)
    assert reader.read(texts[0]) == [0, 2, 3, 4] and reader.read(texts[1]) == [0, 2, 4]


def spans_of(text):
    found = []
    patterns = [(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
                (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    for place, (pattern, group, least) in enumerate(patterns):
        found += [(m.start(), place, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_many_secrets_in_one_long_text(spark, tmp_path):
    # Made-up keys between words of several scripts; the text spans many parts.
    text = "".join(f"\U0001f600 wörd{k} token={k:07d}xyz\n" for k in range(60_000))
    rows = spark.createDataFrame([(1, text, len(text)), (1, text, len(text))], "doc_id long, text string, n_chars int")
    got = secret_ledger.find_secrets(rows, str(tmp_path / "ledger")).collect()
    assert [[tuple(span)[:3] for span in row["spans"]] for row in got] == [spans_of(text)] * 2
    clean = secret_ledger.redact_secrets(rows, str(tmp_path / "ledger")).collect()
    expected = re.sub(r"token=\w+", "[assign]", text)
    assert [(row["text"], row["n_chars"]) for row in clean] == [(expected, len(expected))] * 2


def test_shards_are_near_equal_with_a_shared_value_and_nulls(spark):
    chooser = random.Random(6)
    rows = [(i, chooser.randint(1, 100), None if i % 9 == 0 else 7 if i % 3 == 0 else chooser.randint(0, 1000))
            for i in range(6000)]
    frame = spark.createDataFrame(rows, "row_key long, size long, length int")
    dimensions = {"length": F.col("length"), "key": F.col("row_key") % 10}
    for count in (1, 5, 8):
        placed = shards.number_slots(shards.kd_shards(frame, dimensions, shards=count), 6000).collect()
        sizes = np.zeros(count)
        for row in placed:
            sizes[row["shard"]] += row["size"]
        assert len(placed) == 6000 and sizes.max() - sizes.min() < 0.01 * sizes.mean() + 200
        for shard in range(count):
            slots = sorted(row["slot"] for row in placed if row["shard"] == shard)
            assert slots == list(range(len(slots)))
    by_bytes = shards.kd_shards(frame, dimensions, target_bytes=60_000)
    assert by_bytes.groupBy("shard").agg(F.sum("size").alias("bytes")).filter("bytes > 61000").isEmpty()
    assert shards.number_slots(shards.kd_shards(frame.limit(0), dimensions, shards=8), 0).count() == 0


def test_shards_keep_columns_of_any_name(spark):
    names = ["node", "axes", "dimension", "cut", "left", "low", "first", "place", "chunk", "row", "_key", "shard", "slot"]
    rows = [(i, 1 + i % 3, *range(i, i + len(names))) for i in range(40)]
    frame = spark.createDataFrame(rows, ["row_key", "size", *names])
    placed = shards.number_slots(shards.kd_shards(frame, {"key": F.col("row_key")}, shards=4), 40)
    assert placed.columns == ["row_key", "size", *names]
    assert sorted(tuple(row)[:-2] for row in placed.collect()) == [row[:-2] for row in rows]
    assert placed.select("shard").distinct().count() == 4


def test_page_rules_and_trust_over_links(spark):
    link = '<a href="{}">x</a>'.format
    pages = [
        (1, "https://good.com/fr/1", link("http://friend.net/a") + link("/fr/2")), (2, "http://friend.net/a", None),
        (3, "http://bad.com/de/1", link("//victim.net/x")), (4, "http://victim.net/x", ""),
        (5, "http://spam.net/", link("HTTP://BAD.com/de/1")), (6, None, "x"), (7, "no scheme/a", None),
        (8, "https://Sub.Example.ORG/es/5?q#f", None), (9, "http://example.org", None), (10, "a://b://c/d", None),
        (5, "http://spam.net/", link("HTTP://BAD.com/de/1")),
    ]
    frame = spark.createDataFrame([(*page, "r") for page in pages], "page_id long, url string, html string, rule string")
    got = {row["page_id"]: row for row in url_trust.judge_pages(frame).collect()}
    assert {i: (row["rule"], row["verdict"]) for i, row in got.items()} == {
        1: ("com/fr/", "allow"), 2: (None, "allow"), 3: ("com/de/", "block"), 4: (None, "allow"), 5: (None, "block"),
        6: (None, "allow"), 7: (None, "allow"), 8: ("example.org/es/", "block"), 9: (None, "allow"), 10: (None, "allow")}
    assert (got[8]["host"], got[8]["path"], got[9]["path"], got[10]["host"]) == ("sub.example.org", "/es/5", "", "b:")
    assert got[2]["trust"] > 0 == got[2]["distrust"] and got[5]["distrust"] > 0 == got[5]["trust"]
    assert url_trust.judge_pages(frame.limit(0)).count() == 0


def test_spread_equals_a_plain_iteration(spark):
    links = {"a": ["b", "c"], "b": ["c"], "c": ["a"], "d": ["a"]}
    edges = [("trust", s, t, 1 / len(to)) for s, to in links.items() for t in to]
    ranks = url_trust.spread(spark.createDataFrame(edges, "kind string, source string, target string, share double"),
                             spark.createDataFrame([("trust", "a", 0.5), ("trust", "d", 0.5)],
                                                   "kind string, host string, weight double"), tolerance=1e-4)
    seed, expected = np.array([0.5, 0, 0, 0.5]), np.array([0.5, 0, 0, 0.5])
    for _ in range(200):
        got = np.zeros(4)
        for _, s, t, share in edges:
            got["abcd".index(t)] += 0.85 * share * expected["abcd".index(s)]
        expected = got + (1 - got.sum()) * seed
    found = {row["host"]: row["rank"] for row in ranks.collect()}
    assert np.allclose([found.get(host, 0) for host in "abcd"], expected, atol=1e-3)


def test_small_seeds_spread_over_several_links(spark):
    hosts, weight = "abcd", 1e-4
    edges = spark.createDataFrame([("distrust", s, t, 1.0) for s, t in zip(hosts, hosts[1:], strict=False)],
                                  "kind string, source string, target string, share double")
    seeds = spark.createDataFrame([("distrust", "a", weight), ("distrust", "z", 1 - weight)],
                                  "kind string, host string, weight double")
    found = {row["host"]: row["rank"] for row in url_trust.spread(edges, seeds).collect()}
    parts = {"z": 1 - weight} | {host: weight * 0.85**hop for hop, host in enumerate(hosts)}
    assert found.keys() == parts.keys()
    assert all(np.isclose(found[host], part / sum(parts.values()), rtol=0.01, atol=0) for host, part in parts.items())


def test_trust_follows_a_long_chain_of_hosts(spark):
    edges = spark.createDataFrame([("trust", f"h{i}", f"h{i + 1}", 1.0) for i in range(40)],
                                  "kind string, source string, target string, share double")
    ranks = url_trust.spread(edges, spark.createDataFrame([("trust", "h0", 1.0)], "kind string, host string, weight double"))
    found = {row["host"]: row["rank"] for row in ranks.collect()}
    parts = {f"h{i}": 0.85**i for i in range(41)}
    assert found.keys() == parts.keys()
    assert all(np.isclose(found[host], part / sum(parts.values()), atol=0) for host, part in parts.items())
