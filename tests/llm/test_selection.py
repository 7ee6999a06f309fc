"""Shard placement, source mixing, quality rules, url rules and archives."""

import gzip
import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from wattcast.llm import archives, mixing, quality, sharding, url_rules

DOCS = "doc_id long, text string, lang string, source string, size string"


def test_shards_share_the_table_and_few_keys_move(spark):
    names = [f"s{i}" for i in range(7)]
    table = sharding.fill_table(names, 1009)
    counts = Counter(table)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer, strict=True)) < 2 * counts[6]
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (2, "w")], "doc_id long, shard string")
    placed = {(r.doc_id, r.slot, r.shard) for r in sharding.place(rows, ["doc_id"], names, 1009).collect()}
    assert len(placed) == 3 and all(r[2] == names[table[r[1]]] for r in placed)
    assert sharding.place(rows.limit(0), ["doc_id"], names, 1009).count() == 0


def test_mix_reaches_targets_that_stop_at_three_times_a_source(spark):
    rows = [(i, "w " * 10, "en", "a", "x") for i in range(40)] + [(100 + i, "w\tw", "en", "b", "x") for i in range(5)]
    rows += [(200 + i, "w " * 10, "en", None, "x") for i in range(40)] + [(300, None, "en", "a", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.repetitions(docs).collect()
    target = {r.source: r.target for r in found}
    # 810 words by weights 1, 2, 3; b stops at 30, the others share 780 as 1 to 3.
    assert target == {"a": 195.0, "b": 30.0, None: 585.0}
    taken = Counter()
    for r in found:
        taken[r.source] += r.copies * r.size
        assert r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    mixed = mixing.mix(docs)
    assert mixed.columns == [c for c in docs.columns if c != "size"] and mixed.count() == sum(r.copies for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_comes_near_independent_targets(spark):
    draw, rows = random.Random(5), []
    for source in "abcdefg":
        # Sizes made up for the test: one document in thirty is up to fifty times longer.
        sizes = [draw.randrange(5, 40) * (draw.randrange(1, 50) if draw.random() < 0.03 else 1) for _ in range(draw.randrange(200, 900))]
        rows += [(len(rows) + i, "w " * n, "en", source, "x") for i, n in enumerate(sizes)]
    size, taken = Counter(), Counter()
    found = mixing.repetitions(spark.createDataFrame(rows, DOCS)).collect()
    for r in found:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(size))}
    target, total = {}, sum(size.values())
    while over := [s for s in size if s not in target and total * weight[s] / sum(weight[o] for o in size if o not in target) > 3 * size[s]]:
        target |= {s: 3 * size[s] for s in over}
        total = sum(size.values()) - sum(target.values())
    free = sum(weight[s] for s in size if s not in target)
    target |= {s: total * weight[s] / free for s in size if s not in target}
    for r in found:
        assert abs(r.target - target[r.source]) < 1e-6 * r.target
        assert r.copies in (int(r.target / r.source_size), int(r.target / r.source_size) + 1)
    assert all(abs(taken[s] / target[s] - 1) < 0.01 for s in size)


def test_large_documents_are_taken_as_often_as_small_ones(spark):
    # Equal sources whose weights give the rates 0.5, 1 and 1.5; each has three large documents.
    rows = [(i, "w " * (400 if i % 60 < 3 else 10), "en", f"s{i // 60:03}", "x") for i in range(60 * 150)]
    found = mixing.repetitions(spark.createDataFrame(rows, DOCS)).filter("size = 400").groupBy(F.round(F.col("target") / F.col("source_size"), 6).alias("rate"))
    means = {r.rate: r.mean for r in found.agg(F.avg("copies").alias("mean")).collect()}
    assert set(means) == {0.5, 1.0, 1.5} and all(abs(mean - rate) < 0.15 for rate, mean in means.items())


def test_columns_of_any_name_pass_through(spark):
    names = ["rank", "long_id", "target_source", "part", "more", "rest", "_words", "_n", "_hashes", "_tokens", "_listed", "token", "row"]
    text = "The river and the town are old , and this is a walk to the mill that was built for the people of it"
    docs = spark.createDataFrame([(1, text, "en", "s", "http://x.net/a"), (2, None, None, None, None)], "doc_id long, text string, lang string, source string, url string")
    docs = docs.select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    for found in (mixing.repetitions(docs), mixing.mix(docs), quality.judge(docs), url_rules.judge_urls(docs)):
        assert found.columns[: len(docs.columns)] == docs.columns
        assert {tuple(r) for r in found.select(*names).collect()} == {tuple(f"own {n}" for n in names)}


def _measures(text):
    words = text.split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            repeated |= set(range(i, i + 8))
    lines = [x for x in text.split("\n") if x.split()]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in quality.SYMBOLS), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_plain_counting(spark):
    clean = "The river and the town are old , and this is a walk to the mill that was built for the people of it"
    texts = [clean, None, "", " \n\t", "é# a\n\n b \n b ", "a b c d e f g h " * 5, clean + "\n" + clean, "$$$ *** " * 30]
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i].measures)[:5] == _measures(text or ""), text
    assert [i for i in found if found[i].kept] == [0]
    assert found[5].base_failed and "symbols" in found[7].broken


def test_url_rules_and_mined_combinations(spark):
    urls = ["http://A.Example.org/de/x", "http://example.org/es/1", "http://badexample.org/es/1", "http://x.com/de/2", None, "no url", "http://x.com"]
    urls += ["http://m.com/de/7?ad=1"] * 6 + ["http://m.org/de/7?q=1"] * 6 + ["http://new.net/a?ad=5", "http://new.net/a?q=5"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, support=0.2).collect()}
    assert len(found) == len(urls)
    assert [found[i].rule for i in range(7)] == ["org/", "example.org/es/", "org/", "com/de/", None, None, None]
    assert (found[0].host, found[0].path, found[4].host, found[5].path, found[6].path) == ("a.example.org", "/de/x", "", "", "")
    assert [found[i].verdict for i in (1, 2, 4, len(urls) - 2, len(urls) - 1)] == ["block", "allow", "allow", "block", "allow"]
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_arc_files_become_warc_files(spark, tmp_path):
    http = lambda body: b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + body
    blocks = [http(b"same\r\n\r\nWARC/1.1\r\n"), http(b""), http(b"same\r\n\r\nWARC/1.1\r\n"), b"192.0.2.7"]
    kinds = {"1": "URL IP-address Archive-date Content-type Archive-length", "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    for version, fields in kinds.items():
        about = f"{version} 0 x\n{fields}\n".encode()
        data = b"filedesc://f 0.0.0.0 20010101000000 text/plain %d\n%s\n" % (len(about), about)
        more = b"200 - - 0 f " if version == "2" else b""
        for i, block in enumerate(blocks):
            data += b"http://x/a b%d 192.0.2.1 2001020300000%d text/html %s%d\n%s\n" % (i, i + 4 * (version == "2"), more, len(block), block)
        (tmp_path / f"{version}.arc.gz").write_bytes(gzip.compress(data + b"not a header line\n"))
    warc = archives.convert(spark, str(tmp_path))
    found = archives.read_archives(spark, warc, archives.warc_records).collect()
    assert Counter(r.type for r in found) == {"warcinfo": 2, "response": 2, "revisit": 4, "resource": 2}
    first = {r.payload_digest: r for r in found if r.type == "response"}
    assert {r.uri[-1] for r in first.values()} == {"0", "1"} and {r.date for r in first.values()} == {"2001-02-03T00:00:00Z", "2001-02-03T00:00:01Z"}
    assert all(first[r.payload_digest].record_id == r.refers_to for r in found if r.type == "revisit")
    assert archives.digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").digest_size == 20


def test_damaged_archives_are_set_aside(spark, tmp_path):
    about = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    start = b"filedesc://f 0.0.0.0 20010101000000 text/plain %d\n%s\n" % (len(about), about)
    record = lambda i, size=6: b"http://x/%d 192.0.2.1 20010203000000 text/html %d\nHTTP/1\n" % (i, size)
    # Files damaged on purpose: cut off within a record, within the packing, and one without content.
    arc, warc = tmp_path / "arc", tmp_path / "warc"
    arc.mkdir()
    warc.mkdir()
    (arc / "cut.arc").write_bytes(start + record(1) + record(2, 600))
    (arc / "packed.arc.gz").write_bytes(gzip.compress(start + b"".join(map(record, range(3, 3000))))[:-2000])
    (arc / "empty.arc").write_bytes(b"")
    found = archives.read_archives(spark, str(arc), archives.arc_records).collect()
    assert sorted(r.problem.split(":")[0] for r in found if r.problem) == ["cut.arc", "packed.arc.gz"]
    assert {"http://x/1", "http://x/3"} <= {r.uri for r in found} and "http://x/2" not in {r.uri for r in found}
    converted = archives.captures(spark, archives.convert(spark, str(arc)))
    assert converted.count() == sum(r.problem is None and r.type != "warcinfo" for r in found)
    (warc / "a.warc").write_bytes(b"WARC/1.1\r\nWARC-Record-ID: <1>\r\n\r\nabc\r\n\r\nWARC/1.1\r\nWARC-Record-ID: <2>\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nxy\r\n\r\n")
    found = archives.read_archives(spark, str(warc), archives.warc_records).collect()
    assert [(r.record_id, r.problem) for r in found] == [(None, "a.warc: no length for record <1>"), ("<2>", None)]
