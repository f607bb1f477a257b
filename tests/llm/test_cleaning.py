"""Quality rules, secret scans, URL filters, exact and line deduplication against plain Python."""

import base64
import hashlib
import json
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from lociform.llm import exact_dedup, line_dedup, quality, secrets, url_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(docs):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a" * 5000, "x y é#\r\n\x0b", "one\none\n one\n", "a b " * 40]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    found = docs(texts).select("doc_id", quality.text_measures(F.col("text")).alias("m")).collect()
    for row in found:
        assert tuple(row["m"]) == plain_measures(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_host_verdict_drops_failing_hosts_and_keeps_columns(docs, spark):
    good = " ".join(f"word{k}" for k in range(30))
    table = docs([good] * 40, source="fine").union(docs(["bad"] * 95 + [good] * 5, source="junk")).union(
        docs([good, None], source=None))
    kept = quality.keep_good_documents(table)
    assert kept.columns == table.columns
    assert Counter(r["source"] for r in kept.collect()) == {"fine": 40, None: 1}
    assert quality.keep_good_documents(table.limit(0)).count() == 0


def test_quality_rules_leave_texts_where_they_are(docs):
    kept = quality.keep_good_documents(docs(["one two", None]))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_prior_shrinks_small_hosts():
    alpha, beta = quality.beta_prior(n=1000, hosts=10, failed=100, squares=30.0)
    assert 0.09 < alpha / (alpha + beta) < 0.11
    assert (1 + alpha) / (1 + alpha + beta) < 0.9


def rsa_key(numbers=8):
    """A made-up key: the structure of an RSA key (or DSA, with 5) with meaningless numbers."""
    numbers = b"".join(b"\x02\x08" + bytes([k + 1] * 8) for k in range(numbers))
    body = b"\x02\x01\x00" + numbers
    return b"\x30" + bytes([len(body)]) + body


def test_secrets_are_confirmed_by_structure():
    # All credentials here are made up for the test.
    key = base64.b64encode(rsa_key()).decode()
    token = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (
        json.dumps({"alg": "none"}).encode(), b'{"sub":1}', b"0123456789abcdef"))
    assert [k for k, _, _ in secrets.find_secrets(f"é {key} x")] == ["key"]
    assert secrets.find_secrets("A" * 80) == []
    assert [k for k, _, _ in secrets.find_secrets(f"see {token}")] == ["signed_token"]
    assert not secrets.is_asn1_key(rsa_key()[:-1]) and secrets.is_asn1_key(rsa_key())
    assert secrets.find_secrets('PassWord = "abcdefghijkl"') == [("assign", 0, 24)]
    assert secrets.find_secrets("password: token: abcdefghijklm") == []


def test_keys_with_escaped_line_ends_and_dsa_keys():
    # All keys here are made up for the test.
    for numbers, name in ((8, "RSA PRIVATE"), (5, "DSA PRIVATE")):
        body = base64.b64encode(rsa_key(numbers)).decode()
        for end in ("\n", "\\n", "\\r\\n", "\\\\n"):
            lines = end.join(body[k:k + 32] for k in range(0, len(body), 32)).replace("/", "\\/" if "\\" in end else "/")
            key = f"-----BEGIN {name} KEY-----{end}{lines}{end}-----END {name} KEY-----"
            assert secrets.find_secrets(f'{{"k": "{key}{end}"}}') == [("key", 7, 7 + len(key))]
            assert secrets.redact(f"a {key} b") == "a [key] b"
    assert not secrets.is_asn1_key(rsa_key(4)) and not secrets.is_asn1_key(rsa_key(6))


def test_long_runs_take_seconds_and_base_spans_equal_the_rules(docs, tmp_path, spark):
    # Dumps without any secret but their own length; the credentials below are made up.
    for text, spans in (("0123456789abcdef" * 200_000, 1), ("G" * 3_000_000, 0), ("ab-_" * 500_000, 0)):
        started = time.monotonic()
        assert len(secrets.find_secrets(text)) == spans and time.monotonic() - started < 20
    rng = random.Random(9)
    parts = ["password", "Api_Key", "token", "'", '"', " ", ":", "=", "AKIA", "ABCDEFGH123456", "deadbeef01234567", "x", "é", "-"]
    texts = [None, "", *["".join(rng.choice(parts) for _ in range(12)) for _ in range(800)]]
    docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in secrets.scan_documents(spark, str(tmp_path)).collect():
        text = texts[row["doc_id"]] or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 12]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_secret_table_and_redaction(docs):
    # Made-up credentials.
    texts = [None, "", "nothing here", "é api_key='0123456789abcdef01' end", "AKIA" + "A1" * 8]
    table = docs(texts)
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]]
             for r in secrets.scan_texts(table, "doc_id", "text").collect()}
    assert found == {k: secrets.find_secrets(t) for k, t in enumerate(texts)}
    clean = secrets.redact_documents(table)
    assert clean.columns == table.columns
    rows = {r["doc_id"]: r for r in clean.collect()}
    assert rows[3]["text"] == "é [assign]' end" and rows[3]["n_chars"] == len(rows[3]["text"])
    assert rows[0]["text"] is None and rows[2]["text"] == "nothing here"


def test_url_rules_and_link_flow(spark):
    link = '<a class="x" href="http://{}/p">x</a>'
    pages = spark.createDataFrame([
        (0, "http://bad.net/x", None), (1, "https://fan.com/a", link.format("bad.net")),
        (2, "https://fan.com/b?u=://z", link.format("BAD.net")), (3, "http://Sub.Example.net/en/1#t", link.format("ok.com")),
        (4, "https://ok.com", ""), (5, None, None), (6, "no scheme", None), (7, "http://example.com/de/", None),
    ], "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in url_filters.judge_urls(pages, "page_id", "url", "html").collect()}
    assert [rows[k]["verdict"] for k in range(8)] == [
        "block", "block", "block", "allow", "allow", "allow", "allow", "block"]
    assert rows[3]["rule"] == "example.net/en/" and rows[3]["host"] == "sub.example.net"
    assert rows[4]["trust"] > 0 and rows[5]["host"] == "" and rows[7]["path"] == "/de/"
    assert url_filters.judge_urls(pages.limit(0), "page_id", "url", "html").count() == 0


def test_unlinked_seeds_do_not_change_other_scores(spark):
    chain = [("a", "b"), ("b", "c")]
    many = [(f"m{k}", "hub") for k in range(10_000)] + [("far", f"m{k}") for k in range(10_000)]
    edges = spark.createDataFrame(chain + many, "src string, dst string")
    seeds = spark.createDataFrame([("c", 0.0, 1.0), ("hub", 0.0, 1.0)], "host string, trust double, distrust double")
    others = spark.range(30_000).selectExpr("concat('s', id) host", "0D trust", "1D distrust")
    for table in (seeds, seeds.union(others)):
        found = {r["host"]: r["distrust"] for r in url_filters.spread(table, edges).where(
            "host in ('a', 'b', 'far')").collect()}
        # Small flows from many hosts meet again in one.
        assert abs(found["a"] - 0.15 * 0.85 ** 2) < 1e-6 and abs(found["far"] - 0.15 * 0.85 ** 2) < 1e-6
        assert abs(found["b"] - 0.15 * 0.85) < 1e-6


def test_exact_groups_equal_plain_grouping(docs):
    texts = ["a  b", "a b", "a\tb", "A b", None, "", " ", "b", "b", "x" * 100_000]
    rows = {r["doc_id"]: r for r in exact_dedup.group_copies(docs(texts), "doc_id", "text").collect()}
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for k, text in enumerate(normal):
        assert rows[k]["keep_id"] == normal.index(text) and rows[k]["group_size"] == normal.count(text)
        assert rows[k]["kept"] == (normal.index(text) == k)
        assert rows[k]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_copies(docs(texts)).count() == len(set(normal))
    assert exact_dedup.group_copies(docs([]), "doc_id", "text").count() == 0


def test_directory_doubles_until_no_bucket_is_overfull():
    places = {0: 5, 1: 5, 2: 1, 15: 30}
    buckets = exact_dedup.bucket_directory(places, capacity=8, max_depth=4)
    assert [b[1] for b in buckets] == [0, *[b[2] + 1 for b in buckets[:-1]]] and buckets[-1][2] == 15
    for depth, first, last in buckets:
        assert sum(n for p, n in places.items() if first <= p <= last) <= 8 or depth == 4


def test_first_line_stays_and_others_go(docs):
    long = " ".join(f"w{k}" for k in range(25))
    texts = [f"head\n{long}", f"{long.upper()}\ntail", f"{long}\nx\n{long}", "short\nshort", None, ""]
    rows = {r["doc_id"]: r for r in
            line_dedup.remove_repeated_lines(docs(texts), "doc_id", "text").collect()}
    assert [rows[k]["text"] for k in range(6)] == [texts[0], "tail", "x", "short\nshort", None, ""]
    assert [texts[2][r["start"]:r["end"]] for r in rows[2]["removed"]] == [long, long]
    assert {r["keep_id"] for k in (1, 2) for r in rows[k]["removed"]} == {0}
    assert line_dedup.remove_repeated_lines(docs([]), "doc_id", "text").count() == 0


def test_repeated_passages_go_however_they_are_wrapped(docs):
    words = [f"w{k}" for k in range(70)]
    table = "\n".join(" ".join(str(row * k) for k in range(1, 25)) for row in (3, 5, 7))
    wrapped = "\n".join(" ".join(words[k:k + 7]) for k in range(0, 70, 7))
    texts = ["start " + " ".join(words) + " end", f"own words\n{wrapped}\nmore of it", " ".join(["ha"] * 120),
             table, "x " + " ".join(words[:49]) + " y", f"one {' '.join(words[5:60])} two"]
    rows = {r["doc_id"]: r for r in
            line_dedup.remove_repeated_lines(docs(texts), "doc_id", "text").collect()}
    assert [rows[k]["text"] for k in range(6)] == [
        texts[0], "own words\nmore of it", " ".join(["ha"] * 50), table, texts[4], "one two"]
    assert [texts[1][r["start"]:r["end"]] for r in rows[1]["removed"]] == [wrapped]


def repeated_words(texts, size=line_dedup.PASSAGE):
    """The plain rule: (text, word) of each word in a passage that an earlier place has too."""
    first, gone = {}, set()
    for k, text in enumerate(texts):
        words = (text or "").lower().split()
        for at in range(len(words) - size + 1):
            keep = first.setdefault(tuple(words[at:at + size]), (k, at))
            if keep != (k, at):
                gone |= {(k, w) for w in range(max(at, keep[1] + size) if keep[0] == k else at, at + size)}
    return gone


def test_passages_equal_the_plain_rule(docs):
    rng = random.Random(8)
    blocks = [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.choice([5, 18, 30, 60, 90]))) for _ in range(14)]
    texts = [None, "", "A b " * 90, *["\n ".join(rng.choice(blocks) for _ in range(rng.randint(1, 9)))
                                      for _ in range(60)], " ".join(f"v{k}" for k in range(30_000))]
    texts += [texts[9], texts[-1].upper(), texts[-1][:90_000]]
    places = line_dedup.repeated_places(docs(texts), "doc_id", "text", min_words=10 ** 6).collect()
    assert {(p["id"], w) for p in places for w in range(p["start"], p["end"])} == repeated_words(texts)
    assert all(p["keep_id"] <= p["id"] for p in places)
