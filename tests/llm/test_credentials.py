"""Credential spans against Python's regular expressions. All secrets are made up for the tests."""

import hashlib
import random
import re

from tallyloom.llm.credentials import find_credentials

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def base_spans(text):
    text = text or ""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(out)]


def test_spans_match_plain_search(spark):
    rng = random.Random(4)
    bits = ["password = ", "Token:'", "api_key=", "APIKEY\" : \"", "secret", "=", "abcdef0123456789", "0123456789abcdef0", "AKIA", "AKIAABCDEFGHIJKLMN",
            "x1Y2" * 4, "é", "日本 ", " ", "\n", "token=secret:abcdefghijklmno", "short=12", "\U0001f600", "ſecret=aaaaaaaaaaaaaaaa"]
    rows = [(1, None, None), (2, "", "a"), (3, "0123456789abcdef", "a"), (4, "password=" + "a1" * 9 + " " * 40_000 + "AKIA" + "B" * 20, None)]
    rows += [(10 + i, "".join(rng.choices(bits, k=rng.randint(1, 14))), rng.choice("abc")) for i in range(300)]
    out = {r.doc_id: r for r in find_credentials(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(out) == len(rows)
    for i, text, _ in rows:
        expected = base_spans(text)
        assert out[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert (out[i].n_assign, out[i].n_access, out[i].n_hex) == tuple(sum(s.startswith(k) for s in expected) for k in ("assign", "access", "hex"))
        assert [s for s in out[i].spans.split(",") if s and not s.startswith("owned")] == expected


def test_tokens_of_few_owners_are_added(spark):
    copied, own = "Zx9" + "QwErTy12" * 3, "Ab3" + "kLmNoP45" * 3
    rows = [(i, f"see {copied} here", f"s{i}") for i in range(6)] + [(10, f"é {own} {copied}", "s1"), (11, own, "s1")]
    out = {r.doc_id: r.spans for r in find_credentials(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out == {i: "" for i in range(6)} | {10: "owned:2:29", 11: "owned:0:27"}


def test_tokens_of_two_owners_in_many_documents_are_examples(spark):
    forked, own = "Zx9" + "QwErTy12" * 3, "Ab3" + "kLmNoP45" * 3
    rows = [(i, forked, f"s{i % 2}") for i in range(4)] + [(10, f"{own} {own} {own} {own}", "s1")]
    found = find_credentials(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_documents=3)
    assert {r.doc_id: r.n_live for r in found.collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 10: 4}


def test_a_token_of_one_owner_is_found_in_any_number_of_documents(spark):
    own = "Ab3" + "kLmNoP45" * 3
    docs = spark.range(1000).selectExpr("id as doc_id", f"concat('page ', id, ' {own}') as text", "'s1' as source")
    assert find_credentials(docs).where("n_live = 1 and spans like 'owned:%'").count() == 1000


def test_a_text_with_very_many_matches(spark):
    rng = random.Random(3)
    words = [rng.choice(["%016x" % rng.getrandbits(63), "token=" + "%013d" % i, "Ab3kLmNoP45kLmNoP45%06d" % i, "é"]) for i in range(100_000)]
    text = " ".join(words)
    found, = find_credentials(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).collect()
    expected = base_spans(text)
    assert found.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
    assert found.n_live == sum(w != "é" for w in words) and found.spans.count("owned") == sum(w[0] == "A" for w in words)


def test_no_documents(spark):
    assert find_credentials(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
