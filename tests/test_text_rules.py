"""Edge cases of tokenizing, decoding, line splitting and key=value parsing."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.text import (
    UNICODE_WS,
    decode_utf8,
    int32_be_decode,
    int32_be_encode,
    line_array,
    token_array,
    uri_path,
    utc_day,
    utc_hour,
)
from tallyloom.functions.unicode import normal_form
from tallyloom.operators.keyvalue import malformed_reason, parse_key_values
from tallyloom.operators.tokens import count_words, remove_stopwords, tokenize

WORD_COUNT_CASES = [
    ("the cat the cat dog", ["the"], {"cat": 2, "dog": 1}),
    ("The the the,", ["the"], {"The": 1, "the,": 1}),
    ("  a\tb\nc\rd\fa ", [], {"a": 2, "b": 1, "c": 1, "d": 1}),
    ("a\x0bb c\xa0d", [], {"a\x0bb": 1, "c\xa0d": 1}),
    ("it's its", ["it's"], {"its": 1}),
    ("of x", ["of "], {"of": 1, "x": 1}),
    ("a b", ["a", "a"], {"b": 1}),
    ("a a", ["a"], {}),
    ("", [], {}),
    (None, [], {}),
]


def counts_of(spark, body, stop):
    text = spark.createDataFrame([(body,)], "text STRING")
    stop_df = spark.createDataFrame([(w,) for w in stop], "word STRING")
    out = count_words(remove_stopwords(tokenize(text), stop_df)).collect()
    return {r["word"]: r["cnt"] for r in out}


@pytest.mark.parametrize("body,stop,expected", WORD_COUNT_CASES)
def test_word_count_cases(spark, body, stop, expected):
    assert counts_of(spark, body, stop) == expected


def test_invalid_utf8_becomes_replacement_character(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (bytearray(b""),), (None,)], "body BINARY")
    got = [r[0] for r in df.select(decode_utf8("body")).collect()]
    assert got == ["a�b", "", None]


def test_decoding_matches_python_on_random_bytes(spark):
    rng = random.Random(7)
    pool = [b"a", b" ", b"\xc3\xa9", b"\xe2\x82\xac", b"\xf0\x9f\x98\x80", b"\xff", b"\xc3", b"\xe2\x82", b"\xed\xa0\x80",
            b"\xf4\x90\x80\x80", b"\xc0\xaf", b"\x80"]
    blobs = [b"".join(rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "body BINARY")
    got = [r[0] for r in df.select(decode_utf8("body")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in blobs]


def test_tokens_match_a_plain_python_split_on_random_text(spark):
    rng = random.Random(11)
    alphabet = ["a", "B", ",", " ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "\u200b", "é", "語"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    got = [list(r[0]) for r in df.select(token_array("text")).collect()]
    assert got == [[t for t in re.split(r"[ \t\n\r\f]+", x) if t] for x in texts]


LINE_CASES = [
    ("a\n", ["a"]),
    ("a\n\n", ["a", ""]),
    ("\r\n", [""]),
    ("a\rb\r\nc", ["a", "b", "c"]),
    ("a\n\nb", ["a", "", "b"]),
    ("a\fb", ["a\fb"]),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize("text,expected", LINE_CASES)
def test_lines(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text STRING")
    assert list(df.select(line_array("text")).first()[0]) == expected


KV_CASES = [
    ("a=1", ("a", "1")),
    ("b = 2", ("b", "2")),
    ("c= 3", ("c", "3")),
    ("d =4", ("d", "4")),
    ("e=5=6", ("e", "5")),
    ("f==7", ("f", "7")),
    ("=g=8", ("g", "8")),
    ("h= =9", ("h", "9")),
    ("\ti\t=\xa010\xa0", ("i", "10")),
    ("my key = two words", ("my key", "two words")),
    ("# note=x", ("# note", "x")),
    ("k=v\r", ("k", "v")),
    ("k\u3000= v", ("k", "v")),
    ("j=", (None, None)),
    ("=k", (None, None)),
    ("l:1", (None, None)),
    ("", (None, None)),
    (None, (None, None)),
]


@pytest.mark.parametrize("line,expected", KV_CASES)
def test_key_value_lines(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line STRING")
    row = parse_key_values(df).first()
    assert (row["key"], row["value"]) == expected


def python_pieces(line):
    return [p.strip(UNICODE_WS) for p in line.split("=") if p.strip(UNICODE_WS)]


def test_key_values_match_python_on_random_lines(spark):
    rng = random.Random(3)
    alphabet = ["k", "v", "=", " ", "\t", "\u3000", " ", "\xa0", "\r", "#", ":", "é", "\u180e"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 10))) for _ in range(300)]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    got = [(r["key"], r["value"]) for r in parse_key_values(df).collect()]
    want = []
    for x in lines:
        p = python_pieces(x)
        want.append((p[0], p[1]) if len(p) >= 2 else (None, None))
    assert got == want


REASONS = [("", "blank"), ("   ", "blank"), ("\r", "blank"), ("=", "only_separators"), (" = = ", "only_separators"),
           ("key", "no_separator"), ("k: v", "no_separator"), ("[section]", "no_separator"), ("k=", "missing_half"),
           ("=v", "missing_half"), ("k=v", None)]


@pytest.mark.parametrize("line,reason", REASONS)
def test_malformed_reasons(spark, line, reason):
    df = spark.createDataFrame([(line,)], "line STRING")
    assert df.select(malformed_reason()).first()[0] == reason


def test_int32_codec_round_trip(spark):
    values = [0, 1, 255, 256, 2**31 - 1, 2**31, 2**32 - 1, 2**32 + 5, 70_000]
    df = spark.createDataFrame([(v,) for v in values], "cnt BIGINT")
    enc = df.select("cnt", int32_be_encode("cnt").alias("raw"))
    rows = enc.select("cnt", "raw", int32_be_decode("raw").alias("back")).collect()
    for r in rows:
        wrapped = r["cnt"] % 2**32
        assert bytes(r["raw"]) == wrapped.to_bytes(4, "big")
        assert r["back"] == (wrapped - 2**32 if wrapped >= 2**31 else wrapped)


def test_int32_decode_needs_four_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\x01"),), (bytearray(b"\x00" * 8),), (bytearray(b"\xff\xff\xff\xfe"),)], "raw BINARY")
    assert [r[0] for r in df.select(int32_be_decode("raw")).collect()] == [None, None, -2]


@pytest.mark.parametrize(
    "value,path",
    [("file:///a/b", "/a/b"), ("hdfs://nn-1:8020/a/b", "/a/b"), ("/a/b", "/a/b"), ("file:/a", "/a"), ("rel/x", "rel/x")],
)
def test_uri_path(spark, value, path):
    df = spark.createDataFrame([(value,)], "v STRING")
    assert df.select(uri_path("v")).first()[0] == path


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2026-03-02 01:30:00 UTC' AS ts")
        row = df.select(utc_day("ts").cast("string"), F.unix_micros(utc_hour("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == "2026-03-02"
    hour = dt.datetime(2026, 3, 2, 1, tzinfo=dt.timezone.utc)
    assert row[1] == int(hour.timestamp()) * 1_000_000


def test_normal_form_laws():
    assert normal_form("Data,") == normal_form("data") == "data"
    assert normal_form("Café") == normal_form("café")
    assert normal_form("\uff24\uff21\uff34\uff21") == "data"
    assert normal_form("(¡hola!)") == "hola"
    assert normal_form("...") == ""
