"""Plain-text inputs: line files and stop-word files written by the tests
(the property lines and words are made up for the tests)."""

import os

import pytest

from tallyloom.operators.keyvalue import MalformedLine
from tallyloom.plans.stores import kv_text_file_to_store
from tallyloom.plans.textfiles import kv_load_text_file, word_count_text_files
from tallyloom.sources.tables import MissingInput
from tallyloom.sources.text_files import read_lines, read_word_list


def write(path, text):
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_lines_keep_blank_lines_and_file_order(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    write(folder / "a.txt", "x\n\ny\r\nz")
    rows = read_lines(spark, str(folder)).orderBy("seq").collect()
    assert [r["line"] for r in rows] == ["x", "", "y", "z"]


def test_last_line_wins_and_values_stay_text(spark, tmp_path):
    path = write(tmp_path / "app.properties", "a=1\nb = 0012\n a =3 \n")
    got = sorted(tuple(r) for r in kv_load_text_file(spark, path).collect())
    assert got == [("a", "3"), ("b", "0012")]


def test_last_line_wins_across_many_splits(spark, tmp_path):
    body = "".join(f"k{i % 7}={i}\n" for i in range(20000))
    path = write(tmp_path / "big.properties", body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = dict(tuple(r) for r in kv_load_text_file(spark, path).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {f"k{j}": str(max(i for i in range(20000) if i % 7 == j)) for j in range(7)}


def test_a_malformed_line_fails_the_load(spark, tmp_path):
    path = write(tmp_path / "bad.properties", "a=1\noops\n")
    with pytest.raises(MalformedLine, match="oops"):
        kv_load_text_file(spark, path)


def test_hidden_file_names_are_rejected(spark, tmp_path):
    path = write(tmp_path / "_stop.txt", "the\n")
    with pytest.raises(ValueError):
        read_word_list(spark, path)


def test_word_count_from_text_files(spark, tmp_path):
    text = write(tmp_path / "log.txt", "the cat\tthe hat\n\nThe cat,\n")
    stop = write(tmp_path / "stop.txt", "\nthe\nthe\n")
    got = sorted(tuple(r) for r in word_count_text_files(spark, text, stop).collect())
    assert got == [("The", 1), ("cat", 1), ("cat,", 1), ("hat", 1)]


def test_stop_word_file_keeps_a_leading_byte_order_mark(spark, tmp_path):
    stop = write(tmp_path / "stop.txt", "\ufeffthe\r\nof\n\nof\r")
    words = sorted(r["word"] for r in read_word_list(spark, stop).collect())
    assert words == ["of", "\ufeffthe"]
    text = write(tmp_path / "log.txt", "the \ufeffthe of cat\n")
    got = sorted(tuple(r) for r in word_count_text_files(spark, text, stop).collect())
    assert got == [("cat", 1), ("the", 1)]


def test_text_file_loads_into_the_store_whole_or_not_at_all(spark, tmp_path):
    legacy = spark.createDataFrame([(b"a", b"0"), (b"z", b"9")], "prop_key BINARY, prop_value BINARY")
    root = str(tmp_path / "store")
    with pytest.raises(MissingInput):
        kv_text_file_to_store(spark, None, legacy, root)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        kv_text_file_to_store(spark, str(tmp_path / "absent"), legacy, root)
    assert not os.path.exists(root)
    bad = write(tmp_path / "bad.properties", "a=1\noops\n")
    assert sorted(tuple(r) for r in kv_text_file_to_store(spark, bad, legacy, root).collect()) == [("a", "0"), ("z", "9")]
    assert "oops" in spark.read.json(f"{root}/failures").first()["error"]
    good = write(tmp_path / "good.properties", "a=1\r\nb = 2\ra=3\n")
    assert sorted(tuple(r) for r in kv_text_file_to_store(spark, good, legacy, root).collect()) == [("a", "3"), ("b", "2"), ("z", "9")]
