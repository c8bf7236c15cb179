"""Resolving stop-word lists from the stop_lists table (entries made up here)."""

import pytest

from tallyloom.sources.tables import MissingInput, stop_words_of

SCHEMA = "list_id BIGINT, list_path STRING, line_no INT, entry STRING"


def lists(spark):
    return spark.createDataFrame(
        [
            (1, "/a.txt", 1, ""),
            (1, "/a.txt", 2, "\ufeffthe"),
            (1, "/a.txt", 3, "the "),
            (1, "/a.txt", 4, "The"),
            (1, "/a.txt", 5, "The"),
            (2, "/blank.txt", 1, ""),
        ],
        SCHEMA,
    )


def test_entries_are_taken_verbatim_and_once(spark):
    words = sorted(r["word"] for r in stop_words_of(lists(spark), "/a.txt").collect())
    assert words == ["The", "the ", "\ufeffthe"]


def test_a_list_of_blank_lines_removes_nothing(spark):
    assert stop_words_of(lists(spark), "/blank.txt").count() == 0


def test_a_missing_list_is_an_error(spark):
    with pytest.raises(MissingInput):
        stop_words_of(lists(spark), "/absent.txt")
    with pytest.raises(MissingInput):
        stop_words_of(lists(spark), None)
