"""The two jobs over plain text files, as they arrive before any table exists.

``kv_load_text_file`` loads one property file (or a folder of them): every line
must yield a key and a value, else the load fails naming the line; for a
repeated key the later line wins. ``word_count_text_files`` counts the
non-stop words of text files with a stop list read from a text file, one
entry per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.keyvalue import latest_per_key, require_well_formed, well_formed_pairs
from tallyloom.operators.tokens import count_words, remove_stopwords, tokenize
from tallyloom.session import spread
from tallyloom.sources.text_files import read_lines, read_word_list


def kv_load_text_file(spark: SparkSession, path: str) -> DataFrame:
    """(key, value) of the property file(s) at ``path``, the last line winning."""
    lines = read_lines(spark, path)
    require_well_formed(lines, ["seq"], label=path)
    return latest_per_key(well_formed_pairs(lines), ["seq"])


def word_count_text_files(spark: SparkSession, path: str, stop_path: str) -> DataFrame:
    """(word, cnt) of the non-stop words in the text file(s) at ``path``."""
    stop = read_word_list(spark, stop_path)
    lines = spread(read_lines(spark, path).select("line"))
    return count_words(remove_stopwords(tokenize(lines, text_col="line"), stop))
