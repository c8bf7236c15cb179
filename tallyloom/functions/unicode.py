"""Unicode normalisation of words, for counts where spelling variants agree.

Spark SQL has no Unicode normalisation function, so this one step runs in
Python as a vectorised pandas UDF. Callers apply it to distinct words (after
a count), never to every occurrence.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normal_form(word: str) -> str:
    """NFKC, then full lower-casing, then leading and trailing characters of
    Unicode general category P (punctuation) removed."""
    w = unicodedata.normalize("NFKC", word).lower()
    start, end = 0, len(w)
    while start < end and unicodedata.category(w[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(w[end - 1]).startswith("P"):
        end -= 1
    return w[start:end]


@F.pandas_udf(StringType())
def normalize_words(words: pd.Series) -> pd.Series:
    """Vectorised ``normal_form``; null stays null."""
    return words.map(lambda w: None if w is None else normal_form(w))
