"""Shared pieces of the DuckDB statements that state what the jobs return.

The statements run over views named after the tables. They are independent
statements of the same semantics, used by the tests to check the Spark plans.
"""

from __future__ import annotations

# Hex-pair patterns splitting UTF-8 bytes into: a well-formed sequence, the
# longest prefix of a well-formed sequence that is cut short, or one byte.
# Each piece that is not well-formed becomes one U+FFFD, the usual
# "maximal subpart" replacement.
_VALID = (
    "[0-7][0-9A-F]"
    "|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-C][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|E[EF][89AB][0-9A-F][89AB][0-9A-F]"
    "|F0(9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
_TRUNCATED = (
    "F0(9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F]"
    "|E0[AB][0-9A-F]|E[1-9A-C][89AB][0-9A-F]|ED[89][0-9A-F]|E[EF][89AB][0-9A-F]"
    "|F0(9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]"
)
UTF8_PIECES = f"{_VALID}|{_TRUNCATED}|[0-9A-F][0-9A-F]"


def decode_sql(col: str) -> str:
    """DuckDB expression: BLOB ``col`` as text, bad bytes replaced by U+FFFD."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN try(decode({col})) IS NOT NULL THEN decode({col}) "
        f"ELSE array_to_string(list_transform(regexp_extract_all(hex({col}), '{UTF8_PIECES}'), "
        f"lambda x: coalesce(try(decode(unhex(x))), chr(65533))), '') END"
    )


def valid_sql(col: str) -> str:
    """DuckDB expression: true when BLOB ``col`` is well-formed UTF-8."""
    return f"(try(decode({col})) IS NOT NULL)"


# Tokens: maximal runs of characters other than space, tab, LF, CR, form feed.
TOKEN_RE = r"[^ \t\n\r\f]+"


def stop_cte(list_path: str = "/config/stopwords/basic.txt") -> str:
    return (
        "stop AS (SELECT DISTINCT entry AS word FROM stop_lists "
        f"WHERE list_path = '{list_path}' AND entry <> '')"
    )


def events_cte(*cols: str) -> str:
    """``ev``: the selected event columns plus ``text``, the decoded body."""
    extra = "".join(f"{c}, " for c in cols)
    return f"ev AS (SELECT {extra}{decode_sql('body')} AS text FROM stream_events)"


def _name(col: str) -> str:
    return col.rsplit(" AS ", 1)[-1]


def tokens_cte(*cols: str) -> str:
    """``tok``: one row per token occurrence with the selected columns."""
    extra = "".join(f"{_name(c)}, " for c in cols)
    return f"tok AS (SELECT {extra}unnest(regexp_extract_all(text, '{TOKEN_RE}')) AS word FROM ev)"


def kept_cte() -> str:
    return "kept AS (SELECT * FROM tok WHERE word NOT IN (SELECT word FROM stop))"


def with_kept(*cols: str, list_path: str = "/config/stopwords/basic.txt") -> str:
    """WITH prefix defining ev, tok, stop and kept."""
    return "WITH " + ", ".join([events_cte(*cols), tokens_cte(*cols), stop_cte(list_path), kept_cte()])


def with_tokens(*cols: str) -> str:
    return "WITH " + ", ".join([events_cte(*cols), tokens_cte(*cols)])


# Unicode whitespace trimmed around key=value pieces, as DuckDB chr() codes.
_WS_CODES = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WS_SQL = " || ".join(f"chr({c})" for c in _WS_CODES)


def kv_cte(source: str = "prop_lines") -> str:
    """``kv``: every line with its trimmed non-empty pieces and key/value."""
    return (
        f"pieces AS (SELECT *, list_filter(list_transform(string_split(line, '='), "
        f"lambda x: trim(x, {WS_SQL})), lambda x: x <> '') AS p FROM {source}), "
        "kv AS (SELECT *, CASE WHEN len(p) >= 2 THEN p[1] END AS key, "
        "CASE WHEN len(p) >= 2 THEN p[2] END AS value, len(p) < 2 AS malformed FROM pieces)"
    )
