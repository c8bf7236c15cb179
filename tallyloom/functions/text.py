"""Column expressions for event text, property lines and stored byte values.

Everything here returns a ``pyspark.sql.Column`` built from native Spark
functions, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, tab, LF, CR and form feed, as a Java regex class.
# Everything else (vertical tab, no-break spaces, zero-width space) is part of a token.
DELIMITER_RUN = r"[ \t\n\r\f]+"

# Line terminators for line-oriented scans: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"

# Unicode whitespace trimmed around the pieces of a key=value line:
# U+0009-000D, U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.
UNICODE_WS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters that make a stop-list entry look padded: the whitespace above plus
# the byte-order mark U+FEFF.
PADDING_CHARS = UNICODE_WS + "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(body: Column | str) -> Column:
    """Binary UTF-8 to text; each invalid byte sequence becomes U+FFFD.

    Valid text passes unchanged, null stays null and empty bytes give ''.
    """
    return F.make_valid_utf8(_col(body).cast("string"))


def is_valid_utf8(body: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, surrogates,
    code points above U+10FFFF or truncated sequences); null for null input."""
    return F.is_valid_utf8(_col(body).cast("string"))


def token_array(text: Column | str) -> Column:
    """Whitespace tokens of a text as an array, verbatim and in order.

    Tokens are maximal runs of characters other than space, tab, LF, CR and
    form feed; delimiter runs never yield empty tokens. Null text gives null.
    """
    # Splitting on delimiter runs leaves '' only before a leading or after a
    # trailing delimiter; removing '' leaves exactly the tokens.
    return F.array_remove(F.split(_col(text), DELIMITER_RUN, -1), "")


def length_of(arr: Column | str) -> Column:
    """Number of elements, 0 for a null array, whatever the session's legacy
    size-of-null setting."""
    a = _col(arr)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def line_array(text: Column | str) -> Column:
    """Lines of a text as an array, as a line-oriented text scan reads them.

    Lines end at LF, CR or CRLF; a terminator at the very end opens no further
    line and blank lines in between are kept as ''. Null or empty text gives an
    empty array.
    """
    t = _col(text)
    without_last_break = F.regexp_replace(t, r"(\r\n|\r|\n)\z", "")
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(
        F.split(without_last_break, LINE_BREAK, -1)
    )


def kv_pieces(line: Column | str) -> Column:
    """Pieces of a key=value line: split at every '=', trim Unicode whitespace
    from each piece and drop the pieces left empty."""
    parts = F.split(_col(line), "=", -1)
    trimmed = F.transform(parts, lambda p: F.btrim(p, F.lit(UNICODE_WS)))
    return F.filter(trimmed, lambda p: p != "")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in fractional seconds, at microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def int32_be_decode(raw: Column | str) -> Column:
    """Read 4 bytes as a big-endian two's-complement 32-bit integer (BIGINT).

    Any other length gives null, so callers can quarantine those rows.
    """
    r = _col(raw)
    unsigned = F.conv(F.hex(r), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(r) == 4, signed)


def int32_be_encode(count: Column | str) -> Column:
    """Encode an integer as 4 big-endian bytes of its value modulo 2^32, the
    form a wrapping 32-bit sum leaves behind."""
    wrapped = F.pmod(_col(count).cast("bigint"), F.lit(2**32))
    return F.unhex(F.lpad(F.hex(wrapped), 8, "0"))


def uri_path(value: Column | str) -> Column:
    """Path part of a URI-like string: a leading ``scheme://authority`` or
    ``scheme:`` before an absolute path is removed; other values pass unchanged."""
    v = _col(value)
    with_authority = F.regexp_replace(v, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "")
    return F.regexp_replace(with_authority, r"^[A-Za-z][A-Za-z0-9+.\-]*:(?=/)", "")
