"""Column expressions that derive and coerce document and chunk ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import strip_unicode

# URI schemes whose last path segment drops a ';params' part when parsed
# (the standard library's list of schemes that use parameters).
PARAM_SCHEMES = [
    "ftp", "hdl", "prospero", "http", "imap", "https", "shttp",
    "rtsp", "rtsps", "rtspu", "sip", "sips", "mms", "sftp", "tel",
]

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_URL_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*:(?://[^/?#]*)?([^?#]*)"
_LAST_SEGMENT = r"([^/]*)/*\z"
_DROP_SUFFIX = r"(?s)^(.+)\.[^.]+$"
_PLAIN_NUMBER = r"^([+-]?[0-9]+)(?:\.[0-9]*)?$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_doc_id(source_path: Column | str) -> Column:
    """Stable document id: file stem, '-', first 8 hex digits of SHA-1.

    The path is stripped of Unicode whitespace; for a URI only its path part
    counts (no host, query or fragment); the stem is the last segment without
    its last extension, nothing percent-decoded.  The digest covers the whole
    stripped string, so identity follows location.  Null stays null.
    """
    s = strip_unicode(source_path)
    scheme = F.lower(F.regexp_extract(s, _SCHEME, 1))
    has_scheme = scheme != F.lit("")
    # URL parsing drops tab, CR and LF anywhere in the string.
    unsafe_removed = F.regexp_replace(s, r"[\t\r\n]", "")
    url_path = F.regexp_extract(unsafe_removed, _URL_PATH, 1)
    path = F.when(has_scheme, url_path).otherwise(s)
    segment = F.regexp_extract(path, _LAST_SEGMENT, 1)
    with_params_dropped = F.when(
        has_scheme & scheme.isin(PARAM_SCHEMES), F.regexp_replace(segment, "(?s);.*$", "")
    ).otherwise(segment)
    stem = F.regexp_replace(with_params_dropped, _DROP_SUFFIX, "$1")
    digest = F.substring(F.sha1(F.encode(s, "UTF-8")), 1, 8)
    return F.when(s.isNull(), F.lit(None).cast("string")).when(
        stem == F.lit(""), digest
    ).otherwise(F.concat(stem, F.lit("-"), digest))


def parse_chunk_number(c: Column | str) -> Column:
    """Supplied chunk number as BIGINT, truncated toward zero.

    The text is stripped of Unicode whitespace and must be a decimal number
    ('7', '7.0', '7.7', '1e2'); anything else, or null, gives null, and so
    does a number beyond BIGINT.  Digits without an exponent are read exactly.
    """
    s = strip_unicode(_col(c).cast("string"))
    return F.when(s.rlike(_PLAIN_NUMBER), F.regexp_extract(s, _PLAIN_NUMBER, 1).try_cast("bigint")).when(
        s.rlike(_NUMBER), s.try_cast("double").try_cast("bigint"))


def record_id(doc_id: Column | str, chunk_id: Column | str) -> Column:
    """Record key ``doc_id:chunk_id``."""
    return F.concat(_col(doc_id), F.lit(":"), _col(chunk_id).cast("string"))
