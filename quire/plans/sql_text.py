"""Shared pieces of the SQL restatements that tests run on DuckDB.

The restatements say what a job returns in plain SQL over the
input tables (registered as views under their table names), so tests can
compare the Spark job with an independent formulation.
"""

from __future__ import annotations

from quire.functions.ids import PARAM_SCHEMES

# Unicode whitespace, as in quire.functions.text (RE2 syntax).
W = (r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
     r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{W}+|{W}+$', '', 'g')"


def words_sql(expr: str) -> str:
    return f"coalesce(regexp_extract_all({expr}, '[^{W[1:-1]}]+'), [])"


def doc_id_sql(expr: str) -> str:
    """SQL expression deriving the document id of path ``expr``."""
    s = strip_sql(expr)
    scheme = f"lower(regexp_extract({s}, '^([A-Za-z][A-Za-z0-9+.\\-]*):', 1))"
    url_path = (f"regexp_extract(regexp_replace({s}, '[\\t\\r\\n]', '', 'g'), "
                f"'^[A-Za-z][A-Za-z0-9+.\\-]*:(?://[^/?#]*)?([^?#]*)', 1)")
    path = f"(CASE WHEN {scheme} <> '' THEN {url_path} ELSE {s} END)"
    seg = f"regexp_extract({path}, '([^/]*)/*$', 1)"
    schemes = ", ".join(f"'{x}'" for x in PARAM_SCHEMES)
    seg2 = f"(CASE WHEN {scheme} IN ({schemes}) THEN regexp_replace({seg}, ';.*$', '') ELSE {seg} END)"
    stem = f"regexp_replace({seg2}, '^(.+)\\.[^.]+$', '\\1')"
    digest = f"substr(sha1({s}), 1, 8)"
    return (f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {stem} = '' THEN {digest} "
            f"ELSE {stem} || '-' || {digest} END)")


def chunk_number_sql(expr: str) -> str:
    t = strip_sql(f"CAST({expr} AS VARCHAR)")
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST(trunc(CAST({t} AS DOUBLE)) AS BIGINT) END)")


def cosine_distance_sql(q: str, v: str) -> str:
    """1 - cosine similarity in double precision; 1 for a zero vector."""
    qd, vd = f"CAST({q} AS DOUBLE[])", f"CAST({v} AS DOUBLE[])"
    nq = f"sqrt(list_dot_product({qd}, {qd}))"
    nv = f"sqrt(list_dot_product({vd}, {vd}))"
    return (f"round(CASE WHEN {nq} = 0 OR {nv} = 0 THEN 1.0 "
            f"ELSE 1.0 - list_dot_product({qd}, {vd}) / ({nq} * {nv}) END, 12)")
