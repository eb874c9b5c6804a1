"""Plain-Python readings of the parsing rules, used as brute-force references in tests."""

from __future__ import annotations

import math
import re
import unicodedata

from rareclass.schema import TXN_TYPES

WHOLE = re.compile(r"^[+-]?[0-9]+$")
BOM = "\ufeff"  # byte-order mark
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def strip_field(f: str) -> str:
    f = f.strip(" ")
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1]
    return f.strip(" ")


def split_line(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    return [strip_field(f) for f in line.split(",")]


def data_lines(rows):
    """rows: (file_name, line_no, line); yields (file_name, line_no, line, fields) of data lines."""
    by_file = {}
    for f, n, l in rows:
        by_file.setdefault(f, []).append((n, l))
    for f, lines in by_file.items():
        lines.sort()
        header = None
        for n, l in lines:
            if n == 1:
                header = l.removesuffix("\r").removeprefix(BOM)
        for n, l in lines:
            text = l.removesuffix("\r")
            if n == 1 or text.strip(" ") == "" or text.removeprefix(BOM) == header:
                continue
            yield f, n, l, split_line(l)


def typed(value: str | None, type_: str):
    if value is None or value == "":
        return None
    if type_ == "double":
        return float(value) if DECIMAL.match(value) else None
    if not WHOLE.match(value):
        return None
    v = int(value)
    lim = 2 ** 31 if type_ == "int" else 2 ** 63
    return v if -lim <= v < lim else None


def declared_row(fields):
    return tuple(typed(fields[i] if i < len(fields) else None, t) for i, (_, t) in enumerate(TXN_TYPES))


def reason(fields) -> str | None:
    if len(fields) != len(TXN_TYPES):
        return "field_count"
    if fields[0] == "":
        return "missing_txn_id"
    for i, ((c, t), v) in enumerate(zip(TXN_TYPES, fields)):
        if i == 0:
            ok = typed(v, "bigint") is not None
        elif c == "Class":
            ok = v in ("", "0", "1")
        elif t == "double":
            ok = v == "" or (DECIMAL.match(v) is not None and math.isfinite(float(v)))
        else:
            ok = v == "" or typed(v, t) is not None
        if not ok:
            return "bad_value"
    return None


def request_error(feature: str | None):
    """(error, values) for a request payload under the request rules."""
    if feature is None:
        return "null_request", None
    parts = feature.split(",")
    if len(parts) < 13:
        return "too_few_fields", None
    vals = []
    for p in parts[:13]:
        t = p.strip()
        if not DECIMAL.match(t):
            return "bad_number", None
        v = float(t)
        if not math.isfinite(v):
            return "bad_number", None
        vals.append(v)
    return None, vals


def tree_count(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip()
    body = t[1:] if t[:1] in ("+", "-") else t
    if not body or body[0] == "_" or body[-1] == "_" or "__" in body:
        return None
    if not all(ch == "_" or unicodedata.category(ch) == "Nd" for ch in body):
        return None
    n = int(t)
    return n if 1 <= n < 2 ** 31 else None
