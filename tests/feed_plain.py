"""A plain-Python reading of delivered lines, used to check the Spark one."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal

from tillroll.sources.feeds import ALL_FEEDS

SPECS = {s.feed: s for s in ALL_FEEDS}


def split(spec, text: str) -> list[str]:
    if spec.sep == "|":
        return text.split("|")
    if text == "":
        return [""]
    return next(csv.reader([text]))


def parse(value: str, sql_type: str):
    """Typed value, None for empty, or raise ValueError."""
    if value == "":
        return None
    if sql_type == "string":
        return value
    if sql_type in ("bigint", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            raise ValueError(value)
        n = int(value)
        bits = 63 if sql_type == "bigint" else 31
        if not -(2 ** bits) <= n < 2 ** bits:
            raise ValueError(value)
        return n
    if sql_type == "decimal(12,2)":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]{1,2})?|\.[0-9]{1,2})", value):
            raise ValueError(value)
        d = Decimal(value)
        if abs(d) >= Decimal(10) ** 10:
            raise ValueError(value)
        return d
    if sql_type == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            raise ValueError(value)
        return dt.date(int(value[:4]), int(value[5:7]), int(value[8:10]))
    if sql_type == "timestamp_ntz":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]", value):
            raise ValueError(value)
        return dt.datetime(int(value[:4]), int(value[5:7]), int(value[8:10]), int(value[11:13]),
                           int(value[14:16]), int(value[17:19]), int(value[20]) * 100000)
    raise ValueError(sql_type)


def judge(feed: str, line: str):
    """('header'|'loaded'|'rejected', reason, typed row)."""
    spec = SPECS[feed]
    text = line[:-1] if line.endswith("\r") else line
    if spec.header and text == spec.header:
        return "header", None, None
    fields = split(spec, text)
    if len(fields) != len(spec.columns):
        return "rejected", "field_count", None
    if spec.sep == "," and fields[0] == "":
        return "rejected", "empty_key", None
    try:
        row = tuple(parse(v, t) for v, (_, t) in zip(fields, spec.columns))
    except ValueError:
        return "rejected", "bad_value", None
    return "loaded", None, row


def lenient(feed: str, line: str):
    spec = SPECS[feed]
    text = line[:-1] if line.endswith("\r") else line
    if spec.header and text == spec.header:
        return None
    fields = split(spec, text)
    out = []
    for i, (_, t) in enumerate(spec.columns):
        try:
            out.append(parse(fields[i], t) if i < len(fields) else None)
        except ValueError:
            out.append(None)
    return tuple(out)
