"""Column expressions that split delimited lines and parse typed fields.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation with no Python worker.  A field that does not
parse gives NULL; callers decide whether that rejects the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after the comma that precedes it: a double-quoted field
# (quotes doubled inside) that ends the field, or any run of non-commas.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'

_PATTERNS = {
    "bigint": r"^[+-]?[0-9]+\z",
    "int": r"^[+-]?[0-9]+\z",
    "decimal(12,2)": r"^[+-]?([0-9]+(\.[0-9]{1,2})?|\.[0-9]{1,2})\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]\z",
}

SUPPORTED_TYPES = ("string",) + tuple(_PATTERNS)


def strip_one_cr(text: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def split_pipe(text: Column) -> Column:
    """Fields of a ``|``-separated line, empty fields kept."""
    return F.split(text, r"\|", -1)


def split_csv(text: Column) -> Column:
    """Fields of a comma-separated line under CSV double-quote rules.

    A field wrapped in double quotes may hold commas and doubled quotes;
    the wrapping quotes are removed and doubled quotes undone.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


def parse_value(value: Column, sql_type: str) -> Column:
    """``value`` parsed as ``sql_type``; NULL when empty or not parseable.

    Numbers must be plain digits (money with at most two decimals), dates
    ``yyyy-MM-dd`` and timestamps ``yyyy-MM-dd HH:mm:ss.S``, each a real
    calendar value.  Parsing never depends on the session time zone.
    """
    if sql_type == "string":
        return F.when(value != "", value)
    ok = value.rlike(_PATTERNS[sql_type])
    if sql_type in ("bigint", "int", "decimal(12,2)"):
        parsed = value.try_cast(sql_type)
    elif sql_type == "date":
        parsed = F.try_to_date(value, "yyyy-MM-dd")
    elif sql_type == "timestamp_ntz":
        def part(start: int, n: int) -> Column:
            return F.substring(value, start, n).cast("int")
        seconds = F.concat(F.substring(value, 18, 2), F.lit("."), F.substring(value, 21, 1))
        parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                          part(15, 2), seconds.cast("decimal(8,6)"))
    else:
        raise ValueError(f"unsupported type {sql_type}")
    return F.when(ok, parsed)
