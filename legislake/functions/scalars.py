"""Scalar rules as native Spark column expressions.

Every function takes and returns `Column`s, so the rules stay inside
whole-stage code generation and never call into Python per row. All casts
are `try_` forms or guarded by a pattern, so a bad value never fails a job
under ANSI mode.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: ColumnOrName) -> Column:
    """'' becomes NULL; blanks and everything else are kept as written."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def trim_ws(c: ColumnOrName) -> Column:
    """Trim spaces, tabs and line breaks at both ends (Spark's `trim` only drops spaces)."""
    return F.btrim(_col(c), F.lit(" \t\n\r\x0b\x0c"))


# Accepted date shapes, as one pattern: plain year-month-day (1-2 digit month
# and day), year-month-day hour:minute:second, and RFC 3339 with a time and a
# zone. Time fields are range-checked here; the date itself by `try_to_date`.
_DATE_SHAPES = (
    r"^\d{4}-\d{1,2}-\d{1,2}$"
    r"|^\d{4}-\d{1,2}-\d{1,2} ([01]?\d|2[0-3]):[0-5]?\d:([0-5]?\d|60)$"
    r"|^\d{4}-\d{2}-\d{2}[Tt ]([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)$"
)
_DATE_PART = r"^(\d{4}-\d{1,2}-\d{1,2})"


def parse_date(c: ColumnOrName) -> tuple[Column, Column]:
    """Parse a date field the way the ingest does.

    Returns `(date, invalid)`: the trimmed text parsed as a date when it is
    year-month-day, RFC 3339 (the date as written, never shifted by the zone)
    or year-month-day hour:minute:second; NULL when empty. `invalid` is true
    when the text is non-empty and fits none of the shapes, so a strict caller
    can reject the record while a lenient one just keeps the NULL date.
    NULL input counts as empty.
    """
    t = trim_ws(_col(c))
    parsed = F.when(t.rlike(_DATE_SHAPES), F.try_to_date(F.regexp_extract(t, _DATE_PART, 1), "y-M-d"))
    empty = t.isNull() | (t == "")
    date = F.when(~empty, parsed)
    invalid = ~empty & parsed.isNull()
    return date, invalid


def parse_int(c: ColumnOrName) -> Column:
    """A strict 32-bit integer: optional sign and digits only, no spaces; else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?\d{1,10}$"), c.try_cast("int"))


def bill_id(congress: ColumnOrName, billtype: ColumnOrName, number: ColumnOrName) -> Column:
    """`congress-TYPE-number`, e.g. `118-HR-42`; the caller decides the type's case."""
    return F.concat_ws("-", _col(congress).cast("string"), _col(billtype), _col(number).cast("string"))


def display_name(title: ColumnOrName, name: ColumnOrName, state: ColumnOrName) -> Column:
    """`Title Name [ST]`, the title left out when empty; NULL parts count as empty."""
    t = F.coalesce(_col(title), F.lit(""))
    n = F.coalesce(_col(name), F.lit(""))
    s = F.coalesce(_col(state), F.lit(""))
    return F.when(t == "", F.format_string("%s [%s]", n, s)).otherwise(F.format_string("%s %s [%s]", t, n, s))


# Status keywords, searched in this order as lower-case substrings; the first hit wins.
STATUS_KEYWORDS = [
    ("enact", "enacted"),
    ("veto", "vetoed"),
    ("pass", "passed"),
    ("report", "reported"),
    ("refer", "referred"),
    ("introduc", "introduced"),
]


def _keyword_chain(text: Column, keywords: list[tuple[str, str]]) -> Column:
    out = None
    for needle, label in keywords:
        cond = text.contains(needle)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def status_from_text(latest_text: ColumnOrName) -> Column:
    """Status guessed from the latest action text: empty is introduced, no hit is active."""
    t = F.lower(F.coalesce(_col(latest_text), F.lit("")))
    return F.when(t == "", F.lit("introduced")).otherwise(
        F.coalesce(_keyword_chain(t, STATUS_KEYWORDS), F.lit("active"))
    )


def bill_status(raw_status: ColumnOrName, latest_text: ColumnOrName) -> Column:
    """Normalized status: keywords in the raw status first (with `active` last), else the text rule."""
    s = F.lower(trim_ws(F.coalesce(_col(raw_status), F.lit(""))))
    from_raw = _keyword_chain(s, STATUS_KEYWORDS + [("active", "active")])
    return F.coalesce(F.when(s != "", from_raw), status_from_text(latest_text))


# Raw ballot position keys and their stored labels (case-sensitive); other keys pass through.
POSITION_LABELS = {
    "Yea": "yea",
    "Aye": "yea",
    "Nay": "nay",
    "No": "nay",
    "Not Voting": "notvoting",
    "Present": "present",
    "Guilty": "guilty",
    "Not Guilty": "notguilty",
}


def vote_position(raw_key: ColumnOrName) -> Column:
    k = _col(raw_key)
    out = None
    for raw, label in POSITION_LABELS.items():
        out = F.when(k == raw, F.lit(label)) if out is None else out.when(k == raw, F.lit(label))
    return out.otherwise(k)


def content_hash(content: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of the raw bytes."""
    return F.sha2(_col(content), 256)


def congress_of(d: ColumnOrName) -> Column:
    """The congress sitting in the year of a date: (year - 1789) div 2 + 1."""
    return (F.floor((F.year(_col(d)) - 1789) / 2) + 1).cast("int")


def original_cosponsor_flag(c: ColumnOrName) -> Column:
    """'' or NULL is NULL, 'true' in any case is true, anything else false."""
    c = _col(c)
    return F.when(c.isNotNull() & (c != ""), F.lower(c) == "true")


def decode_utf8(content: ColumnOrName) -> tuple[Column, Column]:
    """Decode file bytes as UTF-8 text with a leading byte-order mark removed.

    Returns `(text, valid)`; `valid` is false for bytes that are not UTF-8,
    such as Latin-1 text.
    """
    raw = _col(content).cast("string")
    valid = F.is_valid_utf8(raw)
    text = F.when(valid, F.regexp_replace(raw, "^﻿", ""))
    return text, F.coalesce(valid, F.lit(False))


def only_variants(kind: T.DataType) -> T.DataType | None:
    """The type with `variant` for every string in it and all else left out; None when it holds no string."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        inner = only_variants(kind.elementType)
        return T.ArrayType(inner) if inner else None
    if isinstance(kind, T.StructType):
        fields = [T.StructField(f.name, inner) for f in kind if (inner := only_variants(f.dataType))]
        return T.StructType(fields) if fields else None
    return None


def holds_texts(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.forall(value, lambda item: holds_texts(item, kind.elementType)), F.lit(True))
    if isinstance(kind, T.StructType):
        return reduce(and_, [holds_texts(value[f.name], f.dataType) for f in kind])
    return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))


def json_texts_are_strings(text: Column, schema: T.StructType, besides: str) -> Column:
    """Whether every string field of the schema, `besides` one, is a string, null or absent in the JSON text.

    `from_json` alone turns numbers and objects in such fields into text.
    """
    kinds = only_variants(T.StructType([f for f in schema if f.name != besides]))
    return holds_texts(F.from_json(text, kinds), kinds)
