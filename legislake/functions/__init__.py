"""Column expressions for the scalar rules of the ingest (all JVM-side)."""

from legislake.functions.scalars import (
    bill_id,
    bill_status,
    congress_of,
    content_hash,
    decode_utf8,
    display_name,
    empty_to_null,
    json_texts_are_strings,
    original_cosponsor_flag,
    parse_date,
    parse_int,
    status_from_text,
    trim_ws,
    vote_position,
)

__all__ = [
    "bill_id",
    "bill_status",
    "congress_of",
    "content_hash",
    "decode_utf8",
    "display_name",
    "empty_to_null",
    "json_texts_are_strings",
    "original_cosponsor_flag",
    "parse_date",
    "parse_int",
    "status_from_text",
    "trim_ws",
    "vote_position",
]
