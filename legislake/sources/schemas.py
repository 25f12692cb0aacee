"""Explicit schemas of the fetched documents; nothing is inferred.

The bill status XML schema is one superset of the current layout
(`<number>`, `<type>`) and the legacy one (`<billNumber>`, `<billType>`), read
all as text so that a field never fails on its type. The JSON schemas follow
the bill and roll-call files; ballots stay `variant` because an entry may be
an object, a string, null or a number.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _items(element: T.StructType) -> T.StructType:
    """An XML container of repeated `<item>` elements."""
    return T.StructType([T.StructField("item", T.ArrayType(element))])


XML_ACTION = T.StructType(
    _strings("actionDate", "text", "type", "actionCode")
    + [T.StructField("sourceSystem", T.StructType(_strings("code")))]
)
XML_SPONSOR = T.StructType(_strings("bioguideId", "fullName", "state", "party"))
XML_COSPONSOR = T.StructType(
    _strings("bioguideId", "fullName", "state", "party", "sponsorshipDate", "isOriginalCosponsor")
)
XML_TITLE = T.StructType(_strings("titleType", "title"))
XML_COMMITTEE = T.StructType(_strings("systemCode", "name", "chamber"))
XML_SUMMARY = T.StructType(_strings("lastSummaryUpdateDate", "text"))

XML_BILL = T.StructType(
    _strings(
        "number",
        "type",
        "billNumber",
        "billType",
        "congress",
        "introducedDate",
        "updateDate",
        "originChamber",
        "title",
    )
    + [
        T.StructField("latestAction", T.StructType(_strings("actionDate", "text"))),
        T.StructField("summaries", T.StructType([T.StructField("billSummaries", _items(XML_SUMMARY))])),
        T.StructField("actions", _items(XML_ACTION)),
        T.StructField("sponsors", _items(XML_SPONSOR)),
        T.StructField("cosponsors", _items(XML_COSPONSOR)),
        T.StructField("titles", _items(XML_TITLE)),
        T.StructField("committees", _items(XML_COMMITTEE)),
        T.StructField(
            "subjects",
            T.StructType(
                [
                    T.StructField("legislativeSubjects", _items(T.StructType(_strings("name")))),
                    T.StructField("policyArea", T.StructType(_strings("name"))),
                ]
            ),
        ),
    ]
)

# The record is the <billStatus> root element; only its <bill> child is read.
XML_BILL_STATUS = T.StructType([T.StructField("bill", XML_BILL), T.StructField(CORRUPT, T.StringType())])

JSON_PERSON = T.StructType(_strings("title", "name", "state", "party"))
JSON_ACTION = T.StructType(_strings("acted_at", "text", "type"))

JSON_BILL = T.StructType(
    _strings("number", "bill_type", "introduced_at", "congress", "status", "status_at", "short_title", "official_title")
    + [
        T.StructField("summary", T.StructType(_strings("date", "text"))),
        T.StructField("actions", T.ArrayType(JSON_ACTION)),
        T.StructField("sponsor", JSON_PERSON),
        T.StructField("cosponsors", T.ArrayType(JSON_PERSON)),
        T.StructField(CORRUPT, T.StringType()),
    ]
)


JSON_VOTE = T.StructType(
    [
        T.StructField(
            "bill",
            T.StructType(
                [
                    T.StructField("congress", T.IntegerType()),
                    T.StructField("number", T.IntegerType()),
                    T.StructField("type", T.StringType()),
                ]
            ),
        ),
        T.StructField("number", T.IntegerType()),
        T.StructField("congress", T.IntegerType()),
    ]
    + _strings("bill_type", "question", "result", "chamber", "date", "session", "source_url", "type", "vote_id")
    + [
        T.StructField("votes", T.MapType(T.StringType(), T.ArrayType(T.VariantType()))),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
# XML text is kept as written: surrounding spaces distinguish values such as subject names.
XML_OPTIONS = {**PARSE_OPTIONS, "ignoreSurroundingSpaces": "false"}
