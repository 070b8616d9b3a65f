"""Decoding of the nested metadata cells (JSON arrays of records held in text columns).

Genres, keywords, cast and crew arrive as JSON text.  The tag builder reads
only the ``name`` of each record, plus ``job`` for crew.  Decoding is the
built-in ``from_json``; in FAILFAST mode a malformed cell stops the job, and a
record that lacks a field the builder reads raises instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORDS_SCHEMA = "array<struct<name:string,job:string>>"
STRICT_JSON = {"allowSingleQuotes": "false"}


def decode_records(cell: Column, strict: bool = True) -> Column:
    """Parse a JSON array of records; a malformed cell raises with ``strict``, else it gives null.

    The parser ignores what follows a complete value, so the cell is parsed as the first
    of two elements of an array, before a mark made from the cell.  A cell that is
    anything but one value breaks the array, adds elements to it or hides the mark.
    """
    mark = F.xxhash64(cell).cast("string")
    pair = F.concat(F.lit("["), cell, F.lit(',[{"name":"'), mark, F.lit('"}]]'))
    parsed = F.from_json(pair, f"array<{RECORDS_SCHEMA}>", STRICT_JSON | ({"mode": "FAILFAST"} if strict else {}))
    malformed = F.raise_error(F.lit("nested cell is not a JSON array of records")) if strict else F.lit(None)
    # Bound to a lambda variable, the parsed array is made once.
    return F.transform(F.array(parsed), lambda p: F.when(cell.isNull() | ((F.size(p) == 2) & (F.get(p, F.lit(1))[0]["name"] == mark) & F.get(p, F.lit(0)).isNotNull()), F.get(p, F.lit(0))).otherwise(malformed))[0]


def decoded_invalid(cell: Column, records: Column, need_job: bool = False) -> Column:
    """:func:`invalid_cell` for a cell already decoded (non-strictly) into ``records``.

    Cheap checks come first: a cell that fails to parse as an array of records, or
    has a record without the fields.  Only cells whose text shows a ``name`` or
    ``job`` value that does not start with a quote get the exact per-element
    type check, so the common case costs one parse.
    """
    keys = "(name|job)" if need_job else "name"
    suspect = F.regexp_like(cell, F.lit(f'"{keys}"\\s*:\\s*[^"\\s]'))
    missing = F.exists(records, lambda r: r["name"].isNull())
    if need_job:
        missing = missing | F.exists(records, lambda r: r["job"].isNull())
    return cell.isNotNull() & (records.isNull() | missing | (suspect & ~_string_fields(cell, need_job)))


def _required(value: Column, what: str) -> Column:
    return F.when(value.isNull(), F.raise_error(F.lit(f"nested record without a {what}"))).otherwise(value)


def record_names(records: Column) -> Column:
    """Every ``name`` of an array of records, in order (F2)."""
    return F.transform(records, lambda r: _required(r["name"], "name"))


def first_names(records: Column, n: int = 3) -> Column:
    """The first ``n`` names in array order, or all of them if fewer."""
    return F.slice(record_names(records), 1, n)


def names_with_job(records: Column, job: str = "Director") -> Column:
    """Names of all records whose ``job`` equals ``job`` exactly (case-sensitive)."""
    return record_names(F.filter(records, lambda r: _required(r["job"], "job") == F.lit(job)))


def invalid_cell(cell: Column, need_job: bool = False) -> Column:
    """True when a non-null cell is not a JSON array of records with string fields.

    A cell is valid when it parses as a JSON array whose elements are objects
    with a string ``name`` (and a string ``job`` when ``need_job``).  Other keys
    are ignored and ``[]`` is valid.  Null cells are not invalid.
    """
    records = decode_records(cell, strict=False)
    return F.transform(F.array(records), lambda r: decoded_invalid(cell, r, need_job))[0]


def _string_fields(cell: Column, need_job: bool) -> Column:
    """Whether every element of an array of records has a string ``name`` (and ``job``)."""
    raw = F.from_json(cell, "array<string>", STRICT_JSON)  # each element as compact JSON text

    def string_field(elem: Column, key: str) -> Column:
        value = F.get_json_object(elem, f"$.{key}")
        # The compact element text holds "key":"..." only when the value is a JSON string.
        encoded = F.to_json(F.struct(value.alias(key)))
        inner = F.substring(encoded, 2, F.length(encoded) - 2)
        return value.isNotNull() & elem.contains(inner)

    return F.forall(raw, lambda e: string_field(e, "name") & string_field(e, "job") if need_job else string_field(e, "name"))
