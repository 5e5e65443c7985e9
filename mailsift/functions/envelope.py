"""Decoding of JSON mail envelopes.

A line is one JSON object (the envelope) whose values are records; a record
is a JSON object of fields.  The producer's protocol binds a record's fields
by position, so decoding keeps document order.  When a key is written twice
the entry keeps the position of its first occurrence and the value of its
last one, at both levels, as a JSON object reader that overwrites repeated
keys would.

Parsing uses ``from_json`` into ``map<string, map<string, string>>``: it keeps
entry order and repeated keys, and yields null for a line that is not such an
object (bad JSON, cut off, empty, an array or scalar, or an envelope value that
is not an object or null).  It would write numbers anew (``1.50`` as ``1.5``), so
every number becomes a marked string first and loses the marks afterwards,
which also keeps numbers inside nested values as they were.  The parser stops after the first value, so the line is read as an
array's first element before a known last one: text after the object then
makes the array come out wrong.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ENVELOPE_TYPE = "map<string,map<string,string>>"
_END = "end of line"

# Unicode noncharacters, which text never holds, mark where a number begins and ends.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"
_MARKED = r"[\x{FDD0}\x{FDD1}]|\\u[fF][dD][dD][01]"
# A whole string, or a number where JSON allows one.
_STRING_OR_NUMBER = (r'(?s)("(?:[^"\\]|\\.)*+")'
                     r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,}\]])")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _first_position_last_value(entries: Column) -> Column:
    """Collapse repeated keys of an ``array<struct<key, value>>``.

    Each distinct key keeps the position of its first occurrence and the
    value of its last.  Arrays without repeated keys pass through unchanged,
    so the quadratic pass only runs for the rare envelopes that need it.
    """
    keys = F.transform(entries, lambda e: e["key"])
    collapsed = F.transform(
        F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1),
        lambda e: F.struct(
            e["key"].alias("key"),
            F.element_at(F.filter(entries, lambda o: o["key"] == e["key"]), -1)["value"].alias("value"),
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(collapsed)


def _replace(text: Column, *changes: tuple[str, str]) -> Column:
    for old, new in changes:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _numbers_as_strings(json: Column) -> Column:
    """JSON text with every number as a marked string; text that holds a mark already stays as it is."""
    changed = _replace(F.regexp_replace(json, _STRING_OR_NUMBER, f"$1{_OPEN}$2{_CLOSE}"),
                       (_OPEN + _CLOSE, ""), (_OPEN, f'"{_OPEN}'), (_CLOSE, f'{_CLOSE}"'))
    return F.when(json.rlike(_MARKED), json).otherwise(changed)


def _without_marks(value: Column) -> Column:
    """A field's value with its numbers, alone or inside nested JSON text, as they were written."""
    numbers = _replace(value, (f'"{_OPEN}', ""), (f'{_CLOSE}"', ""), (_OPEN, ""), (_CLOSE, ""))
    return F.when(value.rlike(f"{_OPEN}[-+.0-9eE]++{_CLOSE}"), numbers).otherwise(value)


def parse_envelope(value: Column) -> Column:
    """``map<string, map<string,string>>`` of a raw line, null for a bad line; numbers in it are marked."""
    text = _once(F.concat(F.lit("["), value, F.lit(f',{{"{_END}":null}}]')), _numbers_as_strings)
    wrapped = F.from_json(text, f"array<{ENVELOPE_TYPE}>",
                          {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return _once(wrapped, lambda found: F.when(
        (F.size(found) == 2) & F.map_contains_key(F.get(found, F.lit(1)), _END), F.get(found, F.lit(0))))


def envelope_entries(value: Column) -> Column:
    """Entries of the envelope in document order with repeated keys collapsed.

    Returns ``array<struct<key string, fields map<string,string>>>``; null for
    a bad line, empty for ``{}``.  ``fields`` is null for a JSON null record
    and otherwise a map whose field names are distinct, in document order.
    """
    entries = _once(F.map_entries(parse_envelope(value)), _first_position_last_value)
    return F.transform(
        entries,
        lambda e: F.struct(
            e["key"].alias("key"),
            F.when(e["value"].isNull(), F.lit(None)).otherwise(
                F.map_from_entries(F.transform(
                    _once(F.map_entries(e["value"]), _first_position_last_value),
                    lambda field: F.struct(field["key"], _without_marks(field["value"]).alias("value"))))
            ).alias("fields"),
        ),
    )


def bind_by_position(fields: Column, index: int) -> Column:
    """The ``index``-th field value (0-based) in document order, or null."""
    return F.get(F.map_values(fields), index)


def field_count(fields: Column) -> Column:
    return F.size(fields)


def is_bound_record(fields: Column) -> Column:
    """True for a record that binds: not null and exactly three fields."""
    return fields.isNotNull() & (F.size(fields) == 3)


def field_by_name(fields: Column, name: str) -> Column:
    """Value of the field named exactly ``name`` (case-sensitive), or null."""
    return F.try_element_at(fields, F.lit(name))
