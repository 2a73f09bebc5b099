"""Decoding of register access codes into IP-XACT access properties.

A code is matched after upper-casing with Unicode rules and without trimming,
so ``w1c`` equals ``W1C`` while ``rw `` (trailing space) is unknown.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access codes and their IP-XACT properties: (code, access, modifiedWriteValue,
# readAction). None means the property is absent for that code.
ACCESS_CODES = [
    ("RO", "read-only", None, None),
    ("RW", "read-write", None, None),
    ("RC", "read-write", None, "clear"),
    ("RS", "read-write", None, "set"),
    ("WRC", "read-write", "oneToClear", "clear"),
    ("WRS", "read-write", "oneToSet", "set"),
    ("WSRC", "read-write", "oneToSet", "clear"),
    ("WCRS", "read-write", "oneToClear", "set"),
    ("W1C", "read-write", "oneToClear", None),
    ("W1S", "read-write", "oneToSet", None),
    ("W1T", "read-write", "oneToToggle", None),
    ("W0C", "read-write", "zeroToClear", None),
    ("W0S", "read-write", "zeroToSet", None),
    ("W0T", "read-write", "zeroToToggle", None),
    ("W1SRC", "read-write", "oneToSet", "clear"),
    ("W1CRS", "read-write", "oneToClear", "set"),
    ("W0SRC", "read-write", "zeroToSet", "clear"),
    ("W0CRS", "read-write", "zeroToClear", "set"),
    ("WO", "write-only", None, None),
    ("WC", "write-only", "clear", None),
    ("WS", "write-only", "set", None),
    ("WOC", "write-only", "clear", None),
    ("WOS", "write-only", "set", None),
    ("W1", "writeOnce", None, None),
    ("WO1", "writeOnce", None, None),
]


def _lookup(position: int) -> Column:
    pairs = [(row[0], row[position]) for row in ACCESS_CODES if row[position] is not None]
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def _decode(code: Column | str, position: int) -> Column:
    code = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(_lookup(position), F.upper(code))


def access_type(code: Column | str) -> Column:
    """``access`` of a code; null for an unknown or null code."""
    return _decode(code, 1)


def write_effect(code: Column | str) -> Column:
    """``modifiedWriteValue`` of a code, or null when writes have no side effect."""
    return _decode(code, 2)


def read_effect(code: Column | str) -> Column:
    """``readAction`` of a code, or null when reads have no side effect."""
    return _decode(code, 3)


def is_known_code(code: Column | str) -> Column:
    """True for a known code, false for an unknown or null one."""
    return access_type(code).isNotNull()
