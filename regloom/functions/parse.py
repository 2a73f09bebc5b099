"""Parsers for the text that register authors write in their sheets.

Every function maps Columns to a Column built from Spark's own expressions,
so the parsing stays inside whole-stage code generation.  Patterns are Java
regular expressions; ``\\z`` anchors at the very end (Java's ``$`` would also
match before a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Register-map text grammar, as Java regular expressions.
ARRAY_MARK = "{n}"  # a register array name holds this placeholder
P_START = r"n\p{IsWhite_Space}*=\p{IsWhite_Space}*([0-9]+)"  # first index, 'n=A'
P_END = r"~\p{IsWhite_Space}*([0-9]+)"  # last index, '~B'
P_HEX = r"0x([0-9a-fA-F]+)"  # first 0x-prefixed hexadecimal run
P_BIT = r"\[(?:[0-9]+:)?([0-9]+)\]"  # '[msb:lsb]' or '[bit]'; the last number
P_RESERVED = r"^(rsvd|reserved)[0-9]*\z"  # reserved field names, case-sensitive
P_INT = r"^-?[0-9]+\z"  # integer text as written in WIDTH
P_NUMBER = r"^(?:0[xX][0-9a-fA-F]+|[0-9]+)\z"  # a whole number, hexadecimal or decimal
P_NOT_DIGITS = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z|_"  # what authors write around and between digits

INT32_MAX_TEXT = "2147483647"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grab(c: Column | str, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` in ``c``; null when there is none.

    The groups used here match at least one character, so an empty result
    can only mean "no match".
    """
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def int_text(c: Column | str) -> Column:
    """``c`` as a 32-bit integer when it is integer text, else null.

    Integer text is an optional '-' then ASCII digits, within the signed
    32-bit range; '8.5', '16.0', '0x8', ' 8' and '' are not integers.
    """
    c = _col(c)
    return F.when(c.rlike(P_INT), c.try_cast("int"))


def _digits_over_int32(digits: Column) -> Column:
    stripped = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    n = F.length(stripped)
    return (n > 10) | ((n == 10) & (stripped > F.lit(INT32_MAX_TEXT)))


def array_spec(head: Column | str) -> Column:
    """Parse a register name for array notation.

    Returns ``struct<is_array, stem, start, end, start_text, end_text>``:
    ``is_array`` when the name contains '{n}'; ``stem`` is the text before the
    first '{n}', else ''; ``start``/``end`` are the digits after 'n=' and '~'
    anywhere in the name (null when absent or beyond 32 bits), and
    ``start_text``/``end_text`` the matched digits themselves.
    """
    head = _col(head)
    is_array = head.contains(ARRAY_MARK)
    start_text = grab(head, P_START)
    end_text = grab(head, P_END)
    return F.struct(
        is_array.alias("is_array"),
        F.when(is_array, F.substring_index(head, ARRAY_MARK, 1))
        .when(head.isNotNull(), F.lit(""))
        .alias("stem"),
        start_text.try_cast("int").alias("start"),
        end_text.try_cast("int").alias("end"),
        start_text.alias("start_text"),
        end_text.alias("end_text"),
    )


def bound_overflows(digits: Column | str) -> Column:
    """True when matched bound digits exceed 2147483647 (leading zeros ignored)."""
    digits = _col(digits)
    return F.coalesce(_digits_over_int32(digits), F.lit(False))


def base_address(addr: Column | str) -> Column:
    """Value of the first '0x' hexadecimal run in ``addr`` as a long.

    Only a lower-case 'x' counts, leading text is skipped and the run ends at
    the first non-hex character.  Null when there is no run or the value is
    2^63 or more.
    """
    digits = grab(addr, P_HEX)
    significant = F.regexp_replace(digits, r"^0+(?=[0-9a-fA-F])", "")
    return F.when(
        F.length(significant) <= 16, F.conv(significant, 16, 10).try_cast("long")
    )


def bit_offset(bit: Column | str) -> Column:
    """Lowest bit position of a bit range, as written: '[7:4]' gives '4'.

    The last number of the first '[d]' or '[d:d]' group; '[0:7]' gives '7'.
    """
    return grab(bit, P_BIT)


def hex_text(value: Column | str) -> Column:
    """'0x' plus upper-case hexadecimal without leading zeros; null for null."""
    value = _col(value)
    return F.when(value >= 0, F.concat(F.lit("0x"), F.hex(value))).when(
        value < 0, F.concat(F.lit("0x-"), F.hex(-value))
    )


def is_reserved_name(field: Column | str) -> Column:
    """True for 'rsvd' or 'reserved' plus optional digits, as a whole name."""
    return _col(field).rlike(P_RESERVED)


def _long_decimal_hex(digits: Column) -> Column:
    """Decimal digits of any length in hexadecimal.

    Nine digits at a time are carried into a list of 32-bit words, lowest first.
    """
    nines = F.ceil(F.length(digits) / 9).cast("int")
    padded = F.lpad(digits, nines * 9, F.lit("0"))
    groups = F.transform(F.sequence(F.lit(0), nines - 1), lambda i: F.substring(padded, i * 9 + 1, F.lit(9)).cast("long"))

    def add_group(words: Column, group: Column) -> Column:
        def add_word(state: Column, word: Column) -> Column:
            total = word * F.lit(10**9) + state["carry"]
            low = F.array_append(state["words"], total.bitwiseAND(F.lit(2**32 - 1)))
            return F.struct(F.shiftright(total, 32).alias("carry"), low.alias("words"))

        start = F.struct(group.alias("carry"), F.array().cast("array<bigint>").alias("words"))
        done = F.aggregate(words, start, add_word)
        return F.array_append(done["words"], done["carry"])

    words = F.aggregate(groups, F.array().cast("array<bigint>"), add_group)
    return F.array_join(F.transform(F.reverse(words), lambda w: F.lpad(F.hex(w), 8, "0")), "")


def number_hex(text: Column | str) -> Column:
    """The number written in ``text`` as upper-case hex digits, '0' for zero.

    White space around the number and every '_' are ignored.  What is left
    must be '0x' or '0X' and hex digits, or decimal digits, of any length;
    other text gives null.
    """
    plain = F.regexp_replace(_col(text), P_NOT_DIGITS, "")
    digits = (
        F.when(plain.rlike("^0[xX]"), F.upper(F.substring(plain, 3, 2**31 - 1)))
        .when(F.length(plain) <= 18, F.hex(plain.try_cast("long")))
        .otherwise(_long_decimal_hex(plain))
    )
    return F.when(plain.rlike(P_NUMBER), F.regexp_replace(digits, "^0+(?=.)", ""))


def bit_length(hex_digits: Column) -> Column:
    """Bits needed for a number given by ``number_hex``; 0 for zero."""
    first = F.length(F.conv(F.substring(hex_digits, 1, 1), 16, 2))
    return F.when(hex_digits == "0", F.lit(0)).otherwise((F.length(hex_digits) - 1) * 4 + first)


def byte_count(text: Column | str) -> Column:
    """The number written in ``text`` as a long; null from 2^62 on."""
    digits = number_hex(text)
    return F.when(bit_length(digits) <= 62, F.conv(digits, 16, 10).try_cast("long"))
