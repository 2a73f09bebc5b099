"""The register chain written once more as plain SQL for DuckDB.

These statements restate what the DataFrame operators in ``registers`` compute,
in a second engine and a second style (one window per sheet), over the corpus
tables registered as views under their own names.  Tests compare the two.
"""

from __future__ import annotations

from regloom.functions.access import ACCESS_CODES

# Unicode White_Space characters, as an RE2 character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _case(position: int) -> str:
    arms = " ".join(
        f"WHEN '{row[0]}' THEN '{row[position]}'" for row in ACCESS_CODES if row[position] is not None
    )
    return f"CASE upper(attribute) {arms} END"


ACCESS_SQL = _case(1)
WRITE_EFFECT_SQL = _case(2)
READ_EFFECT_SQL = _case(3)


def base_address_sql(expr: str) -> str:
    """DuckDB expression for the first 0x hexadecimal run of ``expr``."""
    digits = f"NULLIF(regexp_extract({expr}, '0x([0-9a-fA-F]+)', 1), '')"
    value = f"TRY_CAST('0x' || {digits} AS UBIGINT)"
    return f"(CASE WHEN {value} < 9223372036854775808 THEN CAST({value} AS BIGINT) END)"


def hex_sql(expr: str) -> str:
    return f"(CASE WHEN ({expr}) >= 0 THEN '0x' || hex({expr}) END)"


REGISTER_CHAIN_CTE = f"""
WITH rr AS (
  SELECT DISTINCT workbook_id, sheet, row_no, addr, reg, field, bit, width, attribute, "default"
  FROM register_rows
),
filled AS (
  SELECT workbook_id, sheet, row_no,
    last_value(addr IGNORE NULLS) OVER w AS addr,
    last_value(reg IGNORE NULLS) OVER w AS reg,
    last_value(field IGNORE NULLS) OVER w AS field,
    last_value(bit IGNORE NULLS) OVER w AS bit,
    last_value(width IGNORE NULLS) OVER w AS width,
    last_value(attribute IGNORE NULLS) OVER w AS attribute,
    last_value("default" IGNORE NULLS) OVER w AS "default"
  FROM rr
  WINDOW w AS (PARTITION BY workbook_id, sheet ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sized AS (
  SELECT *,
    CAST(sum(CASE WHEN regexp_full_match(width, '-?[0-9]+') THEN TRY_CAST(width AS INTEGER) END)
         OVER (PARTITION BY workbook_id, sheet, addr) AS BIGINT) AS size,
    first_value(reg) OVER (PARTITION BY workbook_id, sheet, addr ORDER BY row_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS head
  FROM filled
),
spec AS (
  SELECT *,
    CAST(floor(size / 8) AS BIGINT) AS stride,
    contains(head, '{{n}}') AS is_array,
    CASE WHEN contains(head, '{{n}}') THEN split_part(head, '{{n}}', 1)
         WHEN head IS NOT NULL THEN '' END AS stem,
    TRY_CAST(NULLIF(regexp_extract(head, 'n{_WS}*={_WS}*([0-9]+)', 1), '') AS INTEGER) AS start_n,
    TRY_CAST(NULLIF(regexp_extract(head, '~{_WS}*([0-9]+)', 1), '') AS INTEGER) AS end_n
  FROM sized
),
expanded AS (
  SELECT *, CAST(unnest(CASE WHEN is_array AND start_n IS NOT NULL AND end_n IS NOT NULL
                                  AND start_n <= end_n
                             THEN range(CAST(start_n AS BIGINT), CAST(end_n AS BIGINT) + 1)
                             ELSE [NULL::BIGINT] END) AS INTEGER) AS n
  FROM spec
),
usable AS (
  SELECT * FROM expanded
  WHERE (is_array AND n IS NOT NULL) OR (NOT is_array AND field IS NOT NULL AND field <> '')
),
placed AS (
  SELECT *,
    CASE WHEN is_array THEN {hex_sql(base_address_sql("addr") + " + n * COALESCE(stride, 0)")} ELSE addr END AS address,
    CASE WHEN is_array THEN stem || '_' || CAST(n AS VARCHAR) ELSE reg END AS element_reg
  FROM usable
),
surviving AS (
  SELECT * FROM placed WHERE NOT regexp_full_match(field, '(rsvd|reserved)[0-9]*')
),
firsts AS (
  SELECT workbook_id, sheet, element_reg AS reg, row_no AS first_row_no, n AS first_n,
         address AS address_offset, size
  FROM (SELECT *, row_number() OVER (PARTITION BY workbook_id, sheet, element_reg
                                     ORDER BY row_no, n) AS k FROM surviving)
  WHERE k = 1
),
heads AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY workbook_id, sheet
                                    ORDER BY first_row_no, first_n) - 1 AS INTEGER) AS reg_no
  FROM firsts
),
register_fields AS (
  SELECT s.workbook_id, s.sheet, s.row_no, s.n, s.element_reg AS reg, h.reg_no, h.address_offset,
         h.size, s.field,
         NULLIF(regexp_extract(s.bit, '\\[(?:[0-9]+:)?([0-9]+)\\]', 1), '') AS bit_offset,
         s.width AS bit_width,
         {ACCESS_SQL.replace("attribute", "s.attribute")} AS access,
         {WRITE_EFFECT_SQL.replace("attribute", "s.attribute")} AS modified_write_value,
         {READ_EFFECT_SQL.replace("attribute", "s.attribute")} AS read_action,
         s."default" AS reset
  FROM surviving s JOIN heads h
    ON s.workbook_id = h.workbook_id AND s.sheet = h.sheet AND s.element_reg = h.reg
)
"""

REGISTER_FIELDS_SQL = REGISTER_CHAIN_CTE + "SELECT * FROM register_fields"

GROUP_REGISTERS_SQL = REGISTER_CHAIN_CTE + """
SELECT h.workbook_id, h.sheet, h.reg, h.reg_no, h.address_offset, h.size,
       list(s.field ORDER BY s.row_no, s.n) AS fields
FROM heads h JOIN surviving s
  ON s.workbook_id = h.workbook_id AND s.sheet = h.sheet AND s.element_reg = h.reg
GROUP BY ALL
"""

ACCESS_TYPE_SQL = f"SELECT DISTINCT attribute, {ACCESS_SQL} AS access FROM register_rows WHERE attribute IS NOT NULL"

BASE_ADDRESS_SQL = f"SELECT DISTINCT addr, {base_address_sql('addr')} AS base FROM register_rows WHERE addr IS NOT NULL"

BIT_OFFSET_SQL = """
SELECT DISTINCT bit, NULLIF(regexp_extract(bit, '\\[(?:[0-9]+:)?([0-9]+)\\]', 1), '') AS bit_offset
FROM register_rows WHERE bit IS NOT NULL
"""
