"""The validation rules written once more as plain SQL for DuckDB.

One statement restates ``validate_workbooks`` over the corpus tables
registered as views under their own names, on top of the register chain of
``register_sql``, so tests can compare the two engines.
"""

from __future__ import annotations

from regloom.functions.access import ACCESS_CODES
from regloom.operators.register_sql import _WS, REGISTER_CHAIN_CTE

_KNOWN = ", ".join(f"'{row[0]}'" for row in ACCESS_CODES)


def _over_int32(digits: str) -> str:
    """DuckDB condition: the digit text ``digits`` is above 2147483647."""
    d = f"ltrim({digits}, '0')"
    return f"(length({d}) > 10 OR (length({d}) = 10 AND {d} > '2147483647'))"


VALIDATE_WORKBOOKS_SQL = REGISTER_CHAIN_CTE.rstrip() + f""",
wb AS (SELECT DISTINCT workbook_id FROM sheet_index),
si AS (SELECT DISTINCT workbook_id, sheet, columns FROM sheet_index),
ar AS (SELECT DISTINCT workbook_id, row_no, block FROM address_rows),
first_vendor AS (
  SELECT * FROM (SELECT DISTINCT * FROM vendor_rows)
  QUALIFY row_no = min(row_no) OVER (PARTITION BY workbook_id)
),
bounds AS (
  SELECT DISTINCT workbook_id, sheet, head,
    NULLIF(regexp_extract(head, 'n{_WS}*={_WS}*([0-9]+)', 1), '') AS start_text,
    NULLIF(regexp_extract(head, '~{_WS}*([0-9]+)', 1), '') AS end_text
  FROM spec WHERE head IS NOT NULL
),
rules AS (
  SELECT workbook_id, 'missing_vendor_sheet' AS rule FROM wb
  WHERE workbook_id NOT IN (SELECT workbook_id FROM si WHERE sheet = 'version')
  UNION ALL
  SELECT workbook_id, 'bad_vendor_row' FROM wb
  WHERE workbook_id IN (SELECT workbook_id FROM si WHERE sheet = 'version')
    AND workbook_id NOT IN (
      SELECT workbook_id FROM first_vendor
      WHERE vendor IS NOT NULL AND library IS NOT NULL AND name IS NOT NULL AND version IS NOT NULL)
  UNION ALL
  SELECT workbook_id, 'no_address_blocks' FROM wb
  WHERE workbook_id NOT IN (SELECT workbook_id FROM si WHERE sheet = 'address_map')
     OR workbook_id NOT IN (SELECT workbook_id FROM ar)
  UNION ALL
  SELECT workbook_id, 'missing_column' FROM si
  WHERE sheet = 'version' AND NOT list_has_all(columns, ['VENDOR', 'LIBRARY', 'NAME', 'VERSION'])
  UNION ALL
  SELECT workbook_id, 'missing_column' FROM si
  WHERE sheet = 'address_map' AND workbook_id IN (SELECT workbook_id FROM ar)
    AND NOT list_has_all(columns, ['BLOCK', 'OFFSET', 'RANGE'])
  UNION ALL
  SELECT s.workbook_id, 'missing_column' FROM si s
  WHERE s.sheet NOT IN ('version', 'address_map')
    AND (NOT list_has_all(s.columns, ['ADDR', 'REG', 'FIELD', 'BIT', 'WIDTH'])
         OR (NOT list_has_all(s.columns, ['ATTRIBUTE', 'DEFAULT'])
             AND EXISTS (SELECT 1 FROM surviving v WHERE v.workbook_id = s.workbook_id AND v.sheet = s.sheet)))
  UNION ALL
  SELECT workbook_id, 'bad_width' FROM rr
  WHERE width IS NOT NULL
    AND NOT (regexp_full_match(width, '-?[0-9]+') AND TRY_CAST(width AS INTEGER) IS NOT NULL)
  UNION ALL
  SELECT workbook_id, 'bad_array_bound' FROM bounds
  WHERE (start_text IS NOT NULL AND {_over_int32('start_text')})
     OR (end_text IS NOT NULL AND {_over_int32('end_text')})
  UNION ALL
  SELECT v.workbook_id, 'unknown_attribute' FROM surviving v
  JOIN si s ON s.workbook_id = v.workbook_id AND s.sheet = v.sheet
  WHERE list_contains(s.columns, 'ATTRIBUTE')
    AND (v.attribute IS NULL OR upper(v.attribute) NOT IN ({_KNOWN}))
  UNION ALL
  SELECT a.workbook_id, 'block_without_sheet' FROM ar a
  WHERE NOT EXISTS (SELECT 1 FROM si s WHERE s.workbook_id = a.workbook_id AND s.sheet = a.block
                    AND s.sheet NOT IN ('version', 'address_map'))
)
SELECT DISTINCT workbook_id, rule,
       CASE WHEN rule = 'block_without_sheet' THEN 'warning' ELSE 'error' END AS severity
FROM rules
WHERE workbook_id IN (SELECT workbook_id FROM wb)
"""

# The rules above, kept as a named step for statements that build on them.
_DIAGNOSTICS_CTE = VALIDATE_WORKBOOKS_SQL.replace(
    ")\nSELECT DISTINCT workbook_id, rule,\n       CASE",
    "),\ndiagnostics AS (SELECT DISTINCT workbook_id, rule,\n       CASE",
).rstrip() + """),
converted AS (
  SELECT workbook_id FROM wb
  WHERE workbook_id NOT IN (SELECT workbook_id FROM diagnostics WHERE severity = 'error')
),
converted_blocks AS (
  SELECT a.workbook_id, CAST(a.row_no AS BIGINT) AS block_no, a.block, d."offset" AS base_address
  FROM (SELECT DISTINCT * FROM address_rows) d
  JOIN ar a ON a.workbook_id = d.workbook_id AND a.row_no = d.row_no
  WHERE a.workbook_id IN (SELECT workbook_id FROM converted)
)
"""

MEMORY_MAP_FIELDS_SQL = _DIAGNOSTICS_CTE + """
SELECT b.workbook_id, b.block_no, b.block, b.base_address, f.row_no, f.n, f.reg, f.reg_no,
       f.address_offset, f.size, f.field, f.bit_offset, f.bit_width, f.access,
       f.modified_write_value, f.read_action, f.reset
FROM converted_blocks b
JOIN register_fields f ON f.workbook_id = b.workbook_id AND f.sheet = b.block
"""

WORKBOOK_STATUS_SQL = _DIAGNOSTICS_CTE + """,
per_block AS (
  SELECT a.workbook_id,
    (SELECT count(*) FROM heads h WHERE h.workbook_id = a.workbook_id AND h.sheet = a.block) AS n_registers,
    (SELECT count(*) FROM register_fields f WHERE f.workbook_id = a.workbook_id AND f.sheet = a.block) AS n_fields
  FROM ar a
),
counts AS (
  SELECT workbook_id, count(*) AS n_blocks, sum(n_registers) AS n_registers, sum(n_fields) AS n_fields
  FROM per_block GROUP BY workbook_id
)
SELECT w.workbook_id,
  CASE WHEN w.workbook_id IN (SELECT workbook_id FROM converted) THEN 'converted' ELSE 'rejected' END AS status,
  (SELECT count(*) FROM diagnostics d WHERE d.workbook_id = w.workbook_id AND d.severity = 'error') AS n_errors,
  (SELECT count(*) FROM diagnostics d WHERE d.workbook_id = w.workbook_id AND d.severity = 'warning') AS n_warnings,
  CASE WHEN w.workbook_id IN (SELECT workbook_id FROM converted) THEN coalesce(c.n_blocks, 0) END AS n_blocks,
  CASE WHEN w.workbook_id IN (SELECT workbook_id FROM converted) THEN coalesce(c.n_registers, 0) END AS n_registers,
  CASE WHEN w.workbook_id IN (SELECT workbook_id FROM converted) THEN coalesce(c.n_fields, 0) END AS n_fields
FROM wb w LEFT JOIN counts c ON c.workbook_id = w.workbook_id
"""
