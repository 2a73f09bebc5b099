"""Address blocks and their registers written once more as plain SQL for DuckDB.

Like ``register_sql``, these statements restate the DataFrame operators of
``blocks`` over the corpus tables registered as views under their own names,
so tests can compare the two engines.
"""

from __future__ import annotations

from regloom.operators.register_sql import REGISTER_CHAIN_CTE

# Register sheets: every sheet that is neither the vendor sheet nor the address map.
_REGISTER_SHEETS = """
register_sheets AS (
  SELECT DISTINCT workbook_id, sheet FROM sheet_index WHERE sheet NOT IN ('version', 'address_map')
),
blocks AS (
  SELECT DISTINCT workbook_id, CAST(row_no AS BIGINT) AS block_no, block AS name FROM address_rows
),
register_counts AS (
  SELECT workbook_id, sheet, count(*) AS n_registers FROM heads GROUP BY ALL
)
"""

ADDRESS_BLOCKS_SQL = """
SELECT DISTINCT workbook_id, CAST(row_no AS BIGINT) AS block_no, block AS name,
       "offset" AS base_address, "range", '32' AS width
FROM address_rows
"""

COMPONENT_HEADER_SQL = """
SELECT workbook_id, arg_min(vendor, row_no) AS vendor, arg_min(library, row_no) AS library,
       arg_min(name, row_no) AS name, arg_min(version, row_no) AS version
FROM (SELECT DISTINCT * FROM vendor_rows
      QUALIFY row_no = min(row_no) OVER (PARTITION BY workbook_id))
GROUP BY workbook_id
"""

BLOCKS_WITHOUT_SHEET_SQL = """
WITH register_sheets AS (
  SELECT DISTINCT workbook_id, sheet FROM sheet_index WHERE sheet NOT IN ('version', 'address_map')
)
SELECT DISTINCT a.workbook_id, CAST(a.row_no AS BIGINT) AS block_no, a.block AS name
FROM address_rows a
WHERE NOT EXISTS (SELECT 1 FROM register_sheets s
                  WHERE s.workbook_id = a.workbook_id AND s.sheet = a.block)
"""

BLOCK_REGISTER_COUNTS_SQL = REGISTER_CHAIN_CTE.rstrip() + "," + _REGISTER_SHEETS + """
SELECT b.workbook_id, b.block_no, b.name, coalesce(c.n_registers, 0) AS n_registers
FROM blocks b
JOIN register_sheets s ON s.workbook_id = b.workbook_id AND s.sheet = b.name
LEFT JOIN register_counts c ON c.workbook_id = b.workbook_id AND c.sheet = b.name
"""

UNATTACHED_SHEETS_SQL = REGISTER_CHAIN_CTE.rstrip() + "," + _REGISTER_SHEETS + """
SELECT s.workbook_id, s.sheet, coalesce(c.n_registers, 0) AS n_registers
FROM register_sheets s
LEFT JOIN register_counts c ON c.workbook_id = s.workbook_id AND c.sheet = s.sheet
WHERE NOT EXISTS (SELECT 1 FROM blocks b WHERE b.workbook_id = s.workbook_id AND b.name = s.sheet)
"""
