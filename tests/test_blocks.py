"""Address blocks, component identity and block-to-sheet matching against DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from regloom.operators import block_sql, register_sql
from regloom.plans import queries as q

CASES = [
    (q.address_blocks, block_sql.ADDRESS_BLOCKS_SQL),
    (q.component_header, block_sql.COMPONENT_HEADER_SQL),
    (q.blocks_without_sheet, block_sql.BLOCKS_WITHOUT_SHEET_SQL),
    (q.block_register_counts, block_sql.BLOCK_REGISTER_COUNTS_SQL),
    (q.unattached_sheets, block_sql.UNATTACHED_SHEETS_SQL),
    (q.access_type, register_sql.ACCESS_TYPE_SQL),
    (q.base_address, register_sql.BASE_ADDRESS_SQL),
    (q.bit_offset, register_sql.BIT_OFFSET_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(query(spark, folder), duck(folder, sql))
