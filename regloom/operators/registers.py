"""The register chain: from raw sheet rows to bit fields and registers.

The steps run in this order, because each one changes what the next sees:

1. ``forward_fill``       -- resolve merged and blank cells from the row above.
2. ``address_groups``     -- per address text: summed width (``size``), byte
   ``stride`` and the first register name (``head``).
3. ``expand_arrays``      -- one row per array index ``n``.
4. ``drop_unusable_rows`` -- keep array elements with an index and plain rows
   with a named field.
5. ``place_elements``     -- final register name and address of every row.
6. ``drop_reserved``      -- remove reserved bit fields.
7. ``field_records`` and ``group_registers`` -- shape fields and registers.

Rows carry ``(workbook_id, sheet, row_no)`` and, after expansion, ``n``; all
order-dependent results are keyed on ``(row_no, n)``, never on text.

A sheet of ordinary length is brought together once, and its addresses and
registers are worked out by windows over its rows where they are.  A sheet of
more than ``SHEET_ROWS`` rows is spread over many tasks instead: its groups by
address or register are aggregates with map-side partial steps, joined back
to the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regloom.functions import access_type, read_effect, write_effect
from regloom.functions.parse import (
    array_spec,
    base_address,
    bit_offset,
    hex_text,
    int_text,
    is_reserved_name,
)
from regloom.operators.ordered import DEFAULT_CHUNK_ROWS, fill_within, forward_fill as fill_down, ordinal
from regloom.session import materialize, materialize_by

SHEET_KEY = ("workbook_id", "sheet")
# The same for windows and groups in a sheet: short texts that tell rows apart are compared first.
_WITHIN = ("sheet", "workbook_id")
ROW_KEY = ("workbook_id", "sheet", "row_no")
ELEMENT_KEY = ("workbook_id", "sheet", "row_no", "n")

FILL_COLUMNS = ("addr", "reg", "field", "bit", "width", "attribute", "default", "description")
# The columns the chain itself reads; descriptions are only carried by
# ``forward_fill`` when asked for.
CHAIN_COLUMNS = FILL_COLUMNS[:-1]

# What registers and documents take from the numbered fields.
NUMBERED = (
    *ELEMENT_KEY, "element_reg", "first_row_no", "first_n", "address_offset", "reg_size", "reg_no",
    "field", "bit", "width", "attribute", "default",
)

# Arrays are expanded in two levels: first into blocks of this many indices,
# then each block into its indices, so no single row builds a huge array.
INDEX_BLOCK = 4096

# Sheets with more rows are spread over many tasks; spreadsheet files have no more than this.
SHEET_ROWS = 1 << 20

# Rows that a task gets on average, at most, so that it can sort them in memory.
TASK_ROWS = 1 << 18


def forward_fill(
    register_rows: DataFrame,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    columns: tuple[str, ...] = FILL_COLUMNS,
) -> DataFrame:
    """Fill each null cell of a register sheet with the nearest value above.

    Rows sharing (workbook_id, sheet, row_no) are exact copies; one is kept,
    inside the fill's own pass.  Filling covers every sheet column in
    ``columns`` and crosses register boundaries; empty strings are values and
    stay.  Sheets never fill one another.
    """
    return fill_down(_keyed(register_rows, columns), SHEET_KEY, "row_no", columns, chunk_rows, copies=True)


def _keyed(register_rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    keys = F.col("workbook_id").isNotNull() & F.col("sheet").isNotNull() & F.col("row_no").isNotNull()
    return register_rows.select(*ROW_KEY, *columns).filter(keys)


def address_groups(filled: DataFrame) -> DataFrame:
    """One row per (workbook_id, sheet, filled addr text), null addr included.

    ``size`` sums WIDTH read as a 32-bit integer over every row at that
    address, reserved and later-dropped rows included; ``stride`` is
    ``floor(size / 8)``; ``head`` is the filled REG of the address's first row,
    even when that is null.  The array notation of ``head`` (``is_array``,
    ``stem``, ``start``, ``end``) and the parsed ``base`` of an array's address are
    computed here, once per address rather than once per row.
    """
    size, head = _address_summary()
    return _with_spec(filled.groupBy(*SHEET_KEY, "addr").agg(size.alias("size"), head.alias("head")))


def size_whole_sheets(filled: DataFrame) -> DataFrame:
    """Each filled row with its address group, from windows over the rows of its sheet."""
    address = Window.partitionBy("addr", *_WITHIN)
    size, head = _address_summary()
    return _with_spec(filled.select("*", size.over(address).alias("size"), head.over(address).alias("head")))


def _address_summary() -> tuple[Column, Column]:
    """``size`` and ``head`` of the rows of an address."""
    return F.sum(int_text("width")), F.min_by("reg", "row_no")


def _with_spec(grouped: DataFrame) -> DataFrame:
    size = F.col("size")
    spec = array_spec("head")
    is_array = spec["is_array"]
    # Few registers are arrays, and only their names and addresses are taken apart.
    return grouped.select(
        "*",
        ((size - F.pmod(size, F.lit(8))) / 8).cast("long").alias("stride"),
        is_array.alias("is_array"),
        *[F.when(is_array, spec[part]).alias(part) for part in ("stem", "start", "end")],
        F.when(is_array, base_address("addr")).alias("base"),
    )


def attach_address_groups(filled: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each filled row to its address group (null addr matches null)."""
    g = groups.select(
        F.col("workbook_id").alias("_g_wb"),
        F.col("sheet").alias("_g_sheet"),
        F.col("addr").alias("_g_addr"),
        "size", "stride", "head", "is_array", "stem", "start", "end", "base",
    )
    cond = [
        filled["workbook_id"] == g["_g_wb"],
        filled["sheet"] == g["_g_sheet"],
        filled["addr"].eqNullSafe(g["_g_addr"]),
    ]
    return filled.join(g, on=cond, how="inner").drop("_g_wb", "_g_sheet", "_g_addr")


def expand_arrays(sized: DataFrame) -> DataFrame:
    """Repeat array rows once per index ``n`` from start to end, inclusive.

    Rows that are not arrays, arrays without both bounds and arrays whose
    start exceeds their end pass once with a null ``n``.
    """
    start = F.col("start").cast("long")
    end = F.col("end").cast("long")
    usable = F.col("is_array") & start.isNotNull() & end.isNotNull() & (start <= end)
    block = F.lit(INDEX_BLOCK).cast("long")
    first_block = F.floor(start / block)
    blocks = sized.withColumn(
        "_block", F.explode_outer(F.when(usable, F.sequence(first_block, F.floor(end / block))))
    )
    first = F.greatest(start, F.col("_block") * block).cast("int")
    last = F.least(end, F.col("_block") * block + block - 1).cast("int")
    indices = F.when(F.col("_block").isNotNull(), F.sequence(first, last))
    return blocks.withColumn("n", F.explode_outer(indices)).drop("_block")


def drop_unusable_rows(expanded: DataFrame) -> DataFrame:
    """Keep array rows with an index and plain rows with a non-empty field.

    Rows with a null ``is_array`` (a null first name at their address) go.
    """
    array_row = F.col("is_array") & F.col("n").isNotNull()
    plain_row = ~F.col("is_array") & F.col("field").isNotNull() & (F.col("field") != "")
    return expanded.filter(array_row | plain_row)


def place_elements(usable: DataFrame) -> DataFrame:
    """Give each kept row its register ``address`` and register name ``reg``.

    Array elements get ``base + n * stride`` in hex (the index itself, not its
    distance from start) and ``<stem>_<n>``; plain rows keep their filled text.
    An address without any integer width has size 0, so its elements share the base.
    """
    n = F.col("n").cast("long")
    offset = F.try_add(F.col("base"), F.try_multiply(n, F.coalesce("stride", F.lit(0))))
    return usable.select(
        "*",
        F.when(F.col("is_array"), hex_text(offset)).otherwise(F.col("addr")).alias("address"),
        F.when(F.col("is_array"), F.concat(F.col("stem"), F.lit("_"), F.col("n").cast("string")))
        .otherwise(F.col("reg"))
        .alias("element_reg"),
    )


def drop_reserved(placed: DataFrame) -> DataFrame:
    """Remove rows whose field is reserved or null."""
    return placed.filter(~is_reserved_name("field"))


def field_records(surviving: DataFrame) -> DataFrame:
    """Shape each surviving row into a bit field."""
    return surviving.select(
        *ELEMENT_KEY,
        F.col("field").alias("name"),
        bit_offset("bit").alias("bit_offset"),
        F.col("width").alias("bit_width"),
        access_type("attribute").alias("access"),
        write_effect("attribute").alias("modified_write_value"),
        read_effect("attribute").alias("read_action"),
        F.col("default").alias("reset"),
    )


def _first_rows(surviving: DataFrame) -> DataFrame:
    """Per register: address, size and key of its first row by (row_no, n)."""
    first = F.min(F.struct("row_no", "n", "address", "size"))
    return surviving.groupBy(*SHEET_KEY, F.col("element_reg").alias("reg")).agg(
        first.alias("_first")
    ).select(
        *SHEET_KEY,
        "reg",
        F.col("_first.row_no").alias("first_row_no"),
        F.col("_first.n").alias("first_n"),
        F.col("_first.address").alias("address_offset"),
        F.col("_first.size").alias("size"),
    )


def register_heads(surviving: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per register: ``reg_no``, ``address_offset`` and ``size``.

    ``reg_no`` ranks registers in a sheet by their first row, from 0.
    """
    heads = _first_rows(surviving)
    return ordinal(heads, SHEET_KEY, ["first_row_no", "first_n"], "reg_no", chunk_rows)


def number_whole_sheets(surviving: DataFrame) -> DataFrame:
    """Each surviving row with its register's head, from windows over the rows of its sheet."""
    first = F.min(F.struct("row_no", "n", "address", "size")).over(Window.partitionBy("element_reg", *_WITHIN))
    rows = surviving.select("*", first.alias("_first"))
    rank = F.dense_rank().over(Window.partitionBy(*SHEET_KEY).orderBy("_first.row_no", "_first.n"))
    return rows.select(
        *surviving.columns,
        F.col("_first.row_no").alias("first_row_no"),
        F.col("_first.n").alias("first_n"),
        F.col("_first.address").alias("address_offset"),
        F.col("_first.size").alias("reg_size"),
        (rank - 1).alias("reg_no"),
    )


def attach_heads(surviving: DataFrame, heads: DataFrame) -> DataFrame:
    """Join each surviving row to the head of its register (a null name matches null)."""
    h = heads.select(
        F.col("workbook_id").alias("_h_wb"), F.col("sheet").alias("_h_sheet"), F.col("reg").alias("_h_reg"),
        "first_row_no", "first_n", "address_offset", F.col("size").alias("reg_size"), "reg_no",
    )
    same = [
        surviving["workbook_id"] == h["_h_wb"],
        surviving["sheet"] == h["_h_sheet"],
        surviving["element_reg"].eqNullSafe(h["_h_reg"]),
    ]
    return surviving.join(h, on=same, how="inner").drop("_h_wb", "_h_sheet", "_h_reg")


def group_registers(numbered: DataFrame) -> DataFrame:
    """One row per register with its fields in (row_no, n) order, repeats kept."""
    fields = F.array_sort(F.collect_list(F.struct("row_no", "n", "field")))
    head = [F.col("element_reg").alias("reg"), "reg_no", "address_offset", F.col("reg_size").alias("size")]
    return numbered.filter("element_reg is not null").groupBy(*SHEET_KEY, *head).agg(
        F.transform(fields, lambda x: x["field"]).alias("fields")
    )


def group_whole_sheets(surviving: DataFrame) -> DataFrame:
    """``group_registers`` for surviving rows whose sheets each lie in one task.

    Rows are brought together once, by register; only registers are numbered.
    """
    fields = F.array_sort(F.collect_list(F.struct("row_no", "n", "field")))
    registers = surviving.groupBy(F.col("element_reg").alias("reg"), *_WITHIN).agg(
        F.min(F.struct("row_no", "n", "address", "size")).alias("_first"),
        F.transform(fields, lambda x: x["field"]).alias("fields"),
    )
    place = F.row_number().over(Window.partitionBy(*SHEET_KEY).orderBy("_first.row_no", "_first.n"))
    return registers.select("*", (place - 1).alias("reg_no")).filter("reg is not null").select(
        *SHEET_KEY, "reg", "reg_no", F.col("_first.address").alias("address_offset"), F.col("_first.size").alias("size"), "fields"
    )


def _survivors(sized: DataFrame) -> DataFrame:
    return drop_reserved(place_elements(drop_unusable_rows(expand_arrays(sized))))


def _register_fields(numbered: DataFrame) -> DataFrame:
    return numbered.filter("element_reg is not null").select(
        *ELEMENT_KEY,
        F.col("element_reg").alias("reg"),
        "reg_no",
        "address_offset",
        F.col("reg_size").alias("size"),
        "field",
        bit_offset("bit").alias("bit_offset"),
        F.col("width").alias("bit_width"),
        access_type("attribute").alias("access"),
        write_effect("attribute").alias("modified_write_value"),
        read_effect("attribute").alias("read_action"),
        F.col("default").alias("reset"),
    )


class RegisterChain:
    """Lazily built stages of the register chain for one set of register rows.

    Every stage is a DataFrame; queries pick the stage they report.  The
    filled rows feed all later stages.  With ``materialize`` (the default)
    they are written as Parquet into the session's shared checkpoint folder
    when first used and read back, so their work is done once, later plans
    stay short, and a lost executor costs a re-read rather than a
    recomputation.  The later stages of a sheet follow from its filled rows
    without another shuffle, so they are not stored.
    """

    def __init__(
        self,
        register_rows: DataFrame,
        chunk_rows: int = DEFAULT_CHUNK_ROWS,
        materialize: bool = True,
        sheet_rows: int = SHEET_ROWS,
        read_once: bool = False,
    ):
        """``register_rows`` as read; copies are reduced to one row per key here.

        With ``read_once`` the filled rows of ordinary sheets are not stored.
        It is for results that take them once, in the task that filled them.
        """
        self.register_rows = register_rows
        self.chunk_rows = chunk_rows
        self.materialize = materialize
        self.sheet_rows = sheet_rows
        self.read_once = read_once

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.materialize else df

    @cached_property
    def filled(self) -> DataFrame:
        """Filled rows without descriptions, as the rest of the chain reads them."""
        return self._stage(lambda: self._whole_filled, lambda: self._spread_filled)

    @cached_property
    def filled_with_description(self) -> DataFrame:
        """Filled rows including the description column."""
        return forward_fill(self.register_rows, self.chunk_rows, FILL_COLUMNS)

    def of_sheets(self, sheets: DataFrame) -> RegisterChain:
        """The chain of the ``(workbook_id, sheet)`` in ``sheets`` alone; it shares the filled rows."""
        part = RegisterChain(self.register_rows, self.chunk_rows, self.materialize, self.sheet_rows)
        part._sheet_sizes, part._large_sheets = self._sheet_sizes, self._large_sheets
        part._whole_filled = self._whole_filled.join(sheets, list(SHEET_KEY), "left_semi")
        if self._large_sheets is not None:
            part._spread_filled = self._spread_filled.join(sheets, list(SHEET_KEY), "left_semi")
        return part

    @cached_property
    def _rows_per_sheet(self) -> DataFrame:
        return _keyed(self.register_rows, ()).groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("_rows"))

    @cached_property
    def _sheet_sizes(self) -> tuple[int, int]:
        """Rows of all sheets, and of the largest."""
        total, largest = self._rows_per_sheet.agg(F.sum("_rows"), F.max("_rows")).first()
        return total or 0, largest or 0

    @cached_property
    def _large_sheets(self) -> DataFrame | None:
        """Keys of the sheets that are spread over many tasks, if there are any."""
        if self._sheet_sizes[1] <= self.sheet_rows:
            return None
        large = self._rows_per_sheet.where(F.col("_rows") > self.sheet_rows)
        return self._kept(large.select(*SHEET_KEY), "large-sheets")

    @property
    def _buckets(self) -> int:
        """Parts that whole sheets are dealt to: as many as the session's shuffles have, or more for many rows."""
        shuffles = int(self.register_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return max(shuffles, -(-self._sheet_sizes[0] // TASK_ROWS))

    def _stage(self, whole: Callable[[], DataFrame], spread: Callable[[], DataFrame]) -> DataFrame:
        """The rows of a stage: of ordinary sheets, and of large ones if there are any."""
        return whole() if self._large_sheets is None else whole().unionByName(spread())

    @cached_property
    def _whole_filled(self) -> DataFrame:
        rows = _keyed(self.register_rows, CHAIN_COLUMNS)
        if self._large_sheets is not None:
            rows = rows.join(self._large_sheets, list(SHEET_KEY), "left_anti")
        # The only time that the rows of ordinary sheets are moved.
        dealt = rows.repartition(self._buckets, *SHEET_KEY)
        filled = fill_within(dealt, SHEET_KEY, "row_no", CHAIN_COLUMNS, copies=True)
        if self.read_once or not self.materialize:
            return filled
        return materialize_by(filled, "filled", self._buckets, *SHEET_KEY)

    @cached_property
    def _spread_filled(self) -> DataFrame:
        rows = self.register_rows.join(self._large_sheets, list(SHEET_KEY), "left_semi")
        return self._kept(forward_fill(rows, self.chunk_rows, CHAIN_COLUMNS), "filled-large")

    @cached_property
    def _whole_sized(self) -> DataFrame:
        return size_whole_sheets(self._whole_filled)

    @cached_property
    def _spread_sized(self) -> DataFrame:
        return attach_address_groups(self._spread_filled, address_groups(self._spread_filled))

    @cached_property
    def sized(self) -> DataFrame:
        return self._stage(lambda: self._whole_sized, lambda: self._spread_sized)

    @cached_property
    def expanded(self) -> DataFrame:
        return expand_arrays(self.sized)

    @cached_property
    def usable(self) -> DataFrame:
        return drop_unusable_rows(self.expanded)

    @cached_property
    def placed(self) -> DataFrame:
        return place_elements(self.usable)

    @cached_property
    def surviving(self) -> DataFrame:
        return drop_reserved(self.placed)

    @cached_property
    def numbered(self) -> DataFrame:
        """Every surviving field with the number, address, size and first row of its register."""
        return self._stage(lambda: self._whole_numbered, lambda: self._spread_numbered)

    @cached_property
    def _whole_numbered(self) -> DataFrame:
        return number_whole_sheets(_survivors(self._whole_sized))

    @cached_property
    def _spread_numbered(self) -> DataFrame:
        surviving = self._kept(_survivors(self._spread_sized), "surviving")
        return attach_heads(surviving, self._kept(register_heads(surviving, self.chunk_rows), "heads"))

    def store_numbered(self) -> None:
        """Write what the documents take from ``numbered``, for jobs that read it several times.

        Call it before ``heads`` or ``register_fields`` are first used.
        """
        if self.materialize:
            self._whole_numbered = materialize_by(
                self._whole_numbered.select(*NUMBERED), "numbered", self._buckets, *SHEET_KEY
            )
            self.numbered = self._stage(lambda: self._whole_numbered, lambda: self._spread_numbered.select(*NUMBERED))

    def check_fields(self, check: Callable[..., DataFrame]) -> DataFrame:
        """``check`` of ``register_fields``; it is told by ``whole_sheets`` if each sheet lies in one task."""
        return self._stage(
            lambda: check(_register_fields(self._whole_numbered), whole_sheets=True),
            lambda: check(_register_fields(self._spread_numbered), whole_sheets=False),
        )

    @cached_property
    def fields(self) -> DataFrame:
        return field_records(self.surviving)

    @cached_property
    def heads(self) -> DataFrame:
        """One row per register, taken from its first field."""
        first = (F.col("row_no") == F.col("first_row_no")) & F.col("n").eqNullSafe(F.col("first_n"))
        return self.numbered.filter(first).select(
            *SHEET_KEY, F.col("element_reg").alias("reg"), "first_row_no", "first_n",
            "address_offset", F.col("reg_size").alias("size"), "reg_no",
        )

    @cached_property
    def registers(self) -> DataFrame:
        """One row per register with its fields."""
        return self._stage(
            lambda: group_whole_sheets(_survivors(self._whole_sized)), lambda: group_registers(self._spread_numbered)
        )

    @cached_property
    def register_fields(self) -> DataFrame:
        """Every surviving field with its register's name, number, address and size."""
        return _register_fields(self.numbered)

    @cached_property
    def register_counts(self) -> DataFrame:
        """Number of registers per (workbook_id, sheet)."""
        return self.heads.groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("n_registers"))

    @cached_property
    def field_counts(self) -> DataFrame:
        """Number of surviving fields (rows of ``register_fields``) per (workbook_id, sheet)."""
        return self.surviving.groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("n_fields"))
