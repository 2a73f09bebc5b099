"""Column expressions for register-map text; all run inside the JVM."""

from regloom.functions.access import access_type, read_effect, write_effect, is_known_code
from regloom.functions.parse import (
    array_spec,
    base_address,
    bit_offset,
    bound_overflows,
    hex_text,
    int_text,
)

__all__ = [
    "access_type",
    "array_spec",
    "base_address",
    "bit_offset",
    "bound_overflows",
    "hex_text",
    "int_text",
    "is_known_code",
    "read_effect",
    "write_effect",
]
