"""Column expressions shared by the jobs; all are built-in Spark SQL functions."""

from stationflow.functions.numbers import coerce_double, coerce_int, is_double_literal, is_int_literal
from stationflow.functions.stamps import (
    DEFAULT_STAMP_PATTERN,
    epoch_floor,
    write_stamp,
)
from stationflow.functions.text import (
    decode_utf8,
    encode_payload,
    split_fields,
    strip_wire_quotes,
)

__all__ = [
    "DEFAULT_STAMP_PATTERN",
    "coerce_double",
    "coerce_int",
    "decode_utf8",
    "encode_payload",
    "epoch_floor",
    "is_double_literal",
    "is_int_literal",
    "split_fields",
    "strip_wire_quotes",
    "write_stamp",
]
