"""CSV payloads of flat rows: encode with ``to_csv``, decode with ``from_csv``.

Arrays and structs cannot travel as CSV, so only flat schemas are accepted.
Padding is kept on both sides; plain CSV still cannot tell a null from an
empty string, and both decode as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
}


def _require_flat(schema: T.StructType) -> None:
    for field in schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            raise ValueError(f"CSV cannot carry the nested field {field.name}")


def encode_csv(*cols: Column) -> Column:
    """One CSV line per row from flat columns, quoting fields that need it."""
    return F.to_csv(F.struct(*cols), CSV_OPTIONS)


def decode_csv(col: Column | str, schema: T.StructType) -> Column:
    """Parse CSV lines into a struct of the flat ``schema``; unparsable fields become null."""
    _require_flat(schema)
    c = F.col(col) if isinstance(col, str) else col
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return F.from_csv(c, ddl, {**CSV_OPTIONS, "mode": "PERMISSIVE"})
