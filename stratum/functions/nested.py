"""Nested records: flattening API payloads into rows and columns.

Payloads arrive as JSON text with a record array somewhere inside an envelope
(``{"d": {"results": [...]}}``, ``{"data": [...]}``). These helpers parse the
text once with a declared schema (``from_json``), explode the records and turn
nested objects into plain columns. They are column expressions and
projections, so they run JVM-side with no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_column(path: str, base: Column | None = None) -> Column:
    """NULL-safe nested value for a dotted path.

    Segments are struct fields; a segment ending in ``[n]`` takes the n-th array
    element (NULL when the array is shorter or absent), e.g.
    ``"kind.labels[0].name"``.
    """
    col = base
    for seg in path.split("."):
        index = None
        if seg.endswith("]") and "[" in seg:
            seg, idx = seg[:-1].split("[", 1)
            index = int(idx)
        if seg:
            col = F.col(f"`{seg}`") if col is None else col.getField(seg)
        if index is not None:
            col = F.get(col, index)
    return col


def extract_paths(paths: Mapping[str, str], base: Column | None = None) -> list[Column]:
    """One aliased column per ``{column: path}`` entry (see ``path_column``)."""
    return [path_column(p, base).alias(name) for name, p in paths.items()]


def _leaves(t: T.DataType, prefix: tuple[str, ...]) -> list[tuple[str, ...]]:
    if isinstance(t, T.StructType):
        out = []
        for f in t.fields:
            out += _leaves(f.dataType, prefix + (f.name,))
        return out
    return [prefix]


def flatten_struct(df: DataFrame, col: str, sep: str = "_", keep: Sequence[str] = ()) -> DataFrame:
    """Expand a struct column into one column per leaf; names joined with ``sep``.

    Arrays and maps stay as they are (one level of records per call).
    """
    leaves = _leaves(df.schema[col].dataType, ())
    cols = [F.col(f"`{k}`") for k in keep]
    for path in leaves:
        c = F.col(f"`{col}`")
        for p in path:
            c = c.getField(p)
        cols.append(c.alias(sep.join(path)))
    return df.select(*cols)


def _payload_type(record_schema: T.StructType | str, record_path: Sequence[str]) -> T.DataType | str:
    """The payload type: the record array wrapped in one struct per envelope field."""
    if isinstance(record_schema, str):
        t = f"array<{record_schema}>"
        for name in reversed(list(record_path)):
            t = f"struct<`{name}`:{t}>"
        return t
    arr: T.DataType = T.ArrayType(record_schema)
    for name in reversed(list(record_path)):
        arr = T.StructType([T.StructField(name, arr)])
    return arr


def flatten_records(df: DataFrame, json_col: str, record_schema: T.StructType | str,
                    record_path: Sequence[str] = (), keep: Sequence[str] = (), sep: str = "_",
                    position_col: str | None = None) -> DataFrame:
    """One row per record of a JSON payload, nested objects spread into columns.

    ``record_path`` names the envelope fields leading to the record array
    (empty when the payload itself is the array). Envelope fields other than
    the records are dropped; ``keep`` columns of ``df`` are carried along. A
    payload with no records contributes no rows. ``position_col`` adds the
    record's 1-based place in its payload.
    """
    parsed = F.from_json(F.col(f"`{json_col}`"), _payload_type(record_schema, record_path))
    for name in record_path:
        parsed = parsed.getField(name)
    carried = [F.col(f"`{k}`") for k in keep]
    if position_col:
        exploded = df.select(*carried, F.posexplode(parsed).alias("_pos", "_rec")) \
            .withColumn(position_col, (F.col("_pos") + 1).cast("int"))
        return flatten_struct(exploded, "_rec", sep, list(keep) + [position_col])
    exploded = df.select(*carried, F.explode(parsed).alias("_rec"))
    return flatten_struct(exploded, "_rec", sep, keep)


def explode_children(df: DataFrame, parent_key: str, child_path: str, child_col: str = "child",
                     keep: Sequence[str] = (), key_col: str | None = None) -> DataFrame:
    """One row per child with its parent's key.

    ``parent_key`` and ``child_path`` are paths as in ``path_column``. A parent
    whose key is NULL or empty is dropped; a parent with an empty or missing
    child array keeps one row with a NULL child (``explode_outer``). The key
    column is named ``key_col`` (default: the key path's last field).
    """
    key = path_column(parent_key)
    rows = df.filter(key.isNotNull() & (key.cast("string") != ""))
    return rows.select(key.alias(key_col or parent_key.split(".")[-1].split("[")[0]),
                       *[F.col(f"`{k}`") for k in keep],
                       F.explode_outer(path_column(child_path)).alias(child_col))
