"""Nested data: exploding arrays and flattening structs by schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_structs(df: DataFrame, prefix: str | None = None, depth: int = 1) -> DataFrame:
    """Promote struct fields ``depth`` levels, one level per step.

    Each step keeps plain columns first, then the children of every struct
    column named ``parent_child`` (or ``prefix + child`` when ``prefix`` is
    non-empty). Arrays stay as they are. Duplicate output names raise
    ``ValueError`` instead of silently shadowing a column.
    """
    for _ in range(depth):
        plain, nested = [], []
        for field in df.schema.fields:
            if isinstance(field.dataType, T.StructType):
                for child in field.dataType.fields:
                    name = (prefix + child.name) if prefix else f"{field.name}_{child.name}"
                    nested.append(F.col(field.name).getField(child.name).alias(name))
            else:
                plain.append(F.col(field.name))
        if not nested:
            break
        out = df.select(*plain, *nested)
        dupes = {c for c in out.columns if out.columns.count(c) > 1}
        if dupes:
            raise ValueError(f"flattening gives duplicate columns: {sorted(dupes)}")
        df = out
    return df


def explode_pairs(df: DataFrame, left: str, right: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (element of ``left``, element of ``right``) within each row.

    NULL or empty arrays give no rows; repeated elements give repeated rows.
    """
    return (df.select(*keep, F.explode(left).alias(left), right)
            .select(*keep, left, F.explode(right).alias(right)))


def expand_struct(df: DataFrame, *structs: str) -> DataFrame:
    """Promote the fields of the given struct columns next to the other columns.

    Field names are kept as they are (``select('s.*')``); a name that collides
    with another column raises ``ValueError``.
    """
    keep = [c for c in df.columns if c not in structs]
    out = df.select(*keep, *[f"{s}.*" for s in structs])
    dupes = sorted({c for c in out.columns if out.columns.count(c) > 1})
    if dupes:
        raise ValueError(f"expanding {structs} gives duplicate columns: {dupes}")
    return out
