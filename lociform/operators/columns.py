"""Column-level DataFrame operators: renames, projections, casts and row filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lociform.functions.contig import is_scaffold

# Type names accepted in column specs (any case) and their Spark types.
SPEC_TYPES = {"TEXT": "string", "STRING": "string", "INT32": "int", "INT16": "smallint",
              "INT64": "bigint", "FLOAT32": "float", "FLOAT64": "double", "BOOL": "boolean",
              "BOOLEAN": "boolean", "INTEGER": "int", "FLOAT": "float", "FLAG": "boolean"}


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; a source column that is absent is ignored (names may hold spaces or '#')."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    first: Sequence[str] = ()) -> DataFrame:
    """Keep (``keep``), drop (``drop``) and move ``first`` columns to the front."""
    cols = [c for c in (keep if keep is not None else df.columns) if c not in drop]
    lead = [c for c in first if c in cols]
    return df.select(*[F.col(f"`{c}`") for c in lead + [c for c in cols if c not in lead]])


def select_ordinals(df: DataFrame, ranges: Sequence[int | tuple[int, int]]) -> DataFrame:
    """Keep columns by 1-based number or inclusive range, in file order."""
    wanted: set[int] = set()
    for r in ranges:
        lo, hi = (r, r) if isinstance(r, int) else r
        wanted.update(range(lo, hi + 1))
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns, start=1) if i in wanted])


def parse_column_spec(spec: str) -> tuple[str, str, str | None]:
    """``source[/target][:TYPE]`` to ``(source, target, Spark type or None)``."""
    head, _, typ = spec.partition(":")
    source, _, target = head.partition("/")
    return source, target or source, SPEC_TYPES[typ.upper()] if typ else None


def apply_column_spec(df: DataFrame, specs: Sequence[str], exclude: Sequence[str] = (),
                      keep_unlisted: bool = True) -> DataFrame:
    """Rename and cast by ``source[/target][:TYPE]``; drop ``exclude``; keep or drop unlisted columns.

    Casts use ``try_cast``: text that does not parse becomes null.
    """
    parsed = {src: (tgt, typ) for src, tgt, typ in map(parse_column_spec, specs)}
    out = []
    for c in df.columns:
        if c in exclude:
            continue
        if c in parsed:
            tgt, typ = parsed[c]
            col = F.col(f"`{c}`")
            out.append((col.try_cast(typ) if typ else col).alias(tgt))
        elif keep_unlisted:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def with_constant_contig(df: DataFrame, name: str = "M", column: str = "chr") -> DataFrame:
    """Add a contig column for sources that describe one contig only (mitochondrial feeds)."""
    return df.withColumn(column, F.lit(name))


def narrow_floats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast the named columns, or every double column, to float32 in one projection."""
    targets = set(columns) if columns is not None else {c for c, t in df.dtypes if t == "double"}
    return df.select(*[F.col(f"`{c}`").cast("float").alias(c) if c in targets else F.col(f"`{c}`")
                       for c in df.columns])


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop a row when any of ``columns`` is null."""
    return df.dropna("any", subset=list(columns))


def drop_placeholder_rows(df: DataFrame, columns: Sequence[str], placeholder: str = ".") -> DataFrame:
    """Drop rows where any of ``columns`` is exactly the placeholder text."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(f"`{c}`").eqNullSafe(placeholder)
    return df.filter(~cond)


def drop_scaffolds(df: DataFrame, column: str = "chr") -> DataFrame:
    """Drop rows on RefSeq scaffolds (``NT_``, ``NW_``)."""
    return df.filter(~F.coalesce(is_scaffold(F.col(column)), F.lit(False)))


def split_assemblies(df: DataFrame, coordinates: Mapping[str, tuple[str, str]],
                     shared: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """One row per assembly from a table carrying several coordinate sets.

    ``coordinates`` maps an assembly to its ``(chr column, pos column)``; each
    assembly's rows keep ``shared`` columns and drop rows where any of its own
    coordinates or ``required`` columns is null.  The result has ``genome, chr,
    pos`` and the shared columns, built with one ``inline`` (no union of scans).
    """
    structs = [F.struct(F.lit(g).alias("genome"), F.col(f"`{c}`").alias("chr"),
                        F.col(f"`{p}`").cast("bigint").alias("pos"))
               for g, (c, p) in coordinates.items()]
    out = df.select(*[F.col(f"`{c}`") for c in shared], F.inline(F.array(*structs)))
    return out.dropna("any", subset=["chr", "pos", *required])
