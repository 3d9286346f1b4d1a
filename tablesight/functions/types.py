"""Type tests and canonical column values.

Numeric means an integer, floating or decimal type; booleans are categorical.
NaN is a missing value everywhere, exactly like NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CATEGORICAL = (
    T.StringType,
    T.CharType,
    T.VarcharType,
    T.BooleanType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_text(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.CharType, T.VarcharType))


def column_kind(dt: T.DataType) -> str:
    """'numeric', 'categorical' (text, boolean, date, time) or 'other' (arrays, structs, maps)."""
    if is_numeric(dt):
        return "numeric"
    if isinstance(dt, _CATEGORICAL):
        return "categorical"
    return "other"


def type_name(dt: T.DataType) -> str:
    """Spark's short type name: int, bigint, double, string, array<string>, timestamp_ntz ..."""
    return dt.simpleString()


def field_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def categorical_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if column_kind(f.dataType) == "categorical" and f.name not in exclude
    ]


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Raise naming every requested column the frame lacks (names are case-sensitive)."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"columns not found: {missing}")


def as_double(name: str, dt: T.DataType) -> Column:
    """The column as double with NaN turned into NULL."""
    c = F.col(name).cast("double")
    if is_floating(dt) or isinstance(dt, T.DecimalType):
        return F.nanvl(c, F.lit(None).cast("double"))
    return c


def is_missing(name: str, dt: T.DataType) -> Column:
    c = F.col(name)
    if is_floating(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def canonical_text(name: str, dt: T.DataType) -> Column:
    """One text per distinct value, NULL for a missing one.

    Text stays exactly as stored; booleans become true/false; floating values
    compare by value (NaN is missing, -0.0 equals 0.0); arrays, structs and maps
    become their JSON text with elements in stored order.
    """
    c = F.col(name)
    if is_text(dt):
        return c.cast("string")
    if is_floating(dt):
        d = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        return F.when(d == 0, F.lit("0.0")).otherwise(d.cast("string"))
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column (top level)."""
    out = []
    for f in df.schema.fields:
        if is_floating(f.dataType):
            out.append(
                F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).cast(f.dataType).alias(f.name)
            )
        else:
            out.append(F.col(f.name))
    return df.select(*out)


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def canonical_key(name: str, dt: T.DataType) -> Column:
    """A grouping key equal for equal values and NULL for a missing one, without text conversion.

    Integers group as longs, floating values as doubles (NaN missing, -0.0
    equal to 0.0); everything else groups by its canonical text. Use it where
    only distinctness matters; use ``canonical_text`` where values are shown.
    """
    c = F.col(name)
    if isinstance(dt, _INTEGRAL):
        return c.cast("long")
    if is_floating(dt):
        d = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        return F.when(d == 0, F.lit(0.0)).otherwise(d)
    return canonical_text(name, dt)
