"""Safe column references and type classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, MapType, StructType, TimestampType

# Spark simple type names that count as numerical in profiling and validation.
NUMERICAL_TYPE_NAMES = ("int", "bigint", "float", "double")


def col(name: str) -> Column:
    """Reference a column by its exact name, even if it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def value_text(name: str, dtype: DataType) -> Column:
    """A column as text that is equal for two values exactly when they are (NaN = NaN, -0.0 = 0.0)."""
    value = col(name)
    if is_floating(dtype):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)
    elif isinstance(dtype, TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def value_digest(name: str, dtype: DataType) -> Column:
    """At most 32 bytes that are equal for two values exactly when they are; null for null."""
    nested = isinstance(dtype, (ArrayType, MapType, StructType))
    text = F.when(col(name).isNotNull(), F.to_json(F.struct(col(name)))) if nested else value_text(name, dtype)
    # A digest is longer than any text that stands for itself.
    return F.when(F.octet_length(text) < 32, text.cast("binary")).otherwise(F.unhex(F.sha2(text.cast("binary"), 256)))


def row_key(schema: StructType) -> Column:
    """A key that is equal for two rows exactly when all their columns are (null = null).

    It is the SHA-256 digest of the plain values, each with its length before
    it so that no two different rows read alike.  Nested values stand beside
    the digest as they are.
    """
    nested = [f for f in schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    parts = []
    for f in schema.fields:
        if f not in nested:
            text = value_text(f.name, f.dataType)
            parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    digest = F.unhex(F.sha2(F.concat(F.lit(""), *parts).cast("binary"), 256))
    return F.struct(digest, *(col(f.name) for f in nested)) if nested else digest
