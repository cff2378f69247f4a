"""JSON text as values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructType

# Type names that Spark gives to JSON numbers, and to those without a fraction.
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_WHOLE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def json_object(text: Column | str) -> Column:
    """A text that is exactly one JSON object, as VARIANT; anything else is NULL.

    Spark's parser stops after the first value. The text is therefore parsed as the first
    element of an array that ends with a hash of the text. A text that closes the array itself
    can't put its own hash there, and further values in the text push the hash back.
    """
    text = F.col(text) if isinstance(text, str) else text
    seal = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')))
    value = F.try_variant_get(wrapped, "$[0]", "variant")
    sealed = F.try_variant_get(wrapped, "$[1]", "string") == seal
    return F.when(sealed & F.schema_of_variant(value).startswith("OBJECT"), value)


def typed_value(value: Column, dtype: DataType) -> Column:
    """A VARIANT as a column of a declared type; parts of another JSON type are NULL.

    Nothing is converted: a number in quotes is text, and text is no number. Numbers with a
    fraction are no whole numbers. Fields that the type doesn't name are ignored.
    """
    kind = F.schema_of_variant(value)
    if isinstance(dtype, StructType):
        fields = [typed_value(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(kind.startswith("OBJECT"), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.when(kind.startswith("ARRAY"), F.transform(elements, lambda e: typed_value(e, dtype.elementType)))
    fits = {
        StringType(): kind == "STRING",
        BooleanType(): kind == "BOOLEAN",
        DoubleType(): kind.rlike(_NUMBER),
        LongType(): kind.rlike(_WHOLE),
    }[dtype]
    return F.when(fits, F.try_variant_get(value, "$", dtype.simpleString()))
