"""Strict JSON parsing and consistent JSON serialization."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from skytally.functions import ColumnOrName, as_column
from skytally.schemas import STRING, build_schema

STRICT_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LOSSLESS_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Field name for the wrapper array and its sentinel. Randomized so a payload cannot spoof either.
_SENTINEL_FIELD = f"seal_{uuid4().hex[:16]}"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_wrapped_json(text: ColumnOrName, schema: StructType | MapType) -> Column:
    """Parse `text` inside a wrapper object. Use `unwrap_json_object` to extract the payload.

    Spark's parser stops at the first object's closing brace and would accept `{} and more`. To
    detect trailing content, the text is placed in an array followed by a sentinel. The result's
    `fault` field is non-null if the JSON is malformed or a field's type does not match `schema`.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        as_column(text),
        F.lit(f',{{"{_SENTINEL_FIELD}":"on"}}]}}'),
    )
    element_type = (
        build_schema(schema, **{_SENTINEL_FIELD: STRING})
        if isinstance(schema, StructType)
        else schema
    )
    wrapper_schema = build_schema(
        **{_SENTINEL_FIELD: ArrayType(element_type)}, fault=STRING
    )
    return F.from_json(
        wrapped,
        wrapper_schema,
        {**STRICT_READ_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )


def unwrap_json_object(
    wrapper: Column, text: ColumnOrName, schema: StructType | MapType
) -> Column:
    """Return the parsed payload if `text` is exactly one complete JSON object, otherwise null."""
    # The parser continues after a field-level error, so corrupt records need a syntax check.
    is_well_formed = wrapper["fault"].isNull() | F.json_object_keys(text).isNotNull()
    value, sentinel = (F.get(wrapper[_SENTINEL_FIELD], index) for index in (0, 1))
    if isinstance(schema, StructType):
        value = value.dropFields(_SENTINEL_FIELD)
    return F.when(sentinel[_SENTINEL_FIELD].isNotNull() & is_well_formed, value)


def to_json_object(*fields: ColumnOrName) -> Column:
    """Serialize columns as a JSON object, omitting null fields and writing timestamps in UTC."""
    return F.to_json(F.struct(*fields), LOSSLESS_WRITE_OPTIONS)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    text = as_column(text)
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
