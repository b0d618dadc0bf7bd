"""Message payload: bytes to text, text to the JSON texts of array elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded_text(value) -> Column:
    """UTF-8 text of a binary column that never fails on bad bytes.

    Each maximal ill-formed byte subsequence becomes one U+FFFD, as the
    Unicode standard recommends; valid bytes are untouched; null stays null.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


#: One rule for every JSON text: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_array_size(text) -> Column:
    """Number of top-level elements when ``text`` is one JSON array, else null."""
    return F.array_size(fast_array_elements(text))


def json_array_elements(text) -> Column:
    """JSON text of each top-level element when ``text`` is one JSON array, else null.

    The fast split is Spark's JSON reader with an ``array<string>`` schema. It
    gives objects and arrays as their JSON text, but a JSON string without its
    quotes and a JSON null as SQL null. Messages that may hold such elements
    (rare) are also split by the variant reader, which knows the type of every
    element; objects keep the text of the fast split. The variant reader
    rejects a message with a repeated object key. There the strings are told
    from other elements by a second fast split, see :func:`_with_marked_strings`.
    """
    return exact_array_elements(text, fast_array_elements(text))


def fast_array_elements(text) -> Column:
    """The fast split of :func:`json_array_elements`: Spark's reader, strings unquoted.

    The reader stops after the first complete value. Read as a field of an
    object and as an element of an array, a text is complete in both only if
    it is exactly one value.
    """
    t = _col(text)
    field = F.from_json(F.concat(F.lit('{"a":'), t, F.lit("}")), "a array<string>", STRICT_JSON)["a"]
    return F.when(F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1, field)


def _with_marked_strings(text: Column) -> Column:
    """JSON text with every string, names included, replaced by the string ``s``, which no other value reads like."""
    return F.regexp_replace(F.regexp_replace(text, r"(?s)\\.", ""), '"[^"]*"', '"s"')


def exact_array_elements(text, fast) -> Column:
    """:func:`json_array_elements` from the text and its fast split.

    Taking the fast split as a column lets a plan compute it once, in an
    earlier projection, and use it both for the check and as the result.
    """
    t, f = _col(text), _col(fast)
    # A string element may read like an object: its text then begins with a brace, plain or escaped.
    needs_exact = F.exists(f, lambda e: e.isNull() | ~e.startswith("{")) | t.contains('"{') | t.contains('"\\u007')
    typed = F.try_variant_get(F.try_parse_json(t), "$", "array<variant>")
    exact = F.zip_with(f, typed, lambda e, v: F.when(F.schema_of_variant(v).startswith("OBJECT"), e).otherwise(F.to_json(v)))
    quoted = F.zip_with(f, fast_array_elements(_with_marked_strings(t)), lambda e, marked: F.when(e.isNull(), "null").when(
        marked == "s", F.regexp_extract(F.to_json(F.array(e)), r"(?s)^\[(.*)\]$", 1)).otherwise(e))
    return F.when(needs_exact, F.when(typed.isNull(), quoted).otherwise(exact)).otherwise(f)


def json_fields(element, schema: T.StructType) -> Column:
    """Struct of the fields of ``schema`` in an object's JSON text, for :func:`json_field`."""
    types = T.StructType([
        T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType) for f in schema.fields])
    return F.from_json(_col(element), types, STRICT_JSON)


def json_field(fields, field: T.StructField) -> Column:
    """One field of :func:`json_fields`; null if absent, null or of another JSON type.

    Spark's reader turns any value into text for a string field, so text
    fields are read with their type and kept only if that is a string.
    """
    value = _col(fields)[field.name]
    if isinstance(field.dataType, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def is_json_object(element) -> Column:
    """True when an element's JSON text is an object."""
    return F.ltrim(_col(element)).startswith("{")
