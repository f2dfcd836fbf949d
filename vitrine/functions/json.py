"""Column expressions for reading JSON payloads exactly.

Payloads are parsed with ``from_json`` into ``VARIANT`` fields.  A variant keeps
the JSON type of every value (``12`` is an integer, ``12.0`` an exact decimal,
``NaN`` a double, ``"12"`` a string), so the typing rules of the warehouse can be
applied without a Python UDF and without losing precision:

* whole numbers: integers, decimals without a fractional part and integral
  doubles; ``NaN``, fractions, strings and booleans give null;
* number text: ``4`` and ``4.0`` give ``'4'``, ``4.7`` gives ``'4.7'``, a string
  is kept as is, ``NaN`` gives null;
* decimals: rounded half away from zero to the target scale.

Everything here is a Catalyst expression, so it runs inside whole-stage code
generation and is shared by batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def parse_object(text: Column | str, fields: list[str]) -> Column:
    """Parse JSON text into a struct of variant ``fields`` plus a corrupt-text field.

    Field names match case-sensitively.  Only the named top-level fields are
    materialised; the rest of the document is tokenised and skipped, which keeps
    large payloads (long HTML descriptions) cheap.

    The corrupt-text field is null only if the text is exactly one JSON object.
    Spark alone takes blank text for an object without fields and ignores what
    follows an object; between an opening bracket and a last element of our own, it
    has to be complete and alone.
    """
    end = "_end"
    schema = T.ArrayType(T.StructType([*[T.StructField(f, T.VariantType()) for f in fields], T.StructField(end, T.IntegerType())]))
    text = _col(text)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{end}":1}}]')), schema, {"allowSingleQuotes": "false"})

    def only(found: Column) -> Column:
        first, last = F.get(found, F.lit(0)), F.get(found, F.lit(1))
        good = F.coalesce((F.size(found) == 2) & first.isNotNull() & (last.getField(end) == 1), F.lit(False))
        corrupt = F.when(~good, F.lit("not one JSON object")).alias(CORRUPT)
        return F.struct(*[F.when(good, first.getField(f)).alias(f) for f in fields], corrupt)

    # Through transform(), the text is parsed once for all fields.
    return F.get(F.transform(F.array(parsed), only), F.lit(0))


def parsed_objects(text: Column | str, fields: list[str]) -> Column:
    """A generator: the fields of a text that is a JSON object, and no row for any other text.

    Filters on the fields stay above the generator.  On a plain column, Spark would push
    them below and parse the text a second time there.
    """
    return F.explode(F.filter(F.array(parse_object(text, fields)), lambda p: p.getField(CORRUPT).isNull()))


def parsed_ok(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` is a JSON object: not null and not set aside as corrupt."""
    return _col(text).isNotNull() & parsed.getField(CORRUPT).isNull()


def json_type(v: Column) -> Column:
    """The JSON type name of a variant, such as ``BIGINT``, ``DECIMAL(2,1)``, ``STRING``, ``OBJECT<…>``."""
    return F.schema_of_variant(v)


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (for example ``'$.brand.id'``), null when absent."""
    return F.try_variant_get(v, path, "variant")


def present(v: Column) -> Column:
    """True when the value exists and is not JSON null."""
    t = json_type(v)
    return F.coalesce(t.isNotNull() & (t != "VOID"), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def _is_integral_type(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")


def _is_fraction_type(t: Column) -> Column:
    return t.rlike(r"^DECIMAL\(\d+,[1-9]\d*\)$")


def _is_float_type(t: Column) -> Column:
    return t.isin("DOUBLE", "FLOAT")


def whole_number(v: Column, dtype: str = "bigint") -> Column:
    """A JSON number that is a whole value of ``dtype``, else null.

    ``12`` and ``12.0`` give 12.  ``NaN``, ``1.5``, strings, out-of-range values
    and missing fields give null.  Decimals in a variant are normalised, so a
    ``DECIMAL(p,0)`` is whole by construction.
    """
    t = json_type(v)
    as_double = F.try_variant_get(v, "$", "double")
    integral_double = (
        _is_float_type(t)
        & ~F.isnan(as_double)
        & (F.abs(as_double) < F.lit(9.2e18))
        & (as_double == F.floor(as_double))
    )
    return (
        F.when(_is_integral_type(t), F.try_variant_get(v, "$", dtype))
        .when(integral_double, as_double.try_cast(dtype))
        .otherwise(F.lit(None).cast(dtype))
    )


def number_text(v: Column) -> Column:
    """A number as text without a trailing ``.0``; a string as is; ``NaN`` or other types null."""
    t = json_type(v)
    as_double = F.try_variant_get(v, "$", "double")
    whole_double = ~F.isnan(as_double) & (F.abs(as_double) < F.lit(9.2e18)) & (as_double == F.floor(as_double))
    return (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(_is_integral_type(t) | _is_fraction_type(t), F.try_variant_get(v, "$", "string"))
        .when(_is_float_type(t) & whole_double, as_double.cast("bigint").cast("string"))
        .when(_is_float_type(t) & ~F.isnan(as_double), as_double.cast("string"))
        .otherwise(F.lit(None).cast("string"))
    )


def text(v: Column) -> Column:
    """A JSON value as text: strings unchanged (spaces and accents kept), null for JSON null."""
    t = json_type(v)
    return F.when(t.isNotNull() & (t != "VOID"), F.try_variant_get(v, "$", "string"))


def boolean(v: Column) -> Column:
    return F.when(json_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def exact_decimal(v: Column, precision: int = 8, scale: int = 4) -> Column:
    """A JSON number rounded half away from zero to ``scale``; null when NaN, not a number or too large."""
    t = json_type(v)
    wide = F.when(
        _is_integral_type(t) | _is_fraction_type(t), F.try_variant_get(v, "$", "decimal(38,18)")
    ).when(
        _is_float_type(t) & ~F.isnan(F.try_variant_get(v, "$", "double")),
        F.try_variant_get(v, "$", "double").try_cast("decimal(38,18)"),
    )
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
