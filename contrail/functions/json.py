"""JSON expressions: fixed-schema parsing, schema-free field text, serialising.

Two parsing policies coexist on purpose:

* the *fixed* policy (``from_json``) turns every scalar into text and leaves a
  missing field and a JSON null both as SQL null;
* the *field-text* policy (variant functions) reads one field without a schema
  and tells a missing field (SQL null) from a JSON null (the word ``null``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from contrail.schema import AIRCRAFT_SCHEMA, EVENT_FIELDS

# Passing options keeps Catalyst from splitting one parse into one per field.
PERMISSIVE = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Stands after a text that is parsed as an array, so that anything behind its object shows.
END_FIELD = "__end"


# Parsers render numbers anew (1.50 becomes 1.5). A record with such a value is parsed again, with numbers as marked strings.
NUMBER_MARK = "\u0001\u0002"
_RENDERED = r"^(?:[\[{]|-?[0-9.]++(?:E-?[0-9]++)?+$)"
# From the end of the last match: anything but numbers, whole strings included, then a number that ends as a value does.
_NEXT_NUMBER = (
    r'\G([^"\-0-9]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\-0-9]*+)*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}\]])"
)


def _numbers_marked(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_NUMBER, r'$1"\\u0001\\u0002$2"')


def _marks_removed(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[_marks_removed(value[f.name], f.dataType).alias(f.name) for f in kind]))
    inner = F.regexp_replace(value, r'"\\u0001\\u0002([^"]*+)"', "$1")
    return F.when(value.startswith(NUMBER_MARK), F.substring(value, len(NUMBER_MARK) + 1, 2**31 - 1)).otherwise(inner)


def _may_hold_numbers(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return reduce(Column.__or__, [_may_hold_numbers(value[f.name], f.dataType) for f in kind], F.lit(False))
    return F.coalesce(value.rlike(_RENDERED), F.lit(False))


def parse_object_text(
    text: Column,
    fields: Sequence[str],
    corrupt_column: str | None = None,
    nested: dict[str, StructType] | None = None,
) -> Column:
    """Parse a JSON object into a struct of text fields.

    Strings keep their text; numbers, booleans, objects and arrays keep their
    JSON text, numbers digit by digit as they were written; a missing field or
    JSON null is null. A field named in ``nested`` is a struct, and null unless
    its value is a JSON object. Fields whose names differ only in case share the
    column of the first, which takes the first value that isn't null. Text that
    is not one JSON object gives null fields (and, if asked, its full text in
    ``corrupt_column``).
    """
    nested = nested or {}
    row = StructType([StructField(name, nested.get(name, StringType())) for name in [*fields, END_FIELD]])
    # Places stand for names while fields are picked, since Spark finds names in any case.
    placed = ArrayType(StructType([StructField(f"_{i}", field.dataType) for i, field in enumerate(row)]))
    places: dict[str, list[int]] = {}
    for i, name in enumerate(fields):
        places.setdefault(name.lower(), []).append(i)

    def parsed(source: Column, marked: bool) -> Column:
        def checked(items: Column) -> Column:
            # Exactly the object and the end mark: no other text, and no second object.
            whole = (F.size(items) == 2) & F.get(items, F.lit(0)).isNotNull() & F.coalesce(F.get(items, F.lit(1))[f"_{len(fields)}"] == "end", F.lit(False))
            whole = F.coalesce(whole, F.lit(False))
            found, numbers = [], F.lit(False)
            for same in places.values():
                kind = row[same[0]].dataType
                value = F.coalesce(*[F.get(items, F.lit(0))[f"_{i}"] for i in same])
                numbers = numbers | _may_hold_numbers(value, kind)
                found.append(F.when(whole, _marks_removed(value, kind) if marked else value).alias(fields[same[0]]))
            if corrupt_column:
                found.append(F.when(~whole, text).alias(corrupt_column))
            if marked:
                return F.struct(*found)
            return F.when(whole & numbers, parsed(_numbers_marked(text), True)).otherwise(F.struct(*found))

        ended = F.concat(F.lit("["), source, F.lit(f',{{"{END_FIELD}":"end"}}]'))
        # The lambda's argument is parsed once, however many fields come of it.
        return F.get(F.transform(F.array(F.from_json(ended, ArrayType(row), PERMISSIVE).cast(placed)), checked), F.lit(0))

    return parsed(text, False)


def parse_document(text: Column) -> Column:
    """A text as a variant if it is one complete JSON value; else null, also with other text behind it.

    Of a repeated key the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_event_json(
    df: DataFrame,
    json_col: str,
    fields: Sequence[str] = EVENT_FIELDS,
    corrupt_column: str | None = None,
    nested: dict[str, StructType] | None = None,
) -> DataFrame:
    """Replace ``json_col`` by one column per event field, parsed with the fixed schema.

    Scalar fields are text. ``aircraft`` (and any field named in ``nested``)
    becomes a struct when its value is a JSON object and null otherwise.
    The parse runs once per record, whatever the number of fields kept: the
    fields come out of a one-row generator, so a later filter on a field (a
    status, a time that must be present) is evaluated on the parsed row
    instead of being pushed below the parse, which would parse again for the
    filter and do it before any rebalancing of the scan.
    """
    nested = dict(nested or {})
    if "aircraft" in fields:
        nested.setdefault("aircraft", AIRCRAFT_SCHEMA)
    tmp = "__parsed"
    parsed = df.withColumn(tmp, parse_object_text(F.col(json_col), fields, corrupt_column, nested))
    keep = [F.col(c) for c in df.columns if c != json_col]
    columns = {name.lower(): name for name in reversed(fields)}
    out = [F.col(tmp)[columns[key]].alias(columns[key]) for key in dict.fromkeys(name.lower() for name in fields)]
    if corrupt_column:
        out.append(F.col(tmp)[corrupt_column].alias(corrupt_column))
    return parsed.select(*keep, F.inline(F.array(F.struct(*out))))


def json_field_text(doc: Column, field: str, text: Column) -> Column:
    """Text of a top-level field, without a schema; ``doc`` is ``text`` parsed by :func:`parse_document`.

    A string gives its text, a number as it was written, a boolean its JSON
    text, a JSON null the word ``null``, an object or array the empty string, and
    a missing field (or a document that is not an object) SQL null.
    """
    node = F.variant_get(doc, f"$.{field}", "variant")
    kind = F.schema_of_variant(node)
    value = F.try_variant_get(node, "$", "string")
    written = F.try_variant_get(parse_document(_numbers_marked(text)), f"$.{field}", "string")
    return (
        F.when(node.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(node), F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .when((kind != "STRING") & (kind != "BOOLEAN"), F.replace(written, F.lit(NUMBER_MARK), F.lit("")))
        .otherwise(value)
    )


def json_string_field(doc: Column, field: str) -> Column:
    """A top-level field of a variant document when it is a JSON string, else null."""
    node = F.variant_get(doc, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def json_integer_field(doc: Column, field: str) -> Column:
    """A top-level field of a variant document when it is a JSON integer, else null."""
    node = F.variant_get(doc, f"$.{field}", "variant")
    kind = F.schema_of_variant(node)
    return F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(node, "$", "bigint"))


def is_json_object(doc: Column) -> Column:
    """True when a variant document is a JSON object; false for other JSON or null."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def route_counts_to_json(origin: Column, destination: Column, flight_count: Column) -> Column:
    """Compact JSON of a route count, leaving out null fields."""
    return F.to_json(
        F.struct(origin.alias("origin"), destination.alias("destination"), flight_count.alias("flight_count")),
        {"ignoreNullFields": "true"},
    )


def event_to_json(event: Column) -> Column:
    """Compact JSON of an event struct, writing null fields explicitly."""
    return F.to_json(event, {"ignoreNullFields": "false"})


# ---------------------------------------------------------------------------
# Schema inference over a column of JSON text
# ---------------------------------------------------------------------------


def _split_top_level(body: str) -> list[str]:
    """Split ``a: T, b: OBJECT<...>`` at commas that are not nested or quoted."""
    parts, depth, quoted, start = [], 0, False, 0
    i = 0
    while i < len(body):
        ch = body[i]
        if ch == "`":
            if quoted and i + 1 < len(body) and body[i + 1] == "`":
                i += 2
                continue
            quoted = not quoted
        elif not quoted and ch in "<(":
            depth += 1
        elif not quoted and ch in ">)":
            depth -= 1
        elif not quoted and depth == 0 and ch == ",":
            parts.append(body[start:i].strip())
            start = i + 1
        i += 1
    if body[start:].strip():
        parts.append(body[start:].strip())
    return parts


def _field_name_and_type(entry: str) -> tuple[str, str]:
    if entry.startswith("`"):
        i, name = 1, []
        while True:
            if entry[i] == "`":
                if i + 1 < len(entry) and entry[i + 1] == "`":
                    name.append("`")
                    i += 2
                    continue
                break
            name.append(entry[i])
            i += 1
        rest = entry[i + 1 :]
        return "".join(name), rest.split(":", 1)[1].strip()
    name, kind = entry.split(":", 1)
    return name.strip(), kind.strip()


def variant_type_to_text_schema(kind: str) -> DataType:
    """Map a variant type string to a parse schema: objects nest, everything else is text."""
    kind = kind.strip()
    if kind.startswith("OBJECT<") and kind.endswith(">"):
        fields = [_field_name_and_type(e) for e in _split_top_level(kind[len("OBJECT<") : -1])]
        return StructType([StructField(n, variant_type_to_text_schema(t)) for n, t in fields])
    return StringType()


def infer_object_schema(df: DataFrame, json_col: str) -> StructType:
    """Infer the union of object fields over every JSON object in a column.

    One distributed aggregate merges the per-record variant schemas, so only
    the merged schema (a single string) reaches the driver. Fields that are
    objects everywhere they occur become structs; any other field is text.
    """
    doc = parse_document(F.col(json_col))
    merged = df.select(
        F.schema_of_variant_agg(F.when(is_json_object(doc), doc)).alias("schema")
    ).first()["schema"]
    inferred = variant_type_to_text_schema(merged or "VOID")
    return inferred if isinstance(inferred, StructType) else StructType([])
