"""Read JSON Lines with an explicit or inferred schema. Malformed lines never fail a job."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    reverse,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
)

from tablewright.functions.dates import parse_date
from tablewright.functions.names import column, make_unique_names
from tablewright.functions.numbers import percent
from tablewright.runtime.bounds import collect_at_most
from tablewright.runtime.workspace import checkpoint, materialize

LINE_COLUMN = "json_text"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark type for each JSON kind. The list and object types are fallbacks for fields that are always empty.
_COLUMN_TYPES = {
    "number": "double",
    "boolean": "boolean",
    "list": "array<string>",
    "object": "map<string, string>",
    "text": "string",
}
_INTEGER_TYPES = ("bigint", "decimal(38, 0)", "string")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a `json_text` column with one row per line."""
    return spark.read.text(path).toDF(LINE_COLUMN)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON Lines files with `parse_records`, using `infer_schema` if no `schema` is given."""
    lines_df = read_lines(spark, path)
    return parse_records(lines_df, schema or infer_schema(lines_df))


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object with no trailing content.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content, the text is parsed as
    the first element of an array whose second element must be a sentinel. The sentinel is a hash of the text, so the
    input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    array_json = concat(lit("["), text, lit(',{"end of line":"'), sentinel, lit('"}]'))
    elements = from_json(
        array_json, "array<struct<`end of line`: string>>", _STRICT_JSON_OPTIONS
    )
    return coalesce(
        text.rlike(r"\A\s*\{") & (get(elements, 1)["end of line"] == sentinel),
        lit(False),
    )


def parse_records(lines_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Replace `json_text` with a `parsed` flag and the fields of `schema`. Blank lines are dropped.

    A malformed line has `parsed` set to false and all fields null, even if it is partially readable. A value that
    does not match its type, such as an invalid yyyy-MM-dd date, becomes null without affecting the other fields.
    Field names that would collide in Spark, with each other or another column, are renamed by `make_unique_names`.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    is_date = [field.dataType == DateType() for field in struct]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.dataType == DateType() else f
            for f in struct
        ]
    )
    passthrough_cols = [name for name in lines_df.columns if name != LINE_COLUMN]
    renamed_schema = _deduplicate_field_names(
        read_schema, taken=[*passthrough_cols, "parsed"]
    )
    record = from_json(
        when(col("parsed"), col(LINE_COLUMN)), read_schema, _STRICT_JSON_OPTIONS
    )
    fields = {name: col("_record")[name] for name in renamed_schema.names}
    values = [
        (parse_date(fields[n]) if date else fields[n]).alias(n)
        for n, date in zip(fields, is_date, strict=True)
    ]
    return (
        lines_df.filter(col(LINE_COLUMN).rlike(r"\S"))
        .withColumn("parsed", is_json_object(col(LINE_COLUMN)))
        .withColumn("_record", record.cast(renamed_schema))
        .select(*map(column, passthrough_cols), "parsed", *values)
    )


def discover_fields(lines_df: DataFrame) -> DataFrame:
    """Return the name, type, and missing count and percentage of each top-level field in the well-formed records.

    All lines are scanned, so even rare fields are found. A field with mixed types is reported as 'text', except
    that a mix of integers and other numbers is 'number'.
    """
    valid_df = lines_df.filter(is_json_object(col(LINE_COLUMN)))
    # Append one null entry per record so that the same aggregation also counts the records.
    members_df = _with_members(valid_df, col(LINE_COLUMN)).select(
        inline(array_append("members", lit(None)))
    )
    present_count = count_if(col("kind").isNotNull() | col("name").isNull()).alias(
        "present"
    )
    fields_df = checkpoint(
        members_df.groupBy("name").agg(
            present_count, _resolve_common_kind().alias("field_type")
        )
    )
    record_count = fields_df.select(F.max("present")).scalar()
    missing_count = record_count - col("present")
    return fields_df.filter(col("name").isNotNull()).select(
        col("name").alias("field_name"),
        "field_type",
        missing_count.alias("missing"),
        percent(missing_count, record_count).alias("missing_percent"),
    )


def infer_schema(lines_df: DataFrame, max_fields: int = 10_000) -> StructType:
    """Infer a schema for `parse_records` from all well-formed records, with fields at every depth sorted by name.

    Types are resolved as in `discover_fields`, with one pass per nesting level. Objects become structs and lists become
    typed arrays. To avoid data loss, integers beyond 64 bits become decimals and those beyond 38 digits become strings.
    Raises an error if any level has more than `max_fields` fields.
    """
    root_cols = (
        array().cast("array<string>").alias("path"),
        lit("object").alias("kind"),
        col(LINE_COLUMN).alias("spelling"),
    )
    parents_df = lines_df.filter(is_json_object(col(LINE_COLUMN))).select(*root_cols)
    raw_text = col("spelling")
    fields_by_parent = defaultdict(list)
    width = when(raw_text.try_cast("bigint").isNotNull(), 0).when(
        raw_text.rlike(r"\A-?[0-9]{1,38}\z"), 1
    )
    max_width = F.max(when(col("kind") == "integer", width.otherwise(2))).alias("width")
    while True:
        children_df = _explode_children(parents_df)
        level_df = children_df.groupBy("path").agg(
            _resolve_common_kind().alias("kind"), max_width
        )
        level_fields = collect_at_most(level_df, max_fields, "JSON fields")
        for field in level_fields:
            fields_by_parent[tuple(field.path[:-1])].append(field)
        if not any(field.kind in ("object", "list") for field in level_fields):
            return _build_struct_type((), fields_by_parent)
        parents_df = materialize(
            children_df.filter("kind IN ('object', 'list')"), "nested-values"
        )


def _build_struct_type(
    path: tuple, fields_by_parent: dict[tuple, list[Row]]
) -> StructType:
    return StructType(
        [
            StructField(field.path[-1], _build_field_type(field, fields_by_parent))
            for field in sorted(fields_by_parent[path])
        ]
    )


def _build_field_type(field: Row, fields_by_parent: dict[tuple, list[Row]]) -> DataType:
    children = fields_by_parent[tuple(field.path)]
    if children and field.kind == "object":
        return _build_struct_type(tuple(field.path), fields_by_parent)
    if children and field.kind == "list":
        return ArrayType(_build_field_type(children[0], fields_by_parent))
    return DataType.fromDDL(
        _INTEGER_TYPES[field.width]
        if field.kind == "integer"
        else _COLUMN_TYPES[field.kind]
    )


def _deduplicate_field_names(
    data_type: DataType, taken: Sequence[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        named_fields = zip(
            make_unique_names(data_type.names, taken), data_type, strict=True
        )
        return StructType(
            [
                StructField(name, _deduplicate_field_names(field.dataType))
                for name, field in named_fields
            ]
        )
    return data_type


def _explode_children(parents_df: DataFrame) -> DataFrame:
    """Explode objects and lists into (path, kind, spelling) per direct child. List elements append null to the path."""
    array_json, object_json = (
        when(col("kind") == kind, col("spelling")) for kind in ("list", "object")
    )
    elements = zip_with(
        from_json(array_json, "array<variant>", _STRICT_JSON_OPTIONS),
        from_json(array_json, "array<string>", _STRICT_JSON_OPTIONS),
        lambda value, raw_text: _build_member_struct(
            lit(None).cast("string"), _infer_kind(value, raw_text), raw_text
        ),
    )
    children_df = _with_members(parents_df, object_json).select(
        "path", inline(coalesce("members", elements))
    )
    return children_df.select(
        array_append("path", col("name")).alias("path"), "kind", "spelling"
    )


def _with_members(df: DataFrame, object_json: Column) -> DataFrame:
    """Add a `members` array with the `name`, `kind` and raw text (`spelling`) of each member of a JSON object."""
    parsed_df = df.withColumns(
        {
            "_spelled": from_json(
                object_json, "map<string, string>", _STRICT_JSON_OPTIONS
            ),
            "_typed": from_json(
                object_json, "map<string, variant>", _STRICT_JSON_OPTIONS
            ),
        }
    )
    names = map_keys("_spelled")
    raw_texts = map_values("_spelled")
    values = map_values("_typed")

    def build_member(name: Column, index: Column) -> Column:
        # If an object has duplicate keys, the last value takes precedence.
        is_last = array_position(reverse(names), name) == size(names) - index
        return _build_member_struct(
            name,
            when(is_last, _infer_kind(get(values, index), get(raw_texts, index))),
            get(raw_texts, index),
        )

    return parsed_df.withColumn("members", transform(names, build_member))


def _build_member_struct(name: Column, kind: Column, raw_text: Column) -> Column:
    return F.struct(name.alias("name"), kind.alias("kind"), raw_text.alias("spelling"))


def _resolve_common_kind() -> Column:
    all_numeric = bool_and(col("kind").isin("integer", "number"))
    return (
        when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(all_numeric, "number")
        .otherwise("text")
    )


def _infer_kind(value: Column, raw_text: Column) -> Column:
    """Infer a JSON value's kind. The raw text is needed to tell 4.0 from 4, and the variant to tell "4" from 4."""
    return (
        when(raw_text.isNull(), None)
        .when(schema_of_variant(value) == "STRING", "text")
        .when(raw_text.startswith("["), "list")
        .when(raw_text.startswith("{"), "object")
        .when(raw_text.isin("true", "false"), "boolean")
        .when(raw_text.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("number")
    )
