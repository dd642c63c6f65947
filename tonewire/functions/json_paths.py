"""Per-row expressions that traverse JSON of unknown schema and arbitrary depth as VARIANT values."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    greatest,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tonewire.functions.arrays import bind

# With this session config, a duplicate key takes its last value. Without it, the object fails to parse.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
_NON_BRACKET_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++'


def parse_json_object(text: Column) -> Column:
    """Parse the text into a map of variants, or return null unless it is exactly one complete JSON object.

    The parser ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    with its own hash as a sentinel, which is the second element only if the text holds exactly one value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap_if_valid(values: Column) -> Column:
        return when(
            try_variant_get(values, "$[1]", "bigint") == sentinel,
            try_variant_get(values, "$[0]", _OBJECT),
        )

    return bind(wrapped, unwrap_if_valid)


def typed_paths(text: Column) -> Column:
    """``"<type> <path>"`` for every value inside a whole JSON object, such as ``"null $.articles[].author"``.

    The types are object, array, string, number, boolean and null. Any other text gives null. Each step of the walk
    opens all values of one level, so the plan is the same however deep they go.
    """

    def expand_level(state: Column, _level: Column) -> Column:
        def update_state(expanded: Column) -> Column:
            return _traversal_state(
                concat(state["seen"], expanded["label"]), flatten(expanded["inside"])
            )

        return bind(transform(state["waiting"], _expand_node), update_state)

    def traverse(members: Column) -> Column:
        initial_state = _traversal_state(
            array().cast("array<string>"), _member_nodes(lit("$"), members)
        )
        levels = sequence(lit(1), _nesting_depth(text))
        return when(
            members.isNotNull(), aggregate(levels, initial_state, expand_level)["seen"]
        )

    return bind(parse_json_object(text), traverse)


def declared_paths(data_type: DataType, path: str = "$") -> Iterator[str]:
    """Yield the paths that a schema declares, in the notation of ``typed_paths``."""
    children = (
        {f"{path}[]": data_type.elementType} if isinstance(data_type, ArrayType) else {}
    )
    if isinstance(data_type, StructType):
        children = {f"{path}.{field.name}": field.dataType for field in data_type}
    for child_path, child_type in children.items():
        yield child_path
        yield from declared_paths(child_type, child_path)


def _traversal_state(visited: Column, frontier: Column) -> Column:
    return struct(visited.alias("seen"), frontier.alias("waiting"))


def _node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _member_nodes(path: Column, members: Column) -> Column:
    return transform(
        map_entries(members),
        lambda entry: _node(concat_ws(".", path, entry["key"]), entry["value"]),
    )


def _expand_node(node: Column) -> Column:
    """Return a struct of the node's typed path (``label``) and its direct children (``inside``)."""
    path, value = node["path"], node["value"]
    members = _member_nodes(path, try_variant_get(value, "$", _OBJECT))
    elements = transform(
        try_variant_get(value, "$", _ARRAY),
        lambda item: _node(concat(path, lit("[]")), item),
    )
    scalar_types = create_map(
        *(lit(name) for pair in _SCALAR_TYPES.items() for name in pair)
    )
    scalar_type = coalesce(
        try_element_at(scalar_types, schema_of_variant(value)), lit("number")
    )

    def describe_node(child_arrays: Column) -> Column:
        json_type = (
            when(child_arrays[0].isNotNull(), "object")
            .when(child_arrays[1].isNotNull(), "array")
            .otherwise(scalar_type)
        )
        children = coalesce(child_arrays[0], child_arrays[1], array())
        return struct(
            concat_ws(" ", json_type, path).alias("label"), children.alias("inside")
        )

    return bind(array(members, elements), describe_node)


def _nesting_depth(text: Column) -> Column:
    """Return the maximum nesting depth of valid JSON text."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("{", "["), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    return aggregate(
        split(regexp_replace(text, _NON_BRACKET_PATTERN, ""), ""),
        lit([0, 0]),
        update_depth,
    )[1]
