"""Strict parsing of JSON objects of any size and nesting depth.

On its own, ``from_json`` ignores trailing content, cannot distinguish ``7.9`` from ``"7.9"`` when
reading a value as a string, and rejects long keys and deeply nested values. It is therefore used to
validate the object, whose members are then extracted verbatim. Each raw value is called a token, and
its first character identifies its JSON type. An array or object token is just the opening bracket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_COLON = r"[ \t\r\n]*+:[ \t\r\n]*+"
_UP_TO_NEXT_KEY = rf'\G((?:[^"]++|{_STRING}(?!{_COLON}))*+)({_STRING}){_COLON}'
_MEMBER = rf"({_STRING}){_COLON}({_STRING}|[\[{{]|[^\s,}}]++)"
_MEMBER_STRING_OR_BRACKET = rf"{_MEMBER}|{_STRING}|[\[\]{{}}]"

_UNLIMITED = str(2**31 - 1)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}


def parse_object(
    text: Column, keys: Sequence[str], build: Callable[..., Column]
) -> Column:
    """Extract the tokens for the given top-level keys and pass them to ``build``.

    Duplicate keys resolve to the last value. A token is null if its key is missing, and all tokens
    are null unless the text is exactly one strictly valid JSON object.
    """

    def select_tokens(members: Column) -> Column:
        def find_member(key: Column) -> Column:
            return F.try_element_at(
                F.filter(members, lambda member: member["name"] == key), F.lit(-1)
            )

        return F.transform(F.lit(list(keys)), find_member)["token"]

    tokens = _evaluate_once(_members(text), select_tokens)
    return _evaluate_once(
        tokens, lambda values: build(*(values[i] for i in range(len(keys))))
    )


def member_kinds(text: Column) -> Column:
    """Return ``(name, kind)`` for each top-level key, or null if the text is not a JSON object.

    Duplicate keys resolve to the last value.
    """

    def describe_member(member: Column, index: Column) -> Column:
        name = member["name"].alias("name")
        kind = _token_kind(member["token"]).alias("kind")
        return F.struct(name, index.alias("place"), kind)

    def deduplicate_by_name(members: Column) -> Column:
        deduplicated = F.filter(
            members, lambda m, i: ~m["name"].eqNullSafe(F.get(members, i + 1)["name"])
        )
        return F.transform(deduplicated, lambda member: member.dropFields("place"))

    return _evaluate_once(
        F.sort_array(F.transform(_members(text), describe_member)), deduplicate_by_name
    )


def as_string(token: Column) -> Column:
    """Return the unescaped value of a string token, or null for other JSON types."""
    unescaped = F.from_json(
        F.concat(F.lit("["), token, F.lit("]")), "array<string>", _STRICT_OPTIONS
    )[0]
    text = F.when(token.contains("\\"), unescaped).otherwise(F.btrim(token, F.lit('"')))
    return F.when(token.startswith('"'), text)


def as_number(token: Column) -> Column:
    """Return a number token as a double, or null for other JSON types."""
    return F.when(token.rlike(r"\A[-\d]"), token.cast("double"))


def write_object(values: Mapping[str, Column]) -> Column:
    """Build ``{"key": value, ...}`` from JSON-encoded values. Nulls become JSON null."""
    members = [
        F.concat(F.lit(f'"{key}": '), F.coalesce(value, F.lit("null")))
        for key, value in values.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))


def write_string(text: Column | str) -> Column:
    """Encode text as a JSON string literal, leaving non-ASCII characters unescaped."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _is_single_object(text: Column) -> Column:
    """Check that the text is exactly one JSON object, with no trailing content.

    The text is embedded in a wrapper object, and the parser must reach a sentinel member right after
    it. Keys are first rewritten as values, so they can be any length and cannot spoof the sentinel.
    """
    keys_as_values = F.regexp_replace(text, _UP_TO_NEXT_KEY, '$1"":$2,"":')
    wrapped = F.concat(
        F.lit('{"frame":{"text":'), keys_as_values, F.lit(',"end":null}}')
    )
    parsed = F.from_json(
        wrapped, "frame map<string, struct<unused: int>>, error string", _STRICT_OPTIONS
    )

    def is_valid(result: Column) -> Column:
        return result["error"].isNull() & (
            F.map_keys(result["frame"]) == F.lit(["text", "end"])
        )

    return text.rlike(r"\A\s*+\{") & _evaluate_once(parsed, is_valid)


def _members(text: Column) -> Column:
    """Return each top-level member's ``name`` and ``token``, or null if the text is not an object."""

    def collect_top_level(acc: Column, fragment: Column) -> Column:
        depth = acc["depth"]
        members = acc["members"]
        last_char = F.right(fragment, F.lit(1))
        depth_delta = (
            F.when(last_char.isin("{", "["), 1)
            .when(last_char.isin("}", "]"), -1)
            .otherwise(0)
        )
        appended = F.when(
            (depth == 1) & (fragment != "}"), F.array_append(members, fragment)
        )
        return F.struct(
            (depth + depth_delta).alias("depth"),
            appended.otherwise(members).alias("members"),
        )

    def parse_member(member: Column) -> Column:
        key, token = (F.regexp_extract(member, _MEMBER, group) for group in (1, 2))
        return F.struct(
            _evaluate_once(key, as_string).alias("name"), token.alias("token")
        )

    fragments = F.regexp_extract_all(text, F.lit(_MEMBER_STRING_OR_BRACKET), 0)
    initial = F.struct(
        F.lit(0).alias("depth"), F.array().cast("array<string>").alias("members")
    )
    members = F.aggregate(
        fragments,
        initial,
        collect_top_level,
        lambda acc: F.transform(acc["members"], parse_member),
    )
    return F.when(_is_single_object(text), members)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced.

    The lambda also keeps this rarely used path out of the whole-stage codegen method, which would
    otherwise exceed the JVM's JIT compilation size limit and slow down every row.
    """
    return F.transform(F.array(value), func)[0]


def _token_kind(token: Column) -> Column:
    first_char = F.substring(token, 1, 1)
    return (
        F.when(first_char == "n", "null")
        .when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
