"""Parsing and serialization of JSON order payloads.

Most messages use the *canonical format*, the exact layout that :func:`order_json` writes. Their
fields can be extracted by position, which is much cheaper than invoking a JSON parser. All other
messages fall back to a full parse, which gives equivalent results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substring_index,
    try_validate_utf8,
    when,
    xxhash64,
)

from orderloom.functions.amounts import is_finite

_STRICT_JSON = {"allowSingleQuotes": "false"}

_CANONICAL_PATTERN = (
    r'^\{"product_id": [1-9]\d*+, "quantity": [1-9]\d*+, '
    r'"price_per_unit": (?:0|[1-9]\d{0,9}+)\.\d++, "timestamp": "[\d-]{19}"\}\z'
)
_CANONICAL_SKELETON = '{"product_id":1,"quantity":1,"price_per_unit":1,"timestamp":""}'
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^"{}\[\],:]++'
_REWRITTEN_VALUE_PATTERN = r'^(?:[{\["]|-?[\d.]++(?:E-?\d++)?\z)'
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_KEY_STRING_OR_DIGITS_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*:)|("){_STRING_BODY_PATTERN}(")|([1-9])\d++'
)


def order_json(
    product_id: Column, quantity: Column, price: Column, timestamp: Column
) -> Column:
    """Serialize an order as producers do. ``price`` has two decimals, minus one trailing zero."""
    return concat(
        lit('{"product_id": '),
        product_id.cast("string"),
        lit(', "quantity": '),
        quantity.cast("string"),
        lit(', "price_per_unit": '),
        regexp_replace(price.cast("string"), "0$", ""),
        lit(', "timestamp": "'),
        timestamp,
        lit('"}'),
    )


def is_canonical_format(value: Column) -> Column:
    """Check whether a binary payload is in the canonical format. Never returns null."""
    return value.isNotNull() & value.cast("string").rlike(_CANONICAL_PATTERN)


def parse_canonical_order(value: Column) -> Column:
    """Parse a binary payload in the canonical format into an order item struct."""
    text = value.cast("string")

    def extract_number(position: int) -> Column:
        return substring_index(substring_index(text, ",", position), " ", -1)

    return struct(
        extract_number(1).try_cast("bigint").alias("product_id"),
        extract_number(2).try_cast("int").alias("quantity"),
        extract_number(3).try_cast("float").alias("price_per_unit"),
        value.substr(-21, 19).cast("string").alias("timestamp"),
    )


def parse_framed(value: Column, object_schema: str) -> Column:
    """Parse an arbitrary payload into an array for :func:`extract_framed_object` to unpack.

    ``from_json`` stops after the first value and ignores trailing content. Parsing
    ``[<value>, <sentinel>]`` instead forces it to consume the whole payload. The sentinel is an
    object containing the payload's hash, so the payload cannot forge it.
    """
    text = try_validate_utf8(value.cast("string"))
    framed = concat(lit("["), text, lit(',{"product_id":'), _checksum(value), lit("}]"))
    return from_json(framed, f"ARRAY<{object_schema}>", _STRICT_JSON)


def extract_framed_object(framed: Column, value: Column) -> Column:
    """Unpack a :func:`parse_framed` result; null unless ``value`` is exactly one JSON object."""
    checksum_matches = get(framed, 1)["product_id"].cast("string") == _checksum(value)
    return when(checksum_matches, get(framed, 0))


def extract_ambiguous_fields(order: Column, value_column: str) -> Column:
    """Extract raw JSON ``price`` and ``time`` values where the parsed ``order`` is ambiguous.

    Spark's parser reads a quoted ``"NaN"`` as a number and reserializes non-string timestamps in
    its own notation. Such messages are rare, and only they are rescanned.
    """
    price, time = (
        _extract_top_level_field(value_column, name)
        for name in ("price_per_unit", "timestamp")
    )
    return struct(
        when(~is_finite(order["price_per_unit"]), price).alias("price"),
        when(order["timestamp"].rlike(_REWRITTEN_VALUE_PATTERN), time).alias("time"),
    )


def restore_raw_fields(order: Column, raw: Column, keep_overflow: bool) -> Column:
    """Correct a parsed order using the raw values from :func:`extract_ambiguous_fields`."""
    is_invalid_price = (
        raw["price"].rlike('^"' if keep_overflow else r'^(?:"|-?\d)').eqNullSafe(True)
    )
    time = when(~raw["time"].startswith('"'), raw["time"]).otherwise(order["timestamp"])
    validated = order.withField(
        "price_per_unit", when(~is_invalid_price, order["price_per_unit"])
    )
    return validated.withField("timestamp", time)


def json_skeleton(value: Column) -> Column:
    """Reduce a payload to its structure by emptying string values and shortening numbers.

    The skeleton preserves field names and types, and is valid JSON if and only if the payload is.
    Many payloads share the same skeleton.
    """
    text = try_validate_utf8(value.cast("string"))
    skeleton = regexp_replace(text, _KEY_STRING_OR_DIGITS_PATTERN, "$1$2$3$4")
    return when(is_canonical_format(value), _CANONICAL_SKELETON).otherwise(skeleton)


def json_type(field_text: Column) -> Column:
    """Infer the JSON type of a :func:`json_skeleton` field that was parsed as a string."""
    return (
        when(field_text.isNull(), "null")
        .when(field_text == "", "string")
        .when(field_text.isin("true", "false"), "boolean")
        .when(field_text.startswith("{"), "object")
        .when(field_text.startswith("["), "array")
        .otherwise("number")
    )


def _extract_top_level_field(value_column: str, name: str) -> Column:
    """Extract the raw JSON of a valid object's last ``name`` field in one pass over its tokens."""
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    return expr(
        rf"""transform(array(regexp_extract_all(string({value_column}), r'{_TOKEN_PATTERN}', 0)), tokens ->
        aggregate(tokens, named_struct('seen', 0, 'depth', 0, 'key', '', 'colon', 0, 'end', 0),
            (walk, token) -> named_struct(
                'seen', walk.seen + 1,
                'depth', walk.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')),
                'key', IF(startswith(token, '"'), token, walk.key),
                'colon', IF(walk.depth = 1 AND token = ':' AND walk.key RLIKE r'^"{key_pattern}"',
                    walk.seen + 1, walk.colon),
                'end', IF(walk.depth = 1 AND token IN (',', '}}') AND walk.end < walk.colon,
                    walk.seen, walk.end)),
            walk -> btrim(
                array_join(slice(tokens, walk.colon + 1, walk.end - walk.colon), ''), ' \t\r\n')
        ))[0]"""
    )


def _checksum(value: Column) -> Column:
    return xxhash64(value).cast("string")
