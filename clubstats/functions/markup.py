"""Decode HTML entities and parse JSON embedded in HTML attributes."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entities emitted by the page templates. The ampersand must come last to avoid double decoding.
_COMMON_HTML_ENTITIES = {
    "&quot;": '"',
    "&#x27;": "'",
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}
# In an attribute value, a named entity without a semicolon is not decoded if an equals sign follows.
_HTML_ENTITY_PATTERN = "^&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[0-9a-zA-Z]++(?:;|(?!=)))"
# Numeric entities 128 to 159 map to Windows-1252 characters, where defined.
_CP1252_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def unescape(text: Column) -> Column:
    """Decode one level of named and numeric HTML entities in an attribute value.

    Nearly all values contain only the common entities and take a fast path of literal replacements. The
    rest are split before each ampersand and decoded using the full HTML5 entity table.
    """
    segments = F.split(text, "(?=&)")
    entities = F.transform(
        segments, lambda segment: F.regexp_extract(segment, _HTML_ENTITY_PATTERN, 0)
    )

    def decode_segment(segment: Column, entity: Column) -> Column:
        return F.coalesce(
            F.concat(
                _decode_html_entity(entity), F.substr(segment, F.length(entity) + 1)
            ),
            segment,
        )

    replaced = text
    for common_entity, character in _COMMON_HTML_ENTITIES.items():
        replaced = F.replace(replaced, F.lit(common_entity), F.lit(character))
    needs_full_decode = text.rlike(f"(?=&)(?!{'|'.join(_COMMON_HTML_ENTITIES)})")
    return F.when(
        needs_full_decode,
        F.array_join(F.zip_with(segments, entities, decode_segment), ""),
    ).otherwise(replaced)


def is_single_json_value(json_text: Column) -> Column:
    """Check that nothing follows the first JSON value, since Spark's parser ignores trailing content.

    The text is wrapped in an array with a sentinel as the second element, which can only be read back if
    the first element ends cleanly. The sentinel is the text's own hash, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(json_text).cast("string")
    second_element = F.get_json_object(
        F.concat(F.lit("["), json_text, F.lit(","), sentinel, F.lit("]")), "$[1]"
    )
    return second_element.eqNullSafe(sentinel)


def get_json_string_field(json_text: Column, field: str) -> Column:
    """Extract a top-level string field from a JSON object, or null unless the whole document is valid JSON."""
    # Apply the sentinel check from :func:`is_single_json_value` in the same pass that reads the field.
    sentinel = F.xxhash64(json_text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), json_text, F.lit(f',{{"{field}":'), sentinel, F.lit("}]")
    )
    values = F.from_json(
        wrapped_json, f"array<struct<`{field}`: variant>>", _STRICT_JSON_OPTIONS
    )[field]
    value = F.get(values, 0)
    sentinel_matches = F.get(values, 1).cast("string") == sentinel
    return F.when(
        sentinel_matches & (F.schema_of_variant(value) == "STRING"),
        value.cast("string"),
    )


def _decode_html_entity(entity: Column) -> Column:
    """Decode a single HTML entity, or return null if it is not recognised."""
    digits = F.regexp_extract(entity, "^&#[xX]?0*([0-9a-fA-F]+)", 1)
    base = F.when(F.lower(entity).startswith("&#x"), 16).otherwise(10)
    code_point = F.when(
        F.length(digits) <= 7,
        F.call_function("conv", digits, base, F.lit(10)).cast("int"),
    )
    decoded_numeric = (
        F.when(
            code_point.between(128, 159),
            F.substr(F.lit(_CP1252_CHARACTERS), code_point - 127, F.lit(1)),
        )
        .when(
            code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF),
            _from_code_point(code_point),
        )
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
    entity_map = F.from_json(F.lit(json.dumps(html5)), "map<string, string>")
    return F.when(entity.startswith("&#"), decoded_numeric).when(
        entity != "", entity_map[F.substr(entity, F.lit(2))]
    )


def _from_code_point(code_point: Column) -> Column:
    byte_order_mark = F.lit("0000FEFF")
    return F.decode(
        F.unhex(F.concat(byte_order_mark, F.lpad(F.hex(code_point), 8, "0"))), "UTF-32"
    )
