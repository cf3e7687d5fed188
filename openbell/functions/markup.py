"""HTML text and table extraction, and strict JSON parsing.

Spark has no built-in function for decoding HTML entities, so that step runs in an Arrow UDF. The UDF also normalises
whitespace, so that a downstream UDF can be chained in the same Python worker.
"""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from openbell.functions.strings import WHITESPACE, map_texts

# These patterns are valid in both Java and Python. A quoted attribute value may contain ">".
_QUOTED_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')"""
_REST_OF_TAG = rf"(?:[^<>=]++|{_QUOTED_VALUE}|=)*+>"
_ANY_TAG = rf"(?:/?[A-Za-z]|[!?]){_REST_OF_TAG}"
_COMMENT_SCRIPT_OR_STYLE = (
    rf"(?is:!--.*?(?:-->|\Z)|(script|style)(?=[\s>]){_REST_OF_TAG}.*?(?:</\1\s*>|\Z))"
)
_TAG = f"<{_ANY_TAG}"
_HIDDEN_MARKUP = f"<{_COMMENT_SCRIPT_OR_STYLE}"
_MARKUP = f"<(?:{_COMMENT_SCRIPT_OR_STYLE}|{_ANY_TAG})"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Oversized numeric references are replaced first, as they can make ``unescape`` raise."""
    return (
        html.unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _to_plain_text(text: str) -> str:
    collapsed = re.sub("  +", " ", _decode_entities(text).replace("\t", " "))
    return re.sub("\n\n\n+", "\n\n", collapsed).strip(WHITESPACE)


def _decoded_texts(texts: pa.Array) -> pa.Array:
    return map_texts(_to_plain_text, texts)


def _extract_visible_text(fragment: str) -> str:
    return "".join(
        _decode_entities(text_node).strip(WHITESPACE)
        for text_node in re.split(_TAG, fragment)
    )


def _visible_texts(cells: pa.Array) -> pa.Array:
    """Extract visible text once per distinct cell in a batch, without converting the enclosing lists to Python."""
    if pa.types.is_list(cells.type):
        return pa.ListArray.from_arrays(
            cells.offsets, _visible_texts(cells.values), mask=cells.is_null()
        )
    encoded = cells.dictionary_encode()
    return map_texts(_extract_visible_text, encoded.dictionary).take(encoded.indices)


def plain_text(page: Column | str) -> Column:
    """Convert an HTML page to plain text, collapsing repeated spaces and consecutive empty lines."""

    @F.arrow_udf("string")
    def decode(texts: pa.Array) -> pa.Array:
        return _decoded_texts(texts)

    return decode(F.regexp_replace(page, _MARKUP, " "))


def _build_element_pattern(name: str, condition: str = "") -> str:
    """Build a regex that captures an element's inner HTML."""
    return rf"(?is)<{name}(?=[\s>]){condition}{_REST_OF_TAG}(.*?)(?:</{name}\s*>|\z)"


def extract_elements(fragment: Column | str, name: str) -> Column:
    """Return the inner HTML of every element with the given tag name, in document order."""
    return F.regexp_extract_all(fragment, F.lit(_build_element_pattern(name)), 1)


def extract_table(page: Column | str, table_id: str) -> Column:
    """Return the inner HTML of the table with the given id, falling back to the first table, then to null."""
    id_pattern = rf"(?-i:{re.escape(table_id)})"
    id_lookahead = rf"""(?=(?:{_QUOTED_VALUE}|(?!\sid\s*=)[^<>])*+\sid\s*=\s*(?:"{id_pattern}"|'{id_pattern}'|{id_pattern}[\s>]))"""
    visible_html = F.regexp_replace(page, _HIDDEN_MARKUP, "<!>")
    matching_tables = F.regexp_extract_all(
        visible_html, F.lit(_build_element_pattern("table", id_lookahead)), 1
    )
    return F.coalesce(
        F.get(matching_tables, 0), F.get(extract_elements(visible_html, "table"), 0)
    )


def _apply_visible_text_udf(cells: Column, sql_type: str) -> Column:
    # Mark the UDF nondeterministic so the optimiser does not duplicate it in every filter on its result.
    return F.arrow_udf(_visible_texts, sql_type).asNondeterministic()(cells)


def extract_cell_texts(fragment: Column | str, cell_tag: str) -> Column:
    """Return the text of each ``th`` or ``td`` cell, with its text nodes trimmed and concatenated."""
    return _apply_visible_text_udf(
        extract_elements(fragment, cell_tag), "array<string>"
    )


def extract_row_texts(table: Column | str, cell_tag: str) -> Column:
    """Return the cell texts of each table row, as in ``extract_cell_texts``.

    When selected together with the header's cell texts, both UDFs run in one Python worker.
    """
    return _apply_visible_text_udf(
        F.transform(
            extract_elements(table, "tr"), lambda row: extract_elements(row, cell_tag)
        ),
        "array<array<string>>",
    )


def parse_json_object(body: Column | str, sql_type: str) -> Column:
    """Parse a string containing exactly one JSON object. Return null for truncated or malformed input.

    On its own, ``from_json`` ignores anything after the first value and returns a struct of nulls for
    malformed input. Wrapping the input in a single-element array avoids both problems.
    """
    values = F.from_json(
        F.concat(F.lit("["), body, F.lit("]")),
        f"array<{sql_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(F.size(values) == 1, F.get(values, 0))


def is_json_object(body: Column | str) -> Column:
    """Check whether a string is a single well-formed JSON object, regardless of its schema."""
    return parse_json_object(body, "struct<any_field: string>").isNotNull()
