"""Extract the title and one table, selected by class, from possibly malformed HTML.

Spark's ``xpath`` functions accept only XML, so this is the only parser that runs in Python.
"""

import html
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE
_RAW_TEXT_TAGS = "script|style|title|textarea"
_TAG_NAME_PATTERN = r"/?[a-z][^\s/>]*+"
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""

# Matches one markup token and the text after it. The content of a raw text element (the "opaque"
# group) is not parsed as markup. A self-closing title, as in an SVG image, has no content.
TOKEN_RE = re.compile(
    rf"""
    < (?: (?! title {_ATTRIBUTES_PATTERN} (?<=/) > )
          (?P<opaque>{_RAW_TEXT_TAGS}) (?=[\s/>]) {_ATTRIBUTES_PATTERN} >?
          (?P<content>.*?) (?=</(?P=opaque)[\s/>]|\Z)
        | (?P<tag>{_TAG_NAME_PATTERN}) (?P<attributes>{_ATTRIBUTES_PATTERN}) >?
        | !-- (?:-?>|.*?(?:--!?>|\Z))
        | [/!?] [^>]*+ >? )
    (?P<text>(?:[^<]++|<(?![a-z/!?]))*+)
    """,
    _FLAGS,
)
# Matches a span with no tables, comments or raw text elements, so it can be skipped in one step.
_SKIPPABLE_MARKUP_RE = re.compile(
    rf"(?: [^<]++ | <(?![a-z/!?]) | <(?!table|{_RAW_TEXT_TAGS}) {_TAG_NAME_PATTERN} {_ATTRIBUTES_PATTERN} >? )*+",
    _FLAGS,
)
ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_LONG_CHAR_REF_RE = re.compile(r"&#([0-9]{8,})")

_CELL_BOUNDARIES = {"td", "/td", "th"}
_ROW_BOUNDARIES = {"tr", "/tr", "thead", "/thead", "tbody", "/tbody", "tfoot", "/tfoot"}

_PAGE_TYPE = "struct<title:string, rows:array<array<string>>>"
_ARROW_PAGE_TYPE = pa.struct(
    [("title", pa.string()), ("rows", pa.list_(pa.list_(pa.string())))]
)


def unescape(text: str) -> str:
    """Decode character references, including those that exceed Python's integer digit limit.

    Truncating to eight significant digits is safe: such a value is already outside the Unicode
    range and decodes to the replacement character.
    """
    if "&#" in text:
        text = _LONG_CHAR_REF_RE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    return html.unescape(text)


def _get_class_attribute(attributes: str) -> str:
    for name, *value in ATTRIBUTE_RE.findall(attributes):
        if name.lower() == "class":
            return unescape("".join(value))
    return ""


def _parse_table_rows(page: str, start: int) -> list[list[str]]:
    rows: list[list[str]] = [[]]
    in_cell = False
    nested_tables = 0
    for token in TOKEN_RE.finditer(page, start):
        raw_text_tag, content, tag, _, text = token.groups("")
        tag = tag.lower()
        if tag in _CELL_BOUNDARIES and not nested_tables:
            in_cell = tag == "td"
        elif tag in _ROW_BOUNDARIES and not nested_tables:
            in_cell = False
            rows.append([])
        elif tag in ("table", "/table"):
            nested_tables += 1 if tag == "table" else -1
            if nested_tables < 0:
                break
        if in_cell and (text or content):
            is_code = raw_text_tag.lower() in ("script", "style")
            rows[-1].append(content if is_code else unescape(text or content))
    return [row for row in rows if row]


def parse_html_page(
    page: str, class_marker: str
) -> tuple[str | None, list[list[str]] | None]:
    """Return the first non-empty title and the rows of the first matching table.

    A table matches if its class attribute contains ``class_marker``. Each row lists the text nodes
    in its data cells, and empty rows are dropped. A nested table only adds text to the enclosing
    cell. A missing title or table is returned as ``None``.
    """
    title = rows = None
    position = 0
    while title is None or rows is None:
        token = TOKEN_RE.match(page, _SKIPPABLE_MARKUP_RE.match(page, position).end())
        if token is None:
            break
        position = token.end()
        raw_text_tag, content, tag, attributes, _ = token.groups("")
        if title is None and content and raw_text_tag.lower() == "title":
            title = unescape(content)
        elif (
            rows is None
            and tag.lower() == "table"
            and class_marker in _get_class_attribute(attributes)
        ):
            rows = _parse_table_rows(page, position)
    return title, rows


def scan_page(page: Column, class_marker: str) -> Column:
    """Parse an HTML column into a struct of its ``title`` and the matching table's ``rows``."""

    @F.arrow_udf(_PAGE_TYPE)
    def scan(pages: pa.Array) -> pa.Array:
        parsed_pages = [
            parse_html_page(text.as_py() or "", class_marker) for text in pages
        ]
        return pa.array(parsed_pages, _ARROW_PAGE_TYPE)

    return scan(page)
