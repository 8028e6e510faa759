"""Extract link texts from one element of an HTML page.

Finding the end of an element requires tracking nesting depth, and link texts need HTML entity decoding. Spark has
no built-in for either, so this module uses a small Arrow UDF that makes a single pass over each page.
"""

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<opaque>script|style)(?=[\s/>]).*?(?:</(?P=opaque)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<closing>/)?(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CLASS_TOKEN = re.compile(r"\S+", re.ASCII)


@dataclass(frozen=True)
class LinkSelector:
    """Selects links whose href matches `href_pattern` within the first `element` that has `class_token`."""

    element: str
    class_token: str | None = None
    href_pattern: str = ""


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            return unescape("".join(value_groups))
    return None


def _find_container_start(
    html: str, element: str, class_token: str | None
) -> int | None:
    for tag in _MARKUP.finditer(html):
        if (tag["name"] or "").lower() == element and not tag["closing"]:
            classes = _CLASS_TOKEN.findall(
                _get_attribute(tag["attributes"], "class") or ""
            )
            if class_token is None or class_token in classes:
                return tag.end()
    return None


def scan_links(html: str, selector: LinkSelector) -> list[str]:
    """Return the selected link texts in document order. An unclosed link or container extends as far as possible."""
    element = selector.element.lower()
    position = _find_container_start(html, element, selector.class_token)
    if position is None:
        return []
    search_href = re.compile(selector.href_pattern).search
    links, in_link, depth = [], False, 1
    for tag in _MARKUP.finditer(html, position):
        if in_link:
            links[-1].append(html[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if name == element:
            depth += -1 if tag["closing"] else 1
            if depth == 0:
                break
        elif name == "a":
            href = None if tag["closing"] else _get_attribute(tag["attributes"], "href")
            in_link = href is not None and search_href(href) is not None
            if in_link:
                links.append([])
    if in_link and depth > 0:
        links[-1].append(html[position:])
    return ["".join(map(unescape, fragments)) for fragments in links]


def extract_link_texts(html: Column, selector: LinkSelector) -> Column:
    """Return an array of the selected link texts, or an empty array for a null page."""

    @arrow_udf("array<string>")
    def selected_links(pages: pa.Array) -> pa.Array:
        return pa.array(
            [scan_links(page or "", selector) for page in pages.to_pylist()],
            pa.list_(pa.string()),
        )

    return selected_links(html)
