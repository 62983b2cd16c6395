"""HTML fragments for email bodies, built as column expressions."""

from __future__ import annotations

import html
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_string, lit

from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.functions.text import code_as_text, null_if_empty, replace_literals

Attributes = Mapping[str, str]


def escape_markup(text: ColumnOrName) -> Column:
    """Escape text for use as HTML or XML element content."""
    return replace_literals(text, {"&": "&amp;", "<": "&lt;", ">": "&gt;"})


def _escape_attribute(text: ColumnOrName) -> Column:
    return replace_literals(escape_markup(text), {'"': "&quot;"})


def html_link(text: ColumnOrName, url: ColumnOrName) -> Column:
    """Build an HTML link, escaping its text and URL."""
    return format_string(
        '<a href="%s">%s</a>', _escape_attribute(url), escape_markup(text)
    )


def html_image_link(content_id: ColumnOrName, url: ColumnOrName) -> Column:
    """Build a link to ``url`` that displays an image attachment inline."""
    return format_string(
        '<a href="%s"><img src="cid:%s"></a>',
        _escape_attribute(url),
        _escape_attribute(content_id),
    )


def _opening_tag(tag: str, attributes: Attributes | None = None) -> str:
    return (
        f"<{tag}"
        + "".join(
            f' {name}="{html.escape(value)}"'
            for name, value in (attributes or {}).items()
        )
        + ">"
    )


def _build_element(
    tag: str, column: str, attributes: Attributes | None = None
) -> Column:
    content = coalesce(
        escape_markup(null_if_empty(code_as_text(column))), lit("&nbsp;")
    )
    return concat(lit(_opening_tag(tag, attributes)), content, lit(f"</{tag}>"))


@dataclass(frozen=True)
class HtmlTable:
    """Layout of an HTML table with one row per record. Null and empty cells render as a non-breaking space.

    ``headings`` maps column names to header labels. ``column_attributes`` sets per-column cell
    attributes such as ``width``, ``align`` or ``style``; ``attributes`` applies to the ``<table>`` tag.
    """

    headings: Mapping[str, str]
    attributes: Attributes = field(default_factory=dict)
    column_attributes: Mapping[str, Attributes] = field(default_factory=dict)

    def line(self) -> Column:
        """Render each record as a ``<tr>`` element."""
        cells = [
            _build_element("td", column, self.column_attributes.get(column))
            for column in self.headings
        ]
        return concat(lit("<tr>"), *cells, lit("</tr>"))

    @property
    def opening(self) -> str:
        """The opening ``<table>`` tag and the header row."""
        header_cells = "".join(
            f"{_opening_tag('th', self.column_attributes.get(column))}{html.escape(label, quote=False)}</th>"
            for column, label in self.headings.items()
        )
        return f"{_opening_tag('table', self.attributes)}<tr>{header_cells}</tr>"

    @property
    def closing(self) -> str:
        """The closing ``</table>`` tag."""
        return "</table>"


@dataclass(frozen=True)
class HtmlList:
    """Layout of a bulleted or numbered HTML list of one column's values. ``attributes`` may include ``start``."""

    column: str
    ordered: bool = False
    attributes: Attributes = field(default_factory=dict)

    def line(self) -> Column:
        """Render each record as an ``<li>`` element."""
        return _build_element("li", self.column)

    @property
    def opening(self) -> str:
        """The opening ``<ol>`` or ``<ul>`` tag."""
        return _opening_tag("ol" if self.ordered else "ul", self.attributes)

    @property
    def closing(self) -> str:
        """The closing ``</ol>`` or ``</ul>`` tag."""
        return "</ol>" if self.ordered else "</ul>"
