"""Minimal helpers for HTML tags, attributes and character references, shared by the page parsers."""

import re
from html import unescape

# Matches everything after a tag name, through the first ">" outside a quoted value or the end of a truncated page.
TAG_REST = r"""(?:[\s/](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)?+(?:>|\Z)"""

_ATTRIBUTE = re.compile(r"""([^\s/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""")
_HIDDEN = re.compile(
    r"<(?=[!s])(?:!--.*?(?:-->|\Z)|(script|style)[\s/>].*?(?:</\1\s*>|\Z))",
    re.I | re.S | re.A,
)
_BRACKET_IN_VALUE = re.compile(r"""=\s*+(?>"[^"<]*|'[^'<]*|[^\s<>]*)<""")
_HIDDEN_OR_TAG = re.compile(
    rf"{_HIDDEN.pattern}|<(/?[a-z][^\s/>]*+{TAG_REST})", _HIDDEN.flags
)
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def strip_hidden_markup(page: str) -> str:
    """Remove comments, scripts and styles, and escape every `<` inside a tag.

    The result can be searched for tags from any position. Only pages that may have such a `<` are scanned tag by tag.
    """
    fragments = _HIDDEN.split(page)[::2]
    if not _BRACKET_IN_VALUE.search("<".join(fragments)):
        return "".join(fragments)
    return _HIDDEN_OR_TAG.sub(
        lambda match: "<" + match[2].replace("<", "&lt;") if match[2] else "", page
    )


def get_attribute(attributes: str, name: str) -> str | None:
    """Return the first value of attribute `name` in a tag's attribute text. `name` must be lowercase."""
    values = (
        "".join(groups)
        for attr_name, *groups in _ATTRIBUTE.findall(attributes)
        if attr_name.lower() == name
    )
    return next(values, None)


def decode_references(text: str) -> str:
    """Decode named and numeric character references, allowing any amount of zero padding."""
    return unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
