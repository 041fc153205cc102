"""Decode raw document bytes to text using each document's declared charset.

Spark supports only a few charsets, so this step runs in Python on Arrow batches.
"""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from matchmart.operators.batching import SizedValues, expand_rows
from matchmart.sources.markup import TAG_REST, get_attribute, strip_hidden_markup
from matchmart.sources.responses import USABLE

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
# Web charsets mapped to the Python codecs that decode them.
_CODECS = {
    **{
        name: name
        for name in "utf-8 ibm866 koi8-r koi8-u macintosh gb18030 euc-jp iso-2022-jp".split()
    },
    **{f"windows-{number}": f"cp{number}" for number in (874, *range(1250, 1259))},
    **{
        f"iso-8859-{number}": f"iso8859-{number}"
        for number in (*range(2, 9), 10, *range(13, 17))
    },
    "shift_jis": "cp932",
    "euc-kr": "cp949",
    "big5": "big5hkscs",
    "x-mac-cyrillic": "mac-cyrillic",
}
# Charset labels that browsers recognize but Python does not, mapped to Python equivalents.
_LABEL_ALIASES = {
    **dict.fromkeys(("unicode-1-1-utf-8", "unicode11utf8", "unicode20utf8"), "utf-8"),
    **dict.fromkeys(("unicode", "ucs-2", "iso-10646-ucs-2"), "utf-16"),
    **{f"iso8859{number}": f"iso-8859-{number}" for number in range(1, 16)},
    "iso-8859-8-i": "iso-8859-8",
    "koi8": "koi8-r",
    "koi8-ru": "koi8-u",
    "mac": "macintosh",
    "dos-874": "cp874",
    "windows-31j": "cp932",
    "windows-949": "cp949",
}
# Declared charsets that browsers override with a superset, or with UTF-8 because the declaration was readable as ASCII.
_CHARSET_OVERRIDES = {
    **dict.fromkeys(("ascii", "iso8859-1"), "windows-1252"),
    "iso8859-9": "windows-1254",
    **dict.fromkeys(("iso8859-11", "tis-620"), "windows-874"),
    **dict.fromkeys(("gb2312", "gbk"), "gb18030"),
    "shift_jis": "shift_jis",
    "euc_kr": "euc-kr",
    "big5": "big5",
    **dict.fromkeys(("utf-16", "utf-16-le", "utf-16-be"), "utf-8"),
}
_CODEC_TO_CHARSET = {
    codecs.lookup(codec).name: charset for charset, codec in _CODECS.items()
} | _CHARSET_OVERRIDES

_META_TAG = re.compile(rf"<meta({TAG_REST})", re.I | re.A)
_CHARSET_PARAMETER = re.compile(r"""charset\s*=\s*["']?([^\s"';]+)""", re.I | re.A)


def _iter_declared_charsets(page: bytes) -> Iterator[str]:
    """Yield the charset labels declared in a page's meta tags, ignoring comments and scripts."""
    for tag in _META_TAG.finditer(strip_hidden_markup(page.decode("latin-1"))):
        if label := (get_attribute(tag[1], "charset") or "").strip(" \t\r\n/"):
            yield label
        elif (get_attribute(tag[1], "http-equiv") or "").lower() == "content-type":
            yield from _CHARSET_PARAMETER.findall(
                get_attribute(tag[1], "content") or ""
            )


def _resolve_charset(label: str) -> str | None:
    try:
        python_label = _LABEL_ALIASES.get(
            unprefixed := label.removeprefix("x-"), unprefixed
        )
        return (
            label
            if label in _CODECS
            else _CODEC_TO_CHARSET[codecs.lookup(python_label).name]
        )
    except (LookupError, ValueError):
        return None


def _decode_with_charset(content: bytes, charset: str) -> tuple[str, str, str]:
    try:
        return content.decode(_CODECS.get(charset, charset)), charset, USABLE
    except UnicodeDecodeError:
        return (
            content.decode(_CODECS.get(charset, charset), "replace"),
            charset,
            "undecodable",
        )


def _is_mostly_invalid_utf8(content: bytes) -> bool:
    """Return whether most non-ASCII bytes are invalid UTF-8, tolerating a stray byte or truncated last character."""
    valid_text, consumed_bytes = codecs.utf_8_decode(content, "ignore")
    valid_bytes = len(valid_text.encode())
    return consumed_bytes - valid_bytes > valid_bytes - len(
        valid_text.encode("ascii", "ignore")
    )


def _decode(
    content: bytes, is_html: bool, fallback: str | None
) -> tuple[str, str, str]:
    if bom := next(filter(content.startswith, _BYTE_ORDER_MARKS), None):
        return _decode_with_charset(content.removeprefix(bom), _BYTE_ORDER_MARKS[bom])
    labels = _iter_declared_charsets(content) if is_html else iter(())
    declared_charset = _resolve_charset(next(labels, "utf-8").lower())
    text, charset, verdict = _decode_with_charset(content, declared_charset or "utf-8")
    if (
        fallback
        and charset == "utf-8"
        and verdict != USABLE
        and _is_mostly_invalid_utf8(content)
    ):
        fallback_text, _, fallback_verdict = _decode_with_charset(content, fallback)
        if fallback_verdict == USABLE:
            return fallback_text, fallback, "assumed_charset"
    return text, charset, verdict if declared_charset else "unknown_charset"


def decode_documents(
    raw_documents: DataFrame, is_html: bool = True, fallback_charset: str | None = None
) -> DataFrame:
    """Replace the binary `content` column with the decoded `body`, the `charset` used and a `verdict`.

    Charset precedence is the byte-order mark (BOM), then the first meta declaration anywhere on the page (HTML
    only), then UTF-8. No rows are dropped: a document with an `unknown_charset` is decoded as UTF-8, and
    `undecodable` bytes become U+FFFD. Null content, e.g. from a failed request, produces a null body.

    Legacy sites often omit the charset or wrongly declare UTF-8. If a document has no BOM and resolves to UTF-8
    but most of its non-ASCII bytes are invalid, `fallback_charset` is used, provided it is set and decodes
    without errors. The verdict is then `assumed_charset`.
    """
    fallback = fallback_charset and _resolve_charset(fallback_charset.lower())
    if fallback_charset and not fallback:
        raise ValueError(f"unknown character set: {fallback_charset}")

    def decode_batch(batch: pa.RecordBatch) -> SizedValues:
        for row_index, content in enumerate(batch["content"]):
            decoded = (
                _decode(content.as_py(), is_html, fallback)
                if content.is_valid
                else (None, None, USABLE)
            )
            yield (row_index, *decoded), len(decoded[0] or "")

    passthrough_cols = [name for name in raw_documents.columns if name != "content"]
    return expand_rows(
        raw_documents,
        decode_batch,
        passthrough_cols,
        dict.fromkeys(("body", "charset", "verdict"), pa.string()),
    )
