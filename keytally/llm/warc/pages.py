"""Extract visible text and metadata from web pages. All regexes run in linear time on malformed HTML."""

from __future__ import annotations

import re
from html import unescape

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
# Browsers scan this many leading bytes for a charset declaration.
_CHARSET_SNIFF_BYTES = 1024

_INSIDE_TAG = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_INVISIBLE_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)(?=[\s>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TITLE = re.compile(rf"<title\b{_INSIDE_TAG}>([^<]*)", re.I)
# Elements that browsers render on a new line.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav"
    "|ol|option|p|pre|section|table|td|th|tr|ul"
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_TAG_NAMES})\b{_INSIDE_TAG}>", re.I)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_INSIDE_TAG}>")
_METADATA_TAG = re.compile(
    rf"<(a|area|base|html|iframe|img|link|meta)\s({_INSIDE_TAG})>", re.I
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")


def decode_page(body: bytes, content_type: str) -> str:
    """Decode ``body`` using the header's charset, falling back to the page's own declaration and then UTF-8."""
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, _CHARSET_SNIFF_BYTES
    )
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    return text.removeprefix("\ufeff")


def parse_page(html: str) -> tuple[str, dict]:
    """Return the visible text (one line per block element) and metadata (title, language, meta tags and links)."""
    visible_html = _INVISIBLE_CONTENT.sub("", html)
    title = _TITLE.search(visible_html)
    metadata = {
        "title": title and " ".join(unescape(title[1]).split()),
        "language": None,
        "meta": [],
        "links": [],
    }
    for name, attribute_text in _METADATA_TAG.findall(visible_html):
        tag, attribute_matches = name.lower(), _ATTRIBUTE.findall(attribute_text)
        attributes = {
            key.lower(): unescape("".join(values))
            for key, *values in attribute_matches
            if key != "/"
        }
        if tag == "html":
            metadata["language"] = attributes.get("lang")
        elif tag == "meta":
            metadata["meta"].append(attributes)
        elif url := attributes.get("href") or attributes.get("src"):
            metadata["links"].append({"tag": tag, "url": url})

    html_with_breaks = _BLOCK_TAG.sub(
        "\n", _TITLE.sub("", visible_html).replace("\n", " ")
    )
    lines = [
        " ".join(line.split())
        for line in unescape(_TAG.sub("", html_with_breaks)).split("\n")
        if line
    ]
    return "\n".join(filter(None, lines)), metadata
