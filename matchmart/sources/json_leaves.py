"""Per-row fallback for `json_fields` that flattens JSON documents exceeding Spark's parser limits."""

import json
import math
import re
from collections.abc import Iterator

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}
_KINDS = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def _parse_json_iteratively(body: str) -> dict | list:
    """Parse like `json.loads`, but use an explicit stack instead of recursion to support any nesting depth."""
    # `int` rejects NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(parse_int=float, parse_constant=int)
    stack, pos = [[]], 0

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE.match(body, pos).end()
        pos += (matched := body.startswith(token, pos))
        return matched

    def parse_scalar() -> str | float | bool | None:
        nonlocal pos
        value, pos = decoder.raw_decode(body, pos)
        return value

    def next_value() -> object:
        return {} if consume("{") else [] if consume("[") else parse_scalar()

    while True:
        parent, value = stack[-1], next_value()
        if isinstance(parent, list):
            parent.append(value)
        elif isinstance(key := value, str) and consume(":"):
            parent[key] = value = next_value()
        else:
            raise ValueError(f"no field name before character {pos}")
        if type(value) in _CLOSING_BRACKETS and not consume(
            _CLOSING_BRACKETS[type(value)]
        ):
            stack.append(value)
            continue
        while len(stack) > 1 and consume(_CLOSING_BRACKETS[type(stack[-1])]):
            stack.pop()
        if len(stack) == 1 and _WHITESPACE.fullmatch(body, pos):
            return stack[0][0]
        if len(stack) == 1 or not consume(","):
            raise ValueError(f"unexpected character {pos}")


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with a question mark, as Spark does."""
    return text.encode(errors="replace").decode()


def iter_leaves(body: str) -> Iterator[tuple]:
    """Yield each leaf's `path`, `field`, `kind` and three typed values, as in `extract_field_values`.

    Yields nothing unless `body` is a single JSON object.
    """
    try:
        document = _parse_json_iteratively(body)
    except ValueError:
        return
    stack = [("", "", document)] if document and isinstance(document, dict) else []
    while stack:
        path, field, node = stack.pop()
        if node and isinstance(node, dict):
            segments = (
                "/"
                + _replace_lone_surrogates(key).replace("~", "~0").replace("/", "~1")
                for key in node
            )
            stack += (
                (path + segment, field + segment, member)
                for segment, member in zip(segments, node.values())
            )
        elif node and isinstance(node, list):
            stack += (
                (f"{path}/{index}", f"{field}/*", member)
                for index, member in enumerate(node)
            )
        else:
            text = _replace_lone_surrogates(node) if isinstance(node, str) else None
            number = node if isinstance(node, float) and math.isfinite(node) else None
            yield path, field, _KINDS[type(node)], text, number, (
                node if isinstance(node, bool) else None
            )
