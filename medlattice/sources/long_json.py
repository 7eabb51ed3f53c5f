"""Shorten JSON objects that may exceed the limits of Spark's parser. This module runs on executors."""

import json
import re
import sys
from collections.abc import Collection

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_MAX_STRING_LENGTH = 100


def shorten(text: str, keys: Collection[str]) -> str | None:
    """Return the object with only ``keys``, or ``None`` if the text is not exactly one strictly valid JSON object.

    Nested values become empty lists, numbers are clamped to the double range and long strings are truncated, so
    values that no form field allows still fail validation.
    """
    try:
        parsed = _parse_json_iteratively(text)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return json.dumps(
        {key: _truncate_value(parsed[key]) for key in keys if key in parsed}
    )


def _parse_json_iteratively(text: str) -> dict | list:
    """Parse each object or array separately, innermost first, so that deep nesting cannot overflow the call stack."""
    stack, position = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1].append(text[position : token.start()])
            stack.append([])
            position = token.start()
        elif token[0] in ("]", "}") and len(stack) > 1:
            flat_json = "".join(stack.pop()) + text[position : token.end()]
            value = json.loads(
                flat_json, parse_int=float, parse_constant=_reject_json_constant
            )
            stack[-1].append("[]")
            position = token.end()
    if len(stack) > 1 or ("".join(stack[0]) + text[position:]).strip(" \t\r\n") != "[]":
        raise ValueError("The text is not one object or array")
    return value


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _truncate_value(value: object) -> object:
    if isinstance(value, float):
        return max(-sys.float_info.max, min(value, sys.float_info.max))
    return value[:_MAX_STRING_LENGTH] if isinstance(value, str) else value
