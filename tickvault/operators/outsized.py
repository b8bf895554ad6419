"""Fallback parser for the rare payloads and dumped documents that exceed Spark's JSON parser limits.

Spark rejects nesting 1,000 deep, numbers of 1,000 digits, keys of 50,000 characters, and very large
strings and values. JSON has no such limits, and an ignored field must not invalidate a payload. This
is the only Python code that ingestion runs on executors, and it runs only for such payloads.
"""

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from decimal import Decimal, InvalidOperation

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_MAX_PARSE_DEPTH = 100
_MAX_INLINE_CHARS = 4096


class _RawNumber(str):
    """A JSON number stored as its source text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_decode = json.JSONDecoder(
    parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_reject_constant
).decode


def _parse_json(text: str) -> object:
    """Parse strict JSON. If the recursion limit is hit, validate deep containers separately and leave them empty."""
    try:
        return _decode(text)
    except RecursionError:
        stack, parts, depth, offset = [], [], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            depth += 1
            if depth % _MAX_PARSE_DEPTH == 0:
                parts.append(text[offset : token.start()])
                stack.append(parts)
                parts, offset = [], token.start()
        elif token[0] in ("]", "}"):
            if stack and depth % _MAX_PARSE_DEPTH == 0:
                _decode("".join(parts) + text[offset : token.end()])
                parts, offset = stack.pop(), token.end()
                parts.append("[]")
            depth -= 1
    if stack:
        raise ValueError("a container is not closed")
    return _decode("".join(parts) + text[offset:])


def _as_text(value: object) -> str | None:
    return value.encode(errors="replace").decode() if type(value) is str else None


def _as_number(value: object) -> float | None:
    return float(value) if isinstance(value, _RawNumber) else None


def _as_whole_number(value: object) -> float | None:
    try:
        is_integral = (
            isinstance(value, _RawNumber)
            and Decimal(value) == Decimal(value).to_integral_value()
        )
    except InvalidOperation:
        return None
    return float(value) if is_integral else None


def _read_entry_value(entry: object) -> float | None:
    return _as_number(entry[1]) if isinstance(entry, list) and len(entry) > 1 else None


def _to_json(value: object, depth: int = 0) -> str:
    """Serialize an element for quarantine, omitting content nested beyond the maximum parse depth."""
    if isinstance(value, list):
        return f"[{','.join(_to_json(item, depth + 1) for item in value if depth < _MAX_PARSE_DEPTH)}]"
    if isinstance(value, dict):
        members = value.items() if depth < _MAX_PARSE_DEPTH else ()
        return f"{{{','.join(json.dumps(key) + ':' + _to_json(item, depth + 1) for key, item in members)}}}"
    return value if isinstance(value, _RawNumber) else json.dumps(value)


def read_elements(
    text: str,
    is_snapshot: bool,
    text_fields: Sequence[str],
    numeric_fields: Sequence[str],
) -> Iterator[dict]:
    """Yield a body's typed ``record`` or ``point`` elements, or a single row with its ``fault``, if any."""
    try:
        body = _parse_json(text)
    except ValueError:
        yield {"fault": "invalid_json", "raw_text": text}
        return
    items = body
    if not is_snapshot:
        items = (
            None
            if not isinstance(body, dict)
            else [] if body.get("prices") is None else body["prices"]
        )
    if not isinstance(items, list):
        yield {"fault": "wrong_shape", "raw_text": text}
    elif not items:
        yield {}
    elif is_snapshot:
        for pos, item in enumerate(items):
            fields = item if isinstance(item, dict) else {}
            record = {name: _as_text(fields.get(name)) for name in text_fields}
            record |= {name: _as_number(fields.get(name)) for name in numeric_fields}
            yield {"pos": pos, "record": record, "raw_text": _to_json(item)}
    else:
        volumes = iter(
            body["total_volumes"] if isinstance(body.get("total_volumes"), list) else []
        )
        for pos, item in enumerate(items):
            epoch_ms = (
                _as_whole_number(item[0])
                if isinstance(item, list) and len(item) == 2
                else None
            )
            point = {
                "epoch_ms": epoch_ms,
                "close": _read_entry_value(item),
                "volume": _read_entry_value(next(volumes, None)),
            }
            yield {"pos": pos, "point": point, "raw_text": _to_json(item)}


def abridge(text: str) -> tuple[str | None, list[tuple[str, str]]]:
    """Rewrite JSON to fit Spark's parser limits, preserving the top two levels of object fields.

    Arrays and deeper objects are emptied, numbers become doubles, and long strings are replaced with
    placeholders. Returns the new text (None for invalid input) and the (placeholder, string) pairs.
    """
    # The text cannot contain its own hash, so placeholders cannot collide with its strings.
    digest = hashlib.sha256(text.encode()).hexdigest()
    replacements = []

    def serialize(value: object, depth: int) -> str:
        if isinstance(value, dict):
            members = value.items() if depth < 2 else ()
            return f"{{{','.join(serialize(key, depth) + ':' + serialize(item, depth + 1) for key, item in members)}}}"
        if isinstance(value, list):
            return "[]"
        if isinstance(value, _RawNumber):
            return repr(float(value)).replace("inf", "1e999")
        if isinstance(value, str) and len(value) > _MAX_INLINE_CHARS:
            replacements.append((f"{digest}-{len(replacements)}", _as_text(value)))
            return json.dumps(replacements[-1][0])
        return json.dumps(value)

    try:
        return serialize(_parse_json(text), 0), replacements
    except ValueError:
        return None, []
