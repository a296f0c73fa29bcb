"""A chat template whose output round-trips losslessly for any message content."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Message(NamedTuple):
    role: str
    text: str


# A template is any function that renders a whole conversation to a string.
Template = Callable[[Sequence[Message]], str]

_TURN_START, _ROLE_END, _TURN_END = "### ", ": ", "</turn>\n"
_HEADER_PATTERN = re.compile(rf"{_TURN_START}((?:[^\\:]|\\.)*){_ROLE_END}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def render_marked(messages: Sequence[Message]) -> str:
    """Render each message as `### role: text</turn>` followed by a newline."""
    return "".join(
        [
            f"{_TURN_START}{_escape_role(role)}{_ROLE_END}{escape(text)}{_TURN_END}"
            for role, text in messages
        ]
    )


def parse_marked(formatted: str) -> list[Message]:
    """Parse the output of `render_marked` back into messages."""
    *turns, remainder = formatted.split(_TURN_END)
    headers = [_HEADER_PATTERN.match(turn) for turn in turns]
    if remainder or not all(headers):
        raise ValueError("The text is not a sequence of marked turns.")
    return [
        Message(unescape(header[1]), unescape(header.string[header.end() :]))
        for header in headers
    ]


def escape(text: str) -> str:
    """Escape turn delimiters by inserting backslashes inside them, so that even a tokenizer cannot match them."""
    return (
        text.replace("\\", "\\\\").replace("##", "#\\#").replace("</turn>", "<\\/turn>")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _escape_role(role: str) -> str:
    return escape(role).replace(":", "\\:")
