"""A chat template with a strict grammar and round-trip validation of its output.

    chat = turn*
    turn = TURN_START role LINE_BREAK text TURN_END LINE_BREAK

Roles and text cannot contain control strings, and roles cannot contain line breaks. A character
that would break these rules is escaped as a numeric character reference: ``<`` becomes ``&#60;``.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

_REFERENCE = re.compile(r"&#([0-9]{1,7});")
_REFERENCE_CHARACTERS = set("&#0123456789;")


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn with the code point offsets of its text in the formatted chat."""

    turn: Turn
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when text does not match the template's grammar."""


def unescape(text: str) -> str:
    """Decode numeric character references in a single, non-recursive pass."""
    return _REFERENCE.sub(lambda m: chr(min(int(m[1]), sys.maxunicode)), text)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format's control strings. ``reserved`` lists special tokens that don't delimit turns."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        for control in self._controls:
            if (
                not control
                or {control[0], control[-1]} & _REFERENCE_CHARACTERS
                or "&" in control
            ):
                raise ValueError(
                    f"a reference could be part of the control string {control!r}"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, sorted(self._controls, key=len, reverse=True)))
        )

    @cached_property
    def _conflicts(self) -> list[re.Pattern]:
        """Escape patterns from least to most aggressive. The last removes all ambiguity."""
        first_chars = "".join(re.escape(control[0]) for control in self._controls)
        ambiguous_pattern = rf"(?={_REFERENCE.pattern}|{self._control.pattern})."
        return [
            re.compile(ambiguous_pattern, re.DOTALL),
            re.compile(f"[&\n{first_chars}]"),
        ]

    def parse(self, chat: str) -> list[ParsedTurn]:
        """Parse a formatted chat into turns in a single left-to-right pass."""
        turns, pos = [], 0
        while pos < len(chat):
            if not chat.startswith(self.turn_start, pos):
                raise ChatSyntaxError(f"no turn starts at {pos}")
            role_start = pos + len(self.turn_start)
            end_match = self._control.search(chat, role_start)
            if not (
                end_match and chat.startswith(self.turn_end + "\n", end_match.start())
            ):
                raise ChatSyntaxError(f"the turn at {pos} is not closed")
            role, line_break, text = chat[role_start : end_match.start()].partition(
                "\n"
            )
            if not line_break:
                raise ChatSyntaxError(f"the turn at {pos} has no role line")
            turn = Turn(unescape(role), unescape(text))
            turns.append(
                ParsedTurn(turn, end_match.start() - len(text), end_match.start())
            )
            pos = end_match.start() + len(self.turn_end) + 1
        return turns

    def format(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return the formatted chat and its parsed turns, verified to equal the input.

        Each turn is rendered unescaped first, then with more escaping until it round-trips.
        """
        chat = "".join(
            next(
                (text for text in self._renderings(turn) if self._reads_as(text, turn)),
                "",
            )
            for turn in turns
        )
        parsed = self.parse(chat)
        if [item.turn for item in parsed] != list(turns):
            raise ChatSyntaxError(f"{self} cannot keep these turns apart")
        return chat, parsed

    def _renderings(self, turn: Turn) -> Iterator[str]:
        def render(role: str, text: str) -> str:
            return f"{self.turn_start}{role}\n{text}{self.turn_end}\n"

        yield render(*turn)
        for pattern in self._conflicts:
            yield render(
                *(pattern.sub(lambda m: f"&#{ord(m[0])};", field) for field in turn)
            )

    def _reads_as(self, text: str, turn: Turn) -> bool:
        try:
            return [item.turn for item in self.parse(text)] == [turn]
        except ChatSyntaxError:
            return False
