"""Chat template with turn markers, attachment placeholders and reversible escaping."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from trainyard.llm.chat_parts import Audio, Document, Image, Part, Text, TokenCosts

# Brackets are only allowed at the ends, so control strings can never nest or overlap.
_CONTROL_STRING = re.compile(r"[\[<][^\[\]<>\\]+[\]>]")
_ESCAPE = re.compile(r"\\(\\?)")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that wraps each turn in the opening and closing ``markers`` of its role.

    For any other role, the first two ``named_role`` markers wrap the role name and the third ends
    the turn. Text is escaped by doubling backslashes and inserting a backslash after the first
    character of each control string, so it cannot inject turn markers or attachment placeholders.

    The loss is computed on the text of ``trained_roles``, including their end markers if
    ``train_end_marker`` is set.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    named_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    placeholders: Mapping[str, str] = field(
        default_factory=lambda: {
            "image": "<image>",
            "audio": "<audio>",
            "document": "<document>",
        }
    )
    reserved: tuple[str, ...] = ("<s>",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_end_marker: bool = False
    costs: TokenCosts = TokenCosts()

    def __post_init__(self) -> None:
        if not all(map(_CONTROL_STRING.fullmatch, self.control_strings)):
            raise ValueError("a control string must look like [NAME] or <name>")
        openers = [self.named_role[0], *(opener for opener, _ in self.markers.values())]
        if len(set(openers)) < len(openers):
            raise ValueError("every role needs an opening marker of its own")

    @property
    def control_strings(self) -> list[str]:
        markers = [marker for pair in self.markers.values() for marker in pair]
        return [*markers, *self.named_role, *self.placeholders.values(), *self.reserved]

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.control_strings)))

    def escape(self, text: str) -> str:
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
        )

    def unescape(self, text: str) -> str:
        return _ESCAPE.sub(r"\1", text)

    def frame(self, role: str) -> tuple[str, str]:
        """Return the prefix and suffix that wrap a turn with the given role."""
        role_prefix, role_suffix, end_marker = self.named_role
        return self.markers.get(role) or (
            role_prefix + self.escape(role) + role_suffix,
            end_marker,
        )

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn, leaving placeholders in place."""
        roles_by_opener = {
            opener: (role, closer) for role, (opener, closer) in self.markers.items()
        }
        position = 0

        def read_until(marker: str) -> str:
            nonlocal position
            start, end = position, formatted.index(marker, position)
            position = end + len(marker)
            return self.unescape(formatted[start:end])

        while position < len(formatted):
            opener = self._control.match(formatted, position)
            if not opener or opener[0] not in (*roles_by_opener, self.named_role[0]):
                raise ValueError(f"no turn starts at character {position}")
            position = opener.end()
            role, closer = roles_by_opener.get(opener[0]) or (
                read_until(self.named_role[1]),
                self.named_role[2],
            )
            yield role, read_until(closer)


class ConversationRenderer:
    """Visitor that renders turns to a string, recording loss spans and attachment offsets in code points."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._written: list[str] = []
        self._pending_text: list[str] = []
        self._length = 0
        self._trained = False
        self.n_turns = 0
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []

    @property
    def text(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        opener, closer = self._template.frame(role)
        self._trained = role in self._template.trained_roles
        self._write(opener)
        for part in parts:
            part.accept(self)
        self._write_pending_text()
        self._write(closer, in_loss=self._trained and self._template.train_end_marker)
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        # Escape adjacent text parts together, since a control string may span them.
        self._pending_text.append(part.text)

    def visit_image(self, part: Image) -> None:
        self._attach("image", part.reference, self._template.costs.of_image(part))

    def visit_audio(self, part: Audio) -> None:
        self._attach("audio", part.reference, self._template.costs.of_audio(part))

    def visit_document(self, part: Document) -> None:
        self._attach("document", part.reference, self._template.costs.of_document(part))

    def _attach(self, kind: str, reference: str | None, num_tokens: int) -> None:
        self._write_pending_text()
        self.attachments.append(
            {
                "turn": self.n_turns,
                "type": kind,
                "reference": reference,
                "at": self._length,
                "tokens": num_tokens,
            }
        )
        self._write(self._template.placeholders[kind])

    def _write_pending_text(self) -> None:
        self._write(
            self._template.escape("".join(self._pending_text)), in_loss=self._trained
        )
        self._pending_text.clear()

    def _write(self, text: str, in_loss: bool = False) -> None:
        if text and in_loss:
            self.loss_spans.append(
                {"start": self._length, "end": self._length + len(text)}
            )
        self._written.append(text)
        self._length += len(text)
