"""Typed chat message parts and the token cost of each attachment type."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Protocol

# The Spark type of a message's parts. Fields that do not apply to a part's ``type`` are null.
PARTS_TYPE = (
    "array<struct<type: string, text: string, reference: string,"
    " width: int, height: int, seconds: double, pages: int>>"
)


class PartVisitor(Protocol):
    def visit_text(self, part: Text) -> None: ...

    def visit_image(self, part: Image) -> None: ...

    def visit_audio(self, part: Audio) -> None: ...

    def visit_document(self, part: Document) -> None: ...


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    reference: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    reference: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    reference: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def read_part(fields: dict | None) -> Part:
    """Parse a message part. An unknown or null type is a document if it has a reference, otherwise text."""
    match fields:
        case None:
            return Text("")
        case {"type": "image"}:
            return Image(
                fields.get("reference"), fields.get("width"), fields.get("height")
            )
        case {"type": "audio"}:
            return Audio(fields.get("reference"), fields.get("seconds"))
        case {"type": part_type} if part_type == "document" or (
            part_type != "text" and fields.get("reference")
        ):
            return Document(fields.get("reference"), fields.get("pages"))
        case _:
            return Text(fields.get("text") or "")


@dataclass(frozen=True)
class TokenCosts:
    """Computes how many tokens a model's encoders substitute for an attachment placeholder.

    Images are downscaled to fit ``max_image_side`` and split into square patches. Defaults replace
    any dimension, duration or page count that is null, non-positive or implausibly large.
    """

    patch_pixels: int = 28
    max_image_side: int = 1568
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    default_image_side: int = 448
    default_seconds: float = 30.0

    def of_image(self, image: Image) -> int:
        sides = [
            _valid_size_or_default(side, self.default_image_side)
            for side in (image.width, image.height)
        ]
        longest_side = max(*sides, self.max_image_side)
        return math.prod(
            math.ceil(side * self.max_image_side / (longest_side * self.patch_pixels))
            for side in sides
        )

    def of_audio(self, audio: Audio) -> int:
        return math.ceil(
            _valid_size_or_default(audio.seconds, self.default_seconds)
            * self.tokens_per_second
        )

    def of_document(self, document: Document) -> int:
        return _valid_size_or_default(document.pages, 1) * self.tokens_per_page


def _valid_size_or_default(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < 2**31 else default
