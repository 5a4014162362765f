"""Extract main text by diffing each page against a partner page: the nearest URL on the same host.

Pages with neighbouring paths share a template, so lines that appear in both in the same order are
boilerplate. Diffing alone misses boilerplate that varies between pages, such as ads, and would remove
a paragraph quoted by two articles. The markup therefore takes precedence whenever it identifies a line
as boilerplate or article content.

The HTML is parsed once into a staged table. Partners are found from the outlines in that table (see
``page_partners``) and then joined to the lines where those are stored, so the text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, regexp_extract
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from trainyard.execution import stage
from trainyard.llm.batches import map_rows
from trainyard.llm.columns import as_key, as_text
from trainyard.llm.page_lines import ARTICLE, FURNITURE, PROSE, Line, page_lines
from trainyard.llm.page_partners import OUTLINE_SCHEMA, find_partners, build_outline
from trainyard.llm.stored_join import map_joined_rows
from trainyard.session import get_shuffle_partitions

# Group 1 is the host without user and port, and group 2 the path with its query.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#\s]*?)(?::[0-9]*)?((?=[/?#\s]|$)[^#]*)"

_PARSED_SCHEMA = f"{OUTLINE_SCHEMA}, url string, texts string, kinds array<tinyint>, containers array<int>"
_EXTRACTED_SCHEMA = "page_id long, url string, text string, partner_id long, n_lines long, n_shared_lines long"


def extract_main_text(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    ranges: int | None = None,
) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` of every page, with one text block per line.

    ``partner_id`` is the page it was aligned with, and ``n_shared_lines`` of its ``n_lines`` appear
    in both. The candidates are the nearest usable page on each side in path order; the one with more
    of the path in common is chosen, or the earlier one in a tie. Empty pages, duplicates of the page
    and other versions from any of its URLs are skipped, however many there are. Pages on one host
    with identical lines are treated as a single page at their first URL and get the same text.
    ``ranges`` only controls the parallelism of the search and defaults to the shuffle partition count.

    A page with no partner, such as one with a null URL or the only page on its host, is extracted
    using markup alone. Null or empty HTML produces empty text, and long pages are not truncated. Each
    input row produces one output row, even if it is a duplicate or has a null key. Empty input
    produces no rows.
    """
    html_df = (
        pages.select(
            as_key(key).alias("page_id"),
            as_text(url).alias("url"),
            as_text(html).alias("html"),
        )
        .withColumn("host", lower(regexp_extract("url", _URL_PATTERN, 1)))
        .withColumn("path", regexp_extract("url", _URL_PATTERN, 2))
    )
    parsed_df = stage(map_rows(html_df, _serialize_pages, _PARSED_SCHEMA))
    partners_df = find_partners(
        _select_outlines(parsed_df),
        ranges or get_shuffle_partitions(pages.sparkSession),
    )
    lines_df = parsed_df.select(
        "digest", "page_id", "url", "texts", "kinds", "containers"
    )
    return map_joined_rows(
        lines_df, partners_df, "digest", _extract_page_texts, _EXTRACTED_SCHEMA
    )


def select_main_lines(lines: list[Line], shared: set[int]) -> list[str]:
    """Return the main content lines, given the positions of the lines shared with the partner page.

    Shared prose between two unshared lines of the same container counts as content, not boilerplate.
    """
    unshared_by_container: dict[int, list[int]] = {}
    for position, line in enumerate(lines):
        if line.kind != FURNITURE and position not in shared:
            unshared_by_container.setdefault(line.container, []).append(position)

    def is_main_content(position: int, line: Line) -> bool:
        if line.kind in (FURNITURE, ARTICLE):
            return line.kind == ARTICLE
        unshared = unshared_by_container.get(line.container, [position])
        return position not in shared or (
            line.kind == PROSE and unshared[0] < position < unshared[-1]
        )

    return [
        line.text
        for position, line in enumerate(lines)
        if is_main_content(position, line)
    ]


def _parse_pages(pages: Iterator[dict]) -> Iterator[tuple[dict, list[Line]]]:
    """Yield each page with its parsed lines, adding a ``digest`` that identifies duplicates on a host."""
    for page in pages:
        lines = page_lines(page.pop("html") or "")
        parts = [
            page["host"] or "",
            *(f"{line.kind} {line.container} {line.text}" for line in lines),
        ]
        yield page | {"digest": xxh3_128_digest("\n".join(parts).encode())}, lines


def _select_outlines(parsed_df: DataFrame) -> DataFrame:
    """Select the outlines of pages that have a host and at least one line."""
    return parsed_df.where("host != '' AND length(hashes) > 0").select(
        *StructType.fromDDL(OUTLINE_SCHEMA).names
    )


def _serialize_pages(pages: Iterator[dict]) -> Iterator[dict]:
    """Serialize each page's outline and lines, omitting ``FURNITURE`` text because it is never output."""
    for page, lines in _parse_pages(pages):
        yield page | build_outline(lines) | {
            "texts": "\n".join(
                "" if line.kind == FURNITURE else line.text for line in lines
            ),
            "kinds": [line.kind for line in lines],
            "containers": [line.container for line in lines],
        }


def _extract_page_texts(pages: Iterator[dict]) -> Iterator[dict]:
    for page in pages:
        texts = page["texts"].split("\n")
        lines = list(map(Line, texts, page["kinds"], page["containers"]))
        shared = set(page["shared"] or ())
        yield {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": "\n".join(select_main_lines(lines, shared)),
            "partner_id": page["partner_id"],
            "n_lines": len(lines),
            "n_shared_lines": len(shared),
        }
