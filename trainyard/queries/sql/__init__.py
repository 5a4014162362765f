"""DuckDB reference SQL that defines the expected query results independently of the Spark code.

Statements read the warehouse tables through views of the same names. A ``$name`` placeholder
expands to the shared subquery in ``parts/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{load_statement(f'parts/{match[1]}')})", template
    )
