"""Independent DuckDB statements of what some jobs return, used as tests.

Each ``<job>.sql`` file states one job's result over the raw tables, which a
test registers as DuckDB views under their own names. Tables that several
statements build on stand once in ``shared.sql``; a statement gets the ones it
names, directly or through another.
"""

from __future__ import annotations

import re
from importlib import resources

_TABLES = re.compile(r"(?:FROM|JOIN|,)\s+(\w+)")


def _shared_blocks(text: str) -> dict[str, str]:
    parts = re.split(r"^-- block (\w+)\n", text, flags=re.MULTILINE)
    return {name: body.strip() for name, body in zip(parts[1::2], parts[2::2], strict=True)}


def _with_blocks(sql: str, blocks: dict[str, str]) -> str:
    """The statement with the blocks it needs in front, in the order of the shared file."""
    needed: set[str] = set()
    waiting = [sql]
    while waiting:
        named = set(_TABLES.findall(waiting.pop())) & blocks.keys() - needed
        needed |= named
        waiting += [blocks[name] for name in named]
    body = re.sub(r"\A(\s*--[^\n]*\n)*\s*", "", sql)
    own = re.match(r"WITH\s+", body)
    ctes = ",\n".join(f"{name} AS (\n{block}\n)" for name, block in blocks.items() if name in needed)
    if not ctes:
        return body
    return f"WITH {ctes}" + (",\n" + body[own.end():] if own else "\n" + body)


def oracle_queries() -> dict[str, str]:
    """The complete statement of each job that has one."""
    folder = resources.files(__package__)
    files = {item.name[:-4]: item.read_text(encoding="utf-8") for item in folder.iterdir() if item.name.endswith(".sql")}
    blocks = _shared_blocks(files.pop("shared"))
    return {name: _with_blocks(files[name], blocks) for name in sorted(files)}
