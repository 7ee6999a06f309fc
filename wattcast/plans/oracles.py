"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the job of that name
directly from the landed tables, registered as views under their table names.
A file may start with ``-- uses: a, b`` to read the results of the files
``a.sql`` and ``b.sql`` as common table expressions of those names.
The test suite runs both and compares them.
"""

from __future__ import annotations

import re
from importlib import resources

# Files that only serve as building blocks of other files; no job has their name.
PARTS = ("feed_items", "station_readings")

USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _raw() -> dict[str, str]:
    folder = resources.files("wattcast.plans") / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    text = raw[name]
    m = USES.search(text)
    if not m:
        return text
    deps = [d.strip() for d in m.group(1).split(",") if d.strip()]
    ctes = []
    for d in deps:
        if d in seen:
            raise ValueError(f"circular reference SQL: {seen + (d,)}")
        ctes.append(f"{d} AS (\n{_expand(d, raw, seen + (name,))}\n)")
    body = "\n".join(
        line for line in USES.sub("", text).splitlines() if not line.lstrip().startswith("--")
    ).strip()
    head = "WITH " + ",\n".join(ctes)
    if body[:4].upper() == "WITH":
        return head + ",\n" + body[4:].lstrip()
    return head + "\n" + body


def reference_sql() -> dict[str, str]:
    raw = _raw()
    return {name: _expand(name, raw) for name in raw if name not in PARTS}
