"""SQL statements that state what some jobs return, as plain SQL over the
tables registered as views under their own names. They serve as independent
checks of the DataFrame code (run them with any SQL engine, e.g. DuckDB)."""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("clubhouse.operators", "clubhouse.sources", "clubhouse.plans", "clubhouse.streaming")


def reference_sql(name: str) -> str:
    """The statement for ``name``; ``{{other}}`` inside it stands for the text
    of another statement, used as a subquery."""
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath("sql", f"{name}.sql")
        if f.is_file():
            text = f.read_text()
            return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)
    raise KeyError(name)


def available() -> list[str]:
    names = []
    for pkg in _PACKAGES:
        d = resources.files(pkg).joinpath("sql")
        if d.is_dir():
            names += [p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql")]
    return sorted(names)
