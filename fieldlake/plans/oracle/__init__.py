"""Reference SQL for DuckDB stating what some jobs return.

Each ``.sql`` file beside this module is named for the query it checks and
reads the raw tables as views of the same names. A file may use another
query's result as ``{{name}}``, which is replaced by that query as a
subquery, so every returned text is one self-contained statement; files
whose name starts with '_' are shared steps, not queries. Tests
run them over small tables and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"\{\{(\w+)\}\}")


def _texts() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out


def _expand(name: str, texts: dict[str, str], seen: tuple = ()) -> str:
    if name in seen:
        raise ValueError(f"cyclic reference to {name}")
    body = "\n".join(line for line in texts[name].splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: "(" + _expand(m.group(1), texts, seen + (name,)) + ")", body)


def oracle_queries() -> dict[str, str]:
    """Query name -> self-contained SQL text, for every .sql file here."""
    texts = _texts()
    return {name: _expand(name, texts) for name in sorted(texts) if not name.startswith("_")}
