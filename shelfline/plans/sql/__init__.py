"""Reference SQL (DuckDB dialect) stating what some jobs return.

A file may include another as ``{{name}}``, which is replaced by that file's
query in parentheses, so shared inputs such as the member order table are
written once.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
