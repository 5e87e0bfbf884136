"""Reference SQL (DuckDB dialect) that states what queries return.

Each ``.sql`` file sits beside the code of the query it describes and is
named for what it computes.  A file may use ``{{name}}`` to splice in a
shared fragment ``name.sql`` from the same package folder; fragments are
plain SQL text.  Tests run these statements over the same parquet tables
and compare them with the Spark results.
"""

from __future__ import annotations

import re
from importlib import resources

_SPLICE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*\}\}")


def load_sql(package: str, name: str) -> str:
    """The statement in ``package/name.sql`` with its fragments spliced in."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    for _ in range(5):
        if not _SPLICE.search(text):
            break
        text = _SPLICE.sub(lambda m: _fragment(package, m.group(1)), text)
    return text.strip().rstrip(";")


def _fragment(package: str, name: str) -> str:
    """A fragment from the statement's own folder, else from the operators folder."""
    for pkg in (package, "logsift.operators"):
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise FileNotFoundError(f"no SQL fragment {name}")
