"""Reference SQL (DuckDB dialect) stating what some queries return.

The ``.sql`` files beside this module are written against the raw input tables
registered as views under their own names.  A file may include another with a
``{{name}}`` placeholder, which is replaced by that file's text.  Tests run
these statements in DuckDB and compare them with the Spark queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The statement in ``<name>.sql`` with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")
