"""Reference SQL (DuckDB) for reports whose result plain SQL states directly, kept beside the
reports as ``<name>.sql`` and used to cross-check them."""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))
NAMES = ("orphan_child_lines", "high_water_mark")


def reference_sql(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()
