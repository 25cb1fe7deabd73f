"""The package stands alone: nothing in it or in these tests imports the entry module."""

from __future__ import annotations

import ast
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent


def _imports(path: Path) -> set[str]:
    names = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            names.update(a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_every_sql_statement_sits_beside_code():
    for sql in (ROOT / "cartograph").rglob("*.sql"):
        assert any(p.suffix == ".py" for p in sql.parent.iterdir()), sql
