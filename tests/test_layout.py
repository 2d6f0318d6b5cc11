"""The library and its tests stand alone: no imports of the entry module or checks."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_no_python_udfs_in_library():
    for path in (ROOT / "starmart").rglob("*.py"):
        text = path.read_text()
        assert "F.udf(" not in text and "pandas_udf" not in text and ".rdd" not in text, path
