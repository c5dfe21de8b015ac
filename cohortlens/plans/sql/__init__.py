"""DuckDB SQL stating the results of queries, used to test them.

Each file is named after the query it states and reads the source tables
as views named like the tables. A line ``-- uses a, b`` makes the results of
other statements readable under their names.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    used = re.search(r"^-- uses (.+)$", text, re.M)
    if not used:
        return text
    parts = ",\n".join(f"{other} as (\n{statement(other)}\n)" for other in used[1].split(", "))
    return f"with {parts}\nselect * from (\n{text}\n)"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
