"""What the jobs return, stated a second time in plain DuckDB SQL. The tests compare the two.

Each file is named for what it computes and selects from the input tables or from other files by their
names. The statements are written to be obviously right on small data, not to scale, and they assume
the default challenge.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent


def names(folders: Sequence[Path] = (SQL_DIR,)) -> dict[str, Path]:
    return {
        file.stem: file for folder in folders for file in sorted(folder.glob("*.sql"))
    }


def load_statement(name: str, folders: Sequence[Path] = (SQL_DIR,)) -> str:
    """The named file as one statement, preceded by the files that it selects from."""
    files = names(folders)
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        text = files[part].read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if source in files and source not in parts:
                include(source)
        parts[part] = text

    include(name)
    definitions = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
