"""Jobs: each reads the input tables from a folder and returns its result.

Jobs that maintain tables write them under a fresh folder in the shared root
(see :mod:`shelfmark.session`) and return the table as read back.
"""

from importlib import resources


def sql_for(name: str) -> str | None:
    """DuckDB SQL stating what the job ``name`` returns, over the input tables
    registered as views under their own names; None when there is none."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None
