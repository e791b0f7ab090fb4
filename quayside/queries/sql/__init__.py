"""What the queries return, stated a second time in DuckDB's SQL so that the two can be compared.

``<name>.sql`` states the query of that name, or a step that several share. It reads the stored
tables as views, and ``{{other}}`` stands for the statement in ``other.sql`` as a subquery.
"""

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """The statement for ``name``, complete with those that it builds on."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda part: f"(\n{load_sql(part[1])})", text)
