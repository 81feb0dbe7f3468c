"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each `.sql` file sits next to the code it describes and expresses the same logic as simply as
possible, without regard for scale. The tests compare job output against these queries. A `${name}`
placeholder expands to the statement in `name.sql`.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Load `name.sql` and expand its placeholders. It queries views named after source tables."""
    paths = list(_PACKAGE_DIR.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one file named {name}.sql, found {len(paths)}")
    template = Template(paths[0].read_text(encoding="utf-8"))
    subqueries = {key: load_sql_definition(key) for key in template.get_identifiers()}
    return template.substitute(subqueries)
