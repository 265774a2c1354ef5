"""Reference implementations of the queries in DuckDB SQL, not optimised for scale.

The statements read the input tables through views of the same names. A `$name` placeholder expands to
`sql/name.sql` or to the shared fragment `sql/parts/name.sql`.
"""

from importlib.resources import files
from string import Template

_SQL_FOLDER = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    )


def render_sql(name: str) -> str:
    """Render a SQL statement, recursively expanding its placeholders into subqueries."""
    file = _SQL_FOLDER / f"{name}.sql"
    template = Template(
        (file if file.is_file() else _SQL_FOLDER / "parts" / f"{name}.sql").read_text(
            "utf-8"
        )
    )
    return template.substitute(
        {
            placeholder: f"(\n{render_sql(placeholder)})"
            for placeholder in template.get_identifiers()
        }
    )
