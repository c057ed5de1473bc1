"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour clarity over performance, and the tests compare each query with its reference
SQL. Every table must be registered as a view of the same name. A ``$name`` placeholder in a
statement expands to the statement in ``name.sql``.

Always check for NaN with ``isnan``. Parquet statistics exclude NaN, and DuckDB optimises away
comparisons whose result appears to follow from those statistics.
"""

from importlib.resources import files
from string import Template


def load_sql(name: str) -> str:
    """Return the SQL in ``name.sql`` with all placeholders expanded recursively."""
    template = Template((files(__name__) / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: load_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
