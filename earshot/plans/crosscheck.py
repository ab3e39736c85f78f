"""Reference DuckDB SQL implementations of the jobs, for cross-checking results on a second engine.

``sql/<job>.sql`` reads views named after the raw tables and returns timezone-naive UTC timestamps.
``{{name}}`` expands to another query from ``sql/shared`` or ``sql`` as a subquery, and
``{{percent part whole}}`` to a percentage rounded half up using integer arithmetic. The queries
favour being easy to verify over performance.
"""

import re
from importlib.resources import files

_SQL_DIR = files("earshot.plans") / "sql"


def list_jobs_with_sql() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir() if path.is_file()
    )


def load_job_sql(job_name: str) -> str:
    """Load the reference query for ``job_name`` with all placeholders expanded."""
    return render_sql((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def render_sql(sql: str) -> str:
    """Expand the template placeholders in ``sql``."""

    def render_subquery(match: re.Match) -> str:
        shared_name = f"shared/{match[1]}"
        return f"(\n{load_job_sql(shared_name if (_SQL_DIR / f'{shared_name}.sql').is_file() else match[1])})"

    sql = re.sub(
        r"\{\{percent (\w+) (\w+)\}\}",
        r"(((20000 * \1 + \2) // nullif(2 * \2, 0)) / 100)",
        sql,
    )
    return re.sub(r"\{\{(\w+)\}\}", render_subquery, sql)
