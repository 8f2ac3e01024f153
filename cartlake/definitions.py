"""Reference SQL definitions of job results.

Each job with an exactly specifiable result has a `.sql` file of the same name next to its module. The
queries run on DuckDB against the marketplace tables. They favor clarity over scalability, and the tests
validate each job's output against them.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")

# Templates for the `read_time(column)` and `time_text(column)` macros used in the definitions.
_SQL_MACROS = {
    "time_text": "strftime(read_time($), '%Y-%m-%d %H:%M:%S')",
    "read_time": (
        r"CASE WHEN regexp_full_match($, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)? *') "
        "AND trim($) NOT LIKE '0000%' THEN try_cast(left(trim($), 26) AS TIMESTAMP) END"
    ),
}


def has_sql_definition(job: Callable) -> bool:
    """Return whether a job has a reference SQL definition."""
    return _get_definition_path(job).exists()


def load_sql_definition(job: Callable) -> str:
    """Load a job's reference SQL as a single, self-contained statement."""
    return with_shared_views(_get_definition_path(job).read_text("utf-8"))


def with_shared_views(sql: str) -> str:
    """Make a query self-contained by prepending the shared views and expanding macros."""
    statement = f"{_SHARED_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{sql}\n)"
    for name, template in _SQL_MACROS.items():
        statement = re.sub(
            rf"{name}\(([\w.]+)\)",
            lambda match: template.replace("$", match[1]),
            statement,
        )
    return statement


def _get_definition_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
