"""Independent DuckDB SQL reference queries for the built-in jobs at their default as-of time.

Each file is named after its job and reads the source tables as views. Surrogate keys are omitted
because their values are arbitrary. The queries favor readability over performance: tests use them
as expected results, and the library itself never runs them.
"""

from importlib.resources import files


def get_expected_sql(job_name: str) -> str:
    """Return the reference query for a job, including the shared views."""
    return with_shared_views(_read(job_name))


def with_shared_views(statement: str) -> str:
    """Make the views of `shared_views.sql` available to a SELECT statement."""
    return f"{_read('shared_views')}SELECT * FROM (\n{statement}\n)"


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
