"""Independent DuckDB SQL reference implementations of two corpus jobs, used as test oracles."""

from importlib.resources import files

EXACT_DUPLICATE_GROUPS_SQL = (
    files(__name__).joinpath("exact_copy_groups.sql").read_text(encoding="utf-8")
)
URL_VERDICTS_SQL = (
    files(__name__).joinpath("url_verdicts.sql").read_text(encoding="utf-8")
)
