"""Reference SQL (DuckDB dialect) defining each query's expected output. Used by the tests.

Each statement lives in the `sql` folder of its query's package. It references a capture's tables
by name and may use the relations defined on them in `functions/sql/relations.sql`.
"""

from importlib.resources import files

_PACKAGE_ROOT = files("paperlake")


def load_query_specs() -> dict[str, str]:
    """Return the full reference SQL of every query that has a spec, keyed by query name."""
    shared_sql_dir = _PACKAGE_ROOT / "functions" / "sql"
    terms_sql = (shared_sql_dir / "record_terms.sql").read_text("utf-8")
    relations_sql = (
        (shared_sql_dir / "relations.sql")
        .read_text("utf-8")
        .replace("RECORD_TERMS", terms_sql)
    )
    sql_dirs = [
        package / "sql"
        for package in _PACKAGE_ROOT.iterdir()
        if package.name != "functions"
    ]
    return {
        path.name.removesuffix(
            ".sql"
        ): f"{relations_sql}SELECT * FROM (\n{path.read_text('utf-8')})"
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for path in sql_dir.iterdir()
    }
