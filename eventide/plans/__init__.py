"""Jobs: each function takes a SparkSession and the folder holding the landed
tables, and returns the job's result as a DataFrame."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def result_sql(name: str) -> str:
    """DuckDB SQL stating the result of job ``name`` over views named after the tables (a test of the job)."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
