"""DuckDB SQL equivalents of selected jobs, using the same input tables."""

from importlib.resources import files


def statement(job_name: str) -> str:
    """Return the SQL statement for the given job."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text()
