"""Reference DuckDB SQL for the corpus queries, written against views named after the tables."""

from importlib.resources import files


def read_statement(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
