"""Expected-result SQL (DuckDB dialect) stating what each table report returns.

The statements read the Parquet tables registered as views under their
table names and are used to check the Spark plans on small data.
``$STOP_WORDS`` stands for the quoted default stop-word list.
"""

from __future__ import annotations

from importlib import resources

from shoplens.functions.text import DEFAULT_STOP_WORDS


def names() -> list[str]:
    """Names of the reports that have an expected-result statement."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def load(name: str) -> str:
    """The expected-result statement for report ``name``, ready to run."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    quoted = ", ".join("'" + w + "'" for w in sorted(set(DEFAULT_STOP_WORDS)))
    return text.replace("$STOP_WORDS", quoted)
