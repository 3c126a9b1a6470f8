"""Access to the DuckDB statements kept beside the jobs as plain-SQL statements of their results.

Each ``.sql`` file states, for the default clock, what one job returns; the test suite runs
it over the same Parquet tables in DuckDB and compares. ``{package/name}`` in a statement stands
for another one, so that a report on the feature table needn't repeat how that is built.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside ``churnlab.<package>``, with the statements it names."""
    text = resources.files(f"churnlab.{package}").joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)/(\w+)\}", lambda part: statement(*part.groups()), text)
