"""Reference implementations of each job, written in plain DuckDB SQL over the source tables.

Each specification is named after its job, is stored in the adjacent ``sql`` directory, and may use the shared
definitions in ``plans/sql``. The library never executes them; the tests use them to verify job output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_DEFINITIONS_PATH = (
    Path(__file__).parent / "plans" / "sql" / "shared_definitions.sql"
)


def get_specification_sql(job: Callable) -> str:
    """Return the complete SQL query for the expected output of ``job`` with its default arguments."""
    spec_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return f"{SHARED_DEFINITIONS_PATH.read_text()}SELECT * FROM (\n{spec_path.read_text()})"
