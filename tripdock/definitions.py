"""Reference SQL defining each job's expected output, written for DuckDB over the tables in a data folder.

Each ``.sql`` file is stored next to the code it describes, and the tests compare the two. The SQL favors readability
over performance. ``${package/name}`` includes the contents of another file.
"""

import re
from importlib.resources import files


def load_sql_definition(package: str, name: str) -> str:
    """Load ``<name>.sql`` from a package, such as ``tripdock.reports``, and expand its includes recursively."""
    sql = files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w.]+)/(\w+)\}",
        lambda match: load_sql_definition(match[1], match[2]),
        sql,
    )
