"""DuckDB reference queries over the input tables, used to validate the output of the relational jobs.

The queries favour obvious correctness over performance. A query can select from another by its file name.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Return the query in ``<name>.sql``, with its dependencies included as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        sql = (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table not in ctes and (files(__name__) / f"{table}.sql").is_file():
                add_cte(table)
        # DuckDB lowercases U+0130 to a plain "i", whereas Unicode adds a combining dot.
        ctes[query_name] = re.sub(
            r"\blower\((\w+)\)", r"lower(replace(\1, chr(304), 'i' || chr(775)))", sql
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
