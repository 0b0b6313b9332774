"""Brute-force reference implementations of the jobs, in DuckDB SQL over views of the input tables.

Each file in the `sql` directory is a single SELECT and may use three kinds of template syntax:

* A `-- uses: a, b` line declares dependencies on other files, which it reads as tables.
* Macros such as `@integer(id)` expand to the expressions in `EXPRESSIONS`.
* `@over(a, raw_movies = b)` expands to definition `a`, with `b` substituted for the table `raw_movies`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

EXPRESSIONS = {
    "integer": r"TRY_CAST(regexp_extract(?, '^[\s\v]*([+-]?\d+)(\.\d*){0,1}[\s\v]*$', 1) AS BIGINT)",
    "decimal": (
        r"CASE WHEN regexp_full_match(?, '[\s\v]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+){0,1}|Infinity)|NaN)[\s\v]*')"
        r" THEN TRY_CAST(? AS DOUBLE) END"
    ),
    "capitalised": (
        "array_to_string(list_transform(string_split(trim(?, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"
    ),
    "name_key": r"lower(trim(regexp_replace(?, '[\s\v\x85\p{Z}]+', ' ', 'g'), ' '))",
    "comma_list": (
        r"list_filter(list_transform(string_split(coalesce(?, ''), ','),"
        r" lambda p: regexp_replace(p, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')), lambda p: p <> '')"
    ),
    "bare_integer": "CASE WHEN json_type(?) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(? ->> '$' AS BIGINT) END",
    "rank_within": (
        "CAST(row_number() OVER (PARTITION BY (?)"
        " ORDER BY round(score, 9) DESC, movieId, title, year, vote_count) AS INT)"
    ),
}


def names(sql_dirs: Sequence[Path] = (SQL_FOLDER,)) -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    return {
        path.stem: path
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.glob("*.sql"))
    }


def build_statement(name: str, sql_dirs: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Build an executable SQL statement for a definition, with its dependencies as CTEs."""
    paths, ctes = names(sql_dirs), {}

    def expand_macro(match: re.Match) -> str:
        macro, argument = match.groups()
        if macro != "over":
            return EXPRESSIONS[macro].replace("(?", f"({argument}")
        definition, *overrides = re.split(r",\s*", argument)
        input_ctes = ", ".join(
            "{} AS (FROM {})".format(*override.split(" = ")) for override in overrides
        )
        return f"(WITH {input_ctes} FROM ({build_statement(definition, sql_dirs)}))"

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, re.sub(r"@(\w+)\(([^()]*)\)", expand_macro, sql))

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
