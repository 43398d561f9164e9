"""Reference SQL for the jobs, as an independent statement of their results.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, over views
named after the tables) what the job of that name returns. Files may use the
shared definitions ``{legacy_ctes}``, ``{thread_ctes}``, ``{tree_ctes}``,
``{delete_ctes}`` and ``{submission_ctes}``. Tests run these statements on
the same tables and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

from threadwork.operators.constraints import rule_pairs

_SHARED = ("legacy_ctes", "thread_ctes", "tree_ctes", "delete_ctes", "submission_ctes")
_CHECKS = ("check_not_null", "check_max_length", "check_not_blank", "check_exactly_one_content",
           "check_vote_domain", "check_primary_keys", "check_unique_keys", "check_foreign_keys",
           "check_parent_same_post")


_LOOKUPS = ("latest_posts_in_topic", "latest_posts_by_user", "posts_by_url", "top_level_comments",
            "comment_replies", "latest_comments_by_user", "inactive_users")


def _raw(name: str) -> str:
    text = resources.files("threadwork.plans").joinpath(f"sql/{name}.sql").read_text("utf-8")
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def check_constraints_sql() -> str:
    """Violation counts per declared rule, zeros included, from the nine check statements."""
    pairs = ", ".join(f"('{t}', '{r}')" for t, r in rule_pairs())
    union = "\nUNION ALL\n".join(f"SELECT * FROM ({_raw(c)})" for c in _CHECKS)
    return (f"WITH v AS ({union}),\n"
            f"pairs(table_name, rule) AS (VALUES {pairs})\n"
            "SELECT p.table_name, p.rule, count(v.row_id) + count(*) FILTER (WHERE v.rule IS NOT NULL"
            " AND v.row_id IS NULL) AS violations\n"
            "FROM pairs p LEFT JOIN v ON v.table_name = p.table_name AND v.rule = p.rule\n"
            "GROUP BY p.table_name, p.rule")


def lookups_from_layouts_sql() -> str:
    """The ids found by eight lookups, from the statement of each."""
    parts = [f"SELECT '{n}' AS lookup, id, CAST(NULL AS BIGINT) AS score FROM ({_raw(n)})" for n in _LOOKUPS]
    return "\nUNION ALL\n".join([*parts, f"SELECT 'post_score', post_id, score FROM ({_raw('post_score')})"])


def reference_sql(name: str) -> str | None:
    """The reference statement for a job, or None where the result is not fixed."""
    if name == "check_constraints":
        return check_constraints_sql()
    if name == "lookups_from_layouts":
        return lookups_from_layouts_sql()
    path = resources.files("threadwork.plans").joinpath(f"sql/{name}.sql")
    if name in _SHARED or not path.is_file():
        return None
    text = _raw(name)
    for shared in _SHARED:
        token = "{" + shared + "}"
        if token in text:
            text = text.replace(token, _raw(shared))
    return text


def reference_names() -> list[str]:
    files = resources.files("threadwork.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in files.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n not in _SHARED] + ["check_constraints", "lookups_from_layouts"]
