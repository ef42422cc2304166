"""The library's predicates and keys as temporary SQL functions.

``register(spark)`` defines them in a session so that SQL over the scored and
joined tables can call them by name. Each is a SQL-bodied function: Spark
inlines its body into the calling query, so it stays inside whole-stage code
generation and no Python worker runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from forumtone.config import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD, STATE_NAMES


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


FUNCTIONS = {
    # Exact, case-sensitive state name in an author flair; NULL gives false.
    "is_state": "(flair STRING) RETURNS BOOLEAN RETURN coalesce(flair IN ({states}), false)",
    # Story id of a comment: link id without its first three characters.
    "story_key": "(link_id STRING) RETURNS STRING RETURN substr(link_id, 4)",
    # Body present, not a quote and without a sarcasm mark (raw, case-sensitive).
    "is_scorable": ("(body STRING) RETURNS BOOLEAN RETURN body IS NOT NULL "
                    "AND NOT startswith(body, '&gt') AND NOT contains(body, '/s')"),
    # UTC calendar day of epoch seconds, whatever the session time zone.
    "utc_day": "(t BIGINT) RETURNS DATE RETURN date_from_unix_date(CAST(floor(t / 86400) AS INT))",
    # Decisions on a head's class-1 probability (strictly above the threshold).
    "positive_decision": "(p DOUBLE) RETURNS INT RETURN CAST(p > {pos} AS INT)",
    "negative_decision": "(p DOUBLE) RETURNS INT RETURN CAST(p > {neg} AS INT)",
}


def register(spark: SparkSession, states=STATE_NAMES, pos_threshold: float = POSITIVE_THRESHOLD,
             neg_threshold: float = NEGATIVE_THRESHOLD) -> list[str]:
    """Define the functions in the session's temporary namespace; return their names."""
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
                  + body.format(states=_quoted(states), pos=repr(float(pos_threshold)),
                                neg=repr(float(neg_threshold))))
    return list(FUNCTIONS)
