"""Data-quality checks for tables and streams, built on Spark DataFrames.

Rules are values; checks become Spark expressions, aggregates and joins; every
result (annotated rows, summaries, profiles, metrics, models) is a DataFrame.

The names most users need are re-exported here::

    from vigil import RunContext, rule, rules_from_dicts, annotate, split
"""

from vigil.operators.annotate import annotate, explode_issues, invalid_rows, rule_summary, split, valid_rows
from vigil.operators.rules import Rule, RunContext, rule, rules_from_dicts, validate_definitions

__version__ = "0.1.0"

__all__ = [
    "Rule",
    "RunContext",
    "annotate",
    "explode_issues",
    "invalid_rows",
    "rule",
    "rule_summary",
    "rules_from_dicts",
    "split",
    "valid_rows",
    "validate_definitions",
]
