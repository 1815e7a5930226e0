"""Data contracts (Open Data Contract Standard, v3 layout) turned into rules.

A contract is given as a mapping (parsed YAML or JSON).  Each property's
constraints become rules named ``<field>_<constraint>``; schema-level quality
rules become dataset rules; free-text rules cannot be evaluated and are
reported as skipped.  Every rule carries the contract id and version, the
schema, the field and the rule type in its metadata.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import row_checks as rc
from vigil.operators.annotate import explode_issues
from vigil.operators.dataset_checks import is_aggr_not_greater_than, is_aggr_not_less_than, is_unique
from vigil.operators.rules import Rule, rule


@dataclass(frozen=True)
class ContractRules:
    rules: list[Rule]
    skipped: list[dict[str, Any]]


def _meta(contract: Mapping[str, Any], schema: str, field: str | None, rule_type: str) -> dict[str, str]:
    meta = {
        "contract_id": str(contract.get("id")),
        "contract_version": str(contract.get("version")),
        "schema": schema,
        "rule_type": rule_type,
    }
    if field:
        meta["field"] = field
    return meta


def rules_from_contract(contract: Mapping[str, Any], criticality: str = "error") -> ContractRules:
    rules: list[Rule] = []
    skipped: list[dict[str, Any]] = []
    for schema in contract.get("schema", []):
        sname = schema.get("name", "")
        for prop in schema.get("properties", []):
            field = prop["name"]
            opts = prop.get("logicalTypeOptions", {}) or {}

            def add(check, constraint: str, rule_type: str) -> None:
                rules.append(rule(check, criticality, name=f"{field}_{constraint}", user_metadata=_meta(contract, sname, field, rule_type)))

            if prop.get("required"):
                add(rc.is_not_null(field), "required", "required")
            if prop.get("unique"):
                add(is_unique([field]), "unique", "unique")
            if "pattern" in opts:
                add(rc.regex_match(field, opts["pattern"]), "pattern", "pattern")
            for q in prop.get("quality", []) or []:
                if q.get("rule") == "validValues":
                    add(rc.is_in_list(field, q["validValues"]), "valid_values", "valid_values")
                elif q.get("type") == "text":
                    skipped.append({"schema": sname, "field": field, "description": q.get("description")})
            if "minimum" in opts:
                add(rc.is_not_less_than(field, opts["minimum"]), "minimum", "minimum")
            if "maximum" in opts:
                add(rc.is_not_greater_than(field, opts["maximum"]), "maximum", "maximum")
            if "minLength" in opts:
                add(rc.is_length_in_range(field, min_length=opts["minLength"]), "min_length", "min_length")
            if "maxLength" in opts:
                add(rc.is_length_in_range(field, max_length=opts["maxLength"]), "max_length", "max_length")
            if "format" in opts:
                fmt = opts["format"]
                check = rc.is_valid_timestamp(field, fmt) if ("H" in fmt or "m" in fmt.replace("MM", "")) else rc.is_valid_date(field, fmt)
                add(check, "format", "format")
        for q in schema.get("quality", []) or []:
            if q.get("rule") == "rowCount":
                name = q.get("name", f"{sname}_row_count")
                meta = _meta(contract, sname, None, "row_count")
                if "mustBeGreaterOrEqualTo" in q:
                    rules.append(rule(is_aggr_not_less_than(limit=q["mustBeGreaterOrEqualTo"], aggr_type="count"), criticality, name=name, user_metadata=meta))
                if "mustBeLessOrEqualTo" in q:
                    rules.append(rule(is_aggr_not_greater_than(limit=q["mustBeLessOrEqualTo"], aggr_type="count"), criticality, name=name, user_metadata=meta))
            elif q.get("type") == "custom":  # a predicate that must hold, with a severity of its own
                rules.append(rule(rc.sql_expression(q["implementation"]), q.get("severity", criticality), name=q["name"], user_metadata=_meta(contract, sname, None, "explicit")))
            elif q.get("type") == "text":
                skipped.append({"schema": sname, "field": None, "description": q.get("description")})
    return ContractRules(rules, skipped)


def contract_issues(annotated: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per issue of a contract's rules: ``keep`` and the contract, version, field and kind of rule behind it."""
    tag = F.col("user_metadata")
    return explode_issues(annotated, keep).select(
        *keep,
        tag["contract_id"].alias("contract_id"),
        tag["contract_version"].alias("contract_version"),
        tag["field"].alias("field"),
        F.when(tag["rule_type"] == "explicit", "explicit").otherwise("predefined").alias("rule_type"),
        F.col("name").alias("rule_name"),
        "criticality",
    )
