"""Rules as immutable values, and the run context they are evaluated in.

A rule pairs a check (what makes a row fail) with a severity, an optional
name, an optional SQL filter that limits the rows it applies to, and free
metadata.  Every check, row-level or dataset-level, is reduced to one boolean
"violated" column: true means the row fails, false or NULL means it passes.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from typing import Any, Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

CRITICALITIES = ("error", "warn")


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one check run, fixed once for all its rules."""

    run_id: str
    now: datetime
    user_metadata: tuple[tuple[str, str], ...] = ()
    refs: tuple[tuple[str, DataFrame], ...] = ()
    source: DataFrame | None = None  # the input that the rule being prepared looks at

    @classmethod
    def create(
        cls,
        now: datetime | None = None,
        run_id: str | None = None,
        user_metadata: Mapping[str, str] | None = None,
        refs: Mapping[str, DataFrame] | None = None,
    ) -> "RunContext":
        now = now or datetime.now(timezone.utc)
        if now.tzinfo is None:
            now = now.replace(tzinfo=timezone.utc)
        return cls(
            run_id=run_id or str(uuid.uuid4()),
            now=now,
            user_metadata=tuple(sorted((user_metadata or {}).items())),
            refs=tuple((refs or {}).items()),
        )

    def ref(self, name: str) -> DataFrame:
        for key, df in self.refs:
            if key == name:
                return df
        raise KeyError(f"reference dataset '{name}' was not supplied to the run")

    def with_refs(self, refs: Mapping[str, DataFrame]) -> "RunContext":
        merged = dict(self.refs)
        merged.update(refs)
        return replace(self, refs=tuple(merged.items()))


@dataclass(frozen=True)
class Prepared:
    """What a check contributes to the plan: helper columns and a verdict.

    ``frame`` is the input with any helper columns a dataset check joined on;
    ``violated`` is true for a failing row; ``message`` explains the failure.
    """

    frame: DataFrame
    violated: Column
    message: Column
    helper_columns: tuple[str, ...] = ()
    detail: Column | None = None  # a value behind the verdict, e.g. a copy count


@dataclass(frozen=True)
class Check:
    """A check function bound to its arguments.

    ``build(df, ctx, tag)`` returns a :class:`Prepared`.  Row checks only
    project; dataset checks may aggregate or join and add helper columns whose
    names start with ``tag``.
    """

    function: str
    columns: tuple[str, ...]
    build: Callable[[DataFrame, RunContext, str], Prepared]
    kind: str = "row"
    arguments: tuple[tuple[str, Any], ...] = ()
    name_hint: str | None = None

    def default_name(self) -> str:
        if self.name_hint:
            return self.name_hint
        cols = "_".join(_slug(c) for c in self.columns)
        return f"{cols}_{self.function}" if cols else self.function


def _slug(text: str) -> str:
    out = []
    for ch in text:
        out.append(ch if ch.isalnum() or ch == "_" else "_")
    slug = "".join(out)
    while "__" in slug:
        slug = slug.replace("__", "_")
    return slug.strip("_")


@dataclass(frozen=True)
class Rule:
    check: Check
    criticality: str = "error"
    name: str | None = None
    filter: str | None = None
    user_metadata: tuple[tuple[str, str], ...] = field(default=())

    def __post_init__(self) -> None:
        if self.criticality not in CRITICALITIES:
            raise ValueError(
                f"criticality must be one of {CRITICALITIES}, got {self.criticality!r}"
            )

    @property
    def rule_name(self) -> str:
        return self.name or self.check.default_name()

    @property
    def metadata(self) -> dict[str, str]:
        return dict(self.user_metadata)


def rule(
    check: Check,
    criticality: str = "error",
    name: str | None = None,
    filter: str | None = None,
    user_metadata: Mapping[str, str] | None = None,
) -> Rule:
    """Build a :class:`Rule` in code."""
    return Rule(
        check=check,
        criticality=criticality,
        name=name,
        filter=filter,
        user_metadata=tuple(sorted((user_metadata or {}).items())),
    )


def unique_names(rules: Sequence[Rule]) -> list[str]:
    """Rule names, numbering repeats so every issue name is distinct."""
    seen: dict[str, int] = {}
    names = []
    for r in rules:
        base = r.rule_name
        count = seen.get(base, 0)
        seen[base] = count + 1
        names.append(base if count == 0 else f"{base}_{count + 1}")
    return names


# ---------------------------------------------------------------- declarative


class RuleDefinitionError(ValueError):
    """A rule given as data cannot be turned into a check."""


def normalise_criticality(value: str | None, default: str = "error") -> str:
    """Map a stored severity to ``error`` or ``warn``; NULL means the default.

    Values are compared exactly: ``Error`` or ``fatal`` are invalid.
    """
    if value is None:
        return default
    if value in CRITICALITIES:
        return value
    raise RuleDefinitionError(f"invalid criticality {value!r}")


def parse_arguments(arguments: Any) -> dict[str, Any]:
    """Arguments may be a mapping or a JSON object held in a string."""
    if arguments is None:
        return {}
    if isinstance(arguments, Mapping):
        return dict(arguments)
    if isinstance(arguments, str):
        try:
            parsed = json.loads(arguments)
        except json.JSONDecodeError as exc:
            raise RuleDefinitionError(f"arguments are not valid JSON: {exc.msg}") from None
        if not isinstance(parsed, dict):
            raise RuleDefinitionError("arguments are not a JSON object")
        return parsed
    raise RuleDefinitionError(f"unsupported arguments of type {type(arguments).__name__}")


def rules_from_dicts(
    definitions: Sequence[Mapping[str, Any]],
    custom_functions: Mapping[str, Callable[..., Check]] | None = None,
    default_criticality: str = "error",
) -> list[Rule]:
    """Turn rules given as data into :class:`Rule` values.

    Each definition has ``check: {function, arguments}`` and optionally
    ``criticality``, ``name``, ``filter`` and ``user_metadata``.  An argument
    ``for_each_column`` expands the rule over a list of columns.  Raises
    :class:`RuleDefinitionError` for the first unusable definition; use
    :func:`validate_definitions` to collect every problem instead.
    """
    out: list[Rule] = []
    for i, d in enumerate(definitions):
        try:
            out.extend(_rules_from_dict(d, custom_functions, default_criticality))
        except RuleDefinitionError as exc:
            raise RuleDefinitionError(f"rule {i}: {exc}") from None
    return out


def validate_definitions(
    definitions: Sequence[Mapping[str, Any]],
    custom_functions: Mapping[str, Callable[..., Check]] | None = None,
) -> list[tuple[int, str]]:
    """Every (index, reason) for definitions that cannot be turned into rules."""
    problems = []
    for i, d in enumerate(definitions):
        try:
            _rules_from_dict(d, custom_functions, "error")
        except RuleDefinitionError as exc:
            problems.append((i, str(exc)))
    return problems


def _rules_from_dict(
    d: Mapping[str, Any],
    custom_functions: Mapping[str, Callable[..., Check]] | None,
    default_criticality: str,
) -> list[Rule]:
    from vigil.functions.registry import lookup_check

    check_def = d.get("check")
    if not isinstance(check_def, Mapping) or "function" not in check_def:
        raise RuleDefinitionError("missing 'check' with a 'function'")
    function = check_def["function"]
    builder = lookup_check(function, custom_functions)
    args = parse_arguments(check_def.get("arguments"))
    criticality = normalise_criticality(d.get("criticality"), default_criticality)
    metadata = d.get("user_metadata") or {}
    for key in ("dimension",):
        if key in d and key not in metadata:
            metadata = {**metadata, key: str(d[key])}
    columns = args.pop("for_each_column", None)
    arg_sets = [dict(args, column=c) for c in columns] if columns else [args]
    rules = []
    for a in arg_sets:
        try:
            check = builder(**a)
        except TypeError as exc:
            raise RuleDefinitionError(f"bad arguments for {function}: {exc}") from None
        rules.append(
            Rule(
                check=check,
                criticality=criticality,
                name=d.get("name") if not columns else None,
                filter=d.get("filter"),
                user_metadata=tuple(sorted(dict(metadata).items())),
            )
        )
    return rules
