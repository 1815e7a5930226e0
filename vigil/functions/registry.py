"""Lookup of check functions by name, for rules given as data."""

from __future__ import annotations

from typing import Callable, Mapping

from vigil.operators.rules import Check, RuleDefinitionError
