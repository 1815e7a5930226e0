"""Operators: rules, annotation, dataset checks, profiling, metrics and governance."""
