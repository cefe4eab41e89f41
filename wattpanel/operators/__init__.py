"""Relational operators built from DataFrame primitives: dedupe, merge, statistics, gates, profiles."""
