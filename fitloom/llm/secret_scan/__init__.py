"""Detect and redact credentials in source code, configuration files and prose."""

from fitloom.llm.secret_scan.scan import PATTERN_KINDS, find_secrets, redact_secrets

__all__ = ["PATTERN_KINDS", "find_secrets", "redact_secrets"]
