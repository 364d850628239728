"""URL filtering with explicit rules, falling back to gradient-boosted trees if no rule matches."""

from fitloom.llm.urls.boosting import BoostingSetting
from fitloom.llm.urls.model import UrlModel, fit_url_model, judge_urls, label_by_lists
from fitloom.llm.urls.rules import Rule, apply_rules

__all__ = [
    "BoostingSetting",
    "Rule",
    "UrlModel",
    "apply_rules",
    "fit_url_model",
    "judge_urls",
    "label_by_lists",
]
