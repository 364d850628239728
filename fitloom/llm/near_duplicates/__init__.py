"""Near-duplicate detection by Order MinHash, verified by banded alignment."""

from fitloom.llm.near_duplicates.classes import drop_near_duplicates, duplicate_classes
from fitloom.llm.near_duplicates.sketch import OrderMinHash

__all__ = ["OrderMinHash", "drop_near_duplicates", "duplicate_classes"]
