"""Approximate inner-product search with a hierarchical k-means tree."""

from fitloom.llm.vector_search.index import VectorIndex, build_index
from fitloom.llm.vector_search.search import Calibration, calibrate, nearest_neighbors
from fitloom.llm.vector_search.tree import TreeSetting

__all__ = [
    "Calibration",
    "TreeSetting",
    "VectorIndex",
    "build_index",
    "calibrate",
    "nearest_neighbors",
]
