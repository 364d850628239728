"""Nearest-neighbor search and classification."""

from fitloom.operators.neighbors.classify import (
    NeighborSetting,
    classify,
    classify_out_of_fold,
)

__all__ = [
    "NeighborSetting",
    "classify",
    "classify_out_of_fold",
]
