"""Dense feed-forward classifiers with data-parallel training and batch inference."""

from fitloom.operators.network.training import (
    NetworkSetting,
    Progress,
    cross_validate,
    fit_networks,
    fit_resumably,
    train_all,
    train_until,
    training_blocks,
)

__all__ = [
    "NetworkSetting",
    "Progress",
    "cross_validate",
    "fit_networks",
    "fit_resumably",
    "train_all",
    "train_until",
    "training_blocks",
]
