"""Reusable DataFrame operators."""

from beatline.operators.aggregates import count_by
from beatline.operators.joins import JOIN_STRATEGIES, hinted, hinted_join
from beatline.operators.nearest import keep_key_minima, nearest_per_place, nearest_sites, site_distances
from beatline.operators.ranking import bottom_k, join_ranked, top_k, top_k_per_group
from beatline.operators.series import trailing_sum

__all__ = [
    "JOIN_STRATEGIES",
    "bottom_k",
    "count_by",
    "hinted",
    "hinted_join",
    "join_ranked",
    "keep_key_minima",
    "nearest_per_place",
    "nearest_sites",
    "site_distances",
    "top_k",
    "top_k_per_group",
    "trailing_sum",
]
