"""Generic DataFrame operators used by the jobs."""
from velotags.operators.joins import bounded_broadcast, semi_join
from velotags.operators.sampling import head_of_blocks, head_of_partitions
from velotags.operators.sequence import global_row_number, sequence_numbers, with_previous
from velotags.operators.sketches import approx_distinct, approx_quantiles, frequent_values
from velotags.operators.spatial import all_pairs, farthest_pair, nearest_neighbors
from velotags.operators.topk import arg_max, top_k_per_group, top_n

__all__ = [
    "all_pairs",
    "approx_distinct",
    "approx_quantiles",
    "arg_max",
    "bounded_broadcast",
    "farthest_pair",
    "frequent_values",
    "global_row_number",
    "head_of_blocks",
    "head_of_partitions",
    "nearest_neighbors",
    "semi_join",
    "sequence_numbers",
    "top_k_per_group",
    "top_n",
    "with_previous",
]
