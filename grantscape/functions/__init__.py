"""Reusable Column expressions.  None needs a UDF or a shuffle."""

from grantscape.functions.dates import epoch_date, epoch_year
from grantscape.functions.links import link_target, link_targets, link_targets_without_prefix
from grantscape.functions.nested import first_match, flatten_struct, unwrap_prune
from grantscape.functions.text import input_text, record_key

__all__ = [
    "epoch_date",
    "epoch_year",
    "link_target",
    "link_targets",
    "link_targets_without_prefix",
    "first_match",
    "flatten_struct",
    "unwrap_prune",
    "input_text",
    "record_key",
]
