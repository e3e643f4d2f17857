"""DataFrame-to-DataFrame operators: unions, multi-key matching, fact fan-out and casts."""

from sluice.operators.combine import fan_out_facts, match_on_key_sets, union_by_name

__all__ = ["fan_out_facts", "match_on_key_sets", "union_by_name"]
