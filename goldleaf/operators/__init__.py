"""DataFrame operators the warehouse is built from."""
from goldleaf.operators.dedupe import keep_latest
from goldleaf.operators.joins import is_small, lookup_join
from goldleaf.operators.numbering import Numbered, dense_key
from goldleaf.operators.ranking import rank_at_most, top_k
from goldleaf.operators.validity import rebuilt_end

__all__ = [
    "Numbered",
    "dense_key",
    "is_small",
    "keep_latest",
    "lookup_join",
    "rank_at_most",
    "rebuilt_end",
    "top_k",
]
