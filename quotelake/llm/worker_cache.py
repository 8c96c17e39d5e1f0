"""A dictionary that all tasks of one Python worker share.

Vocabulary look-ups repeat from task to task, since words follow Zipf's law. Functions are
shipped to workers by value, so an ordinary module variable would start empty in each task.
"""

from __future__ import annotations

import sys
import types
from itertools import islice


def worker_cache(name: str, limit: int, keep: int = 0) -> dict:
    """The worker's dictionary called ``name``; emptied here once it holds over ``limit`` entries.

    The ``keep`` entries that came first stay: frequent words are met early.

    Callers ask again for each batch of rows, so the dictionary exceeds the limit by one
    batch's entries at most. Entries only save work; losing them changes no result.
    """
    holder = sys.modules.setdefault("_quotelake_worker_caches", types.ModuleType("_quotelake_worker_caches"))
    cache = holder.__dict__.setdefault(name, {})
    if len(cache) > limit:
        stay = dict(islice(cache.items(), keep))
        cache.clear()
        cache.update(stay)
    return cache
