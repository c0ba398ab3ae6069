"""Query name -> plan function, looked up in the plan modules."""

from __future__ import annotations

from adlens.plans import feed, lifetime, models, streams

_MODULES = (lifetime, feed, models, streams)


def plan(name: str):
    for mod in _MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(name)
