"""Recursion support for arbitrarily nested ABI types."""

import sys
from collections.abc import Callable
from functools import wraps

_NO_LIMIT = 2**31 - 1


def to_any_depth[**P, T](function: Callable[P, T]) -> Callable[P, T]:
    """Disable the recursion limit while the decorated function runs.

    Python-to-Python call frames are heap-allocated, so this is safe as long as the recursion does
    not pass through a C function such as ``map``.
    """

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(_NO_LIMIT)
        try:
            return function(*args, **kwargs)
        finally:
            sys.setrecursionlimit(original_limit)

    return wrapper
