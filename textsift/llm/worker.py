"""Objects that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

T = TypeVar("T")


def kept_by_worker(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` gave when this process first asked for ``key``.

    A worker serves one job after the other, so it keeps the objects of one module at
    a time: those that another module left behind go first.

    Functions may reach workers by value, with module globals of their own in each
    task, so the objects are kept by a module that only the process has.
    """
    store = sys.modules.setdefault("textsift_worker_objects", ModuleType("textsift_worker_objects")).__dict__
    if store.get("owner") != make.__module__:
        store["owner"], store["objects"] = make.__module__, {}
    objects = store["objects"]
    if key not in objects:
        objects[key] = make()
    return objects[key]
