"""A bounded memo that keeps what is in use."""

from __future__ import annotations

import ctypes
import threading
import time
from collections.abc import Iterator
from typing import Generic, TypeVar

import pyarrow as pa

K, V, T = TypeVar("K"), TypeVar("V"), TypeVar("T")


class Memo(Generic[K, V]):
    """Key to value for the last ``size`` to ``2 * size`` keys put or found again.

    Two generations: when the young one is full it becomes the old one, and
    keys found in the old one move on.  A memo only saves time; whoever asks
    computes what it has forgotten.
    """

    def __init__(self, size: int):
        self.size, self.young, self.old = size, {}, {}

    def find(self, key: K) -> V | None:
        """Look beyond ``young``, which callers on a hot path read themselves."""
        value = self.young.get(key)
        if value is None:
            value = self.old.get(key)
            if value is not None:
                self.put(key, value)
        return value

    def put(self, key: K, value: V) -> None:
        if len(self.young) >= self.size:
            self.old, self.young = self.young, {}
        self.young[key] = value


#: Seconds without a task after which a Python worker forgets its memos.
IDLE = 1.0
#: Seconds between two returns of unused memory by a busy worker.
PAUSE = 0.5


def free_unused() -> None:
    """Return freed memory to the system, which the allocators would keep for later."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class Keeper:
    """Whose memos a Python worker keeps.

    Workers outlive their tasks, so without this the memos of every operator
    that ever ran in one would add up, also while Spark works on its own.
    """

    def __init__(self) -> None:
        self.lock, self.user, self.busy, self.seen, self.freed, self.watched = threading.Lock(), None, False, 0.0, 0.0, False

    def hand_over(self, user: object | None, busy: bool = False) -> None:
        """Let the one before ``forget``, unless it is ``user``."""
        with self.lock:
            if self.user is not None and self.user is not user:
                self.user.forget()
                self.freed = 0.0
            self.user, self.busy, self.seen = user, busy, time.monotonic()
            if self.seen - self.freed > PAUSE:
                free_unused()
                self.freed = self.seen
            if not self.watched:
                self.watched = True
                threading.Thread(target=self.watch, daemon=True).start()

    def watch(self) -> None:
        """Wait until the worker is idle, then free what it keeps."""
        while True:
            time.sleep(IDLE)
            with self.lock:
                if not self.busy and time.monotonic() - self.seen >= IDLE:
                    if self.user is not None:
                        self.user.forget()
                    self.user, self.watched = None, False
                    free_unused()
                    return


KEEPER = Keeper()


def take_over() -> None:
    """Free what earlier tasks keep in this worker; for operators without memos."""
    KEEPER.hand_over(None)


def using(user: object, results: Iterator[T]) -> Iterator[T]:
    """The ``results`` of a task that reads and fills the memos of ``user``."""
    KEEPER.hand_over(user, busy=True)
    try:
        yield from results
    finally:
        KEEPER.hand_over(user)
