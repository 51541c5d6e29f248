"""Memos of Python workers: handed over between operators, forgotten when idle."""

import time

from fretewise.llm import memo


class User:
    forgot = 0

    def forget(self):
        self.forgot += 1


def test_next_operator_makes_the_last_one_forget():
    first, second = User(), User()
    assert list(memo.using(first, iter([1, 2]))) == [1, 2]
    list(memo.using(first, iter([])))
    assert first.forgot == 0
    list(memo.using(second, iter([])))
    assert (first.forgot, second.forgot) == (1, 0)
    memo.take_over()
    assert second.forgot == 1


def test_idle_worker_forgets_and_busy_one_does_not(monkeypatch):
    monkeypatch.setattr(memo, "IDLE", 0.05)
    monkeypatch.setattr(memo, "KEEPER", memo.Keeper())
    user = User()
    list(memo.using(user, iter([1])))
    task = memo.using(user, iter([1, 2]))
    next(task)
    time.sleep(0.3)
    assert user.forgot == 0
    list(task)
    time.sleep(0.3)
    assert user.forgot == 1
