"""Tokens that several documents have."""

import tracemalloc

import numpy as np
import pyarrow as pa

from fretewise.llm import packed


def test_answers_are_joined_to_one_row_for_each_document(spark, monkeypatch):
    monkeypatch.setattr(packed, "PART", 1000)
    sets = {k: {(k * 7 + i) % 900 for i in range(12)} for k in range(300)}
    docs = spark.createDataFrame([(k, " ".join(map(str, s))) for k, s in sets.items()], "key long, text string").repartition(6)

    def tokens_of(keys, texts):
        return {k.as_py(): np.array([int(w) * 0x9E3779B97F4A7C15 % 2**64 for w in t.as_py().split()], np.uint64) for k, t in zip(keys, texts)}

    found = packed.tokens_elsewhere(docs, tokens_of, 40, 3600).collect()
    assert len(found) == len({r.key for r in found})
    holders = [w for s in sets.values() for w in s]
    codes = {w: int(packed.token_codes(np.array([w * 0x9E3779B97F4A7C15 % 2**64], np.uint64), 40)[0]) for w in set(holders)}
    shared = {k: {codes[w] for w in s if holders.count(w) > 1} for k, s in sets.items()}
    assert {r.key: set(np.frombuffer(r.codes, np.uint64).tolist()) for r in found} == {k: c for k, c in shared.items() if c}
    assert all(r["count"] * 8 == len(r.codes) for r in found)


def test_bucket_answers_in_a_row_for_each_part():
    keys = np.arange(-50, 50)
    answers = packed.codes_by_key(np.repeat(keys, 3), np.arange(300, dtype=np.uint64))
    dealt = packed.dealt_codes(answers, 4)
    assert dealt.num_rows == 4
    assert pa.concat_tables([packed.joined_codes(dealt.slice(i, 1)) for i in range(4)]).sort_by("key") == answers


def test_a_bucket_is_counted_in_little_memory():
    rnd = np.random.default_rng(3)
    pool = rnd.integers(0, 1 << 63, 900_000).astype(np.uint64)
    packs = [(np.arange(p * 100, p * 100 + 100), [np.unique(rnd.choice(pool, 4_000)) for _ in range(100)]) for p in range(4)]
    columns = list(zip(*(row for keys, sets in packs for row in packed.packed_rows(keys, sets, 1))))
    kinds = [pa.int64(), *[pa.binary()] * 4, pa.bool_()]
    table = pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], packed.NAMES)
    tracemalloc.start()
    answers = packed.counts_of_bucket(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    sets = {int(k): s & np.uint64(0xFFFFFFFF) for keys, found in packs for k, s in zip(keys, found)}
    _, place, holders = np.unique(np.concatenate(list(sets.values())), return_inverse=True, return_counts=True)
    owner = np.repeat(list(sets), list(map(len, sets.values())))
    told = dict(zip(answers.column("key").to_pylist(), answers.column("count").to_pylist()))
    assert told == dict(enumerate(np.bincount(owner, holders[place] > 1).astype(int).tolist()))
    assert peak < 40 * sum(map(len, sets.values())), peak / sum(map(len, sets.values()))
