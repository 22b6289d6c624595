"""Per-batch activity reports against a plain Python replay of the merges."""

from __future__ import annotations

import pytest

from ratehouse import queries as Q


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def _replay(lines, key, apply_values):
    """Yield (batch, lines of batch, state before batch) in batch order, applying successful merges."""
    by_batch = {}
    for row in lines:
        by_batch.setdefault(row["batch_id"], []).append(row)
    state = {}
    for row in by_batch.get(0, []):
        state.setdefault(key(row), []).append(apply_values(row))
    for b in sorted(x for x in by_batch if x > 0):
        src = by_batch[b]
        yield b, src, {k: list(v) for k, v in state.items()}
        per_key = {}
        for row in src:
            per_key.setdefault(key(row), []).append(row)
        if any(len(v) > 1 and k in state for k, v in per_key.items()):
            continue
        for k, v in per_key.items():
            if k in state:
                state[k] = [apply_values(v[0]) for _ in state[k]]
            else:
                state[k] = [apply_values(r) for r in v]


def test_rerating_activity(spark, tables):
    lines = Q.normalise_rating_feed(spark, tables).where("batch_id IS NOT NULL").collect()
    expected = {}
    for b, src, before in _replay(lines, lambda r: (r["user_id"], r["anime_id"]), lambda r: r["rating"]):
        users_before = {u for u, _ in before}
        upd = [r for r in src if (r["user_id"], r["anime_id"]) in before]
        changed = sum(1 for r in upd if r["rating"] not in before[(r["user_id"], r["anime_id"])])
        new_users = len({r["user_id"] for r in src} - users_before)
        expected[b] = (len(upd), len(src) - len(upd), new_users, changed)
    got = {r["batch_id"]: (r["updated"], r["inserted"], r["new_users"], r["changed"])
           for r in Q.rerating_activity_by_batch(spark, tables).collect()}
    assert got == expected


def test_title_changes(spark, tables):
    lines = Q.normalise_title_feed(spark, tables).where("batch_id IS NOT NULL").collect()
    expected = {}
    for b, src, before in _replay(lines, lambda r: r["anime_id"], lambda r: (r["name"], r["genre"])):
        ids = {r["anime_id"] for r in src}
        updated = {i for i in ids if i in before}
        renamed = {
            r["anime_id"] for r in src
            if r["anime_id"] in before and any(name != r["name"] for name, _ in before[r["anime_id"]])
        }
        staged_genres = {g for rows in before.values() for _, g in rows}
        new_genres = {r["genre"] for r in src} - staged_genres
        counts = {}
        for r in src:
            counts[r["anime_id"]] = counts.get(r["anime_id"], 0) + 1
        failed = any(n > 1 and i in before for i, n in counts.items())
        expected[b] = (len(ids - updated), len(updated), len(renamed), len(new_genres), failed)
    got = {r["batch_id"]: (r["inserted"], r["updated"], r["renamed"], r["new_genres"], r["failed"])
           for r in Q.title_changes_by_batch(spark, tables).collect()}
    assert got == expected
