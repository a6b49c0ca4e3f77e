"""Sessions, dense bursts and country hops against plain-Python versions.

The rows are made up: a scripted user with dense bursts across day
boundaries, sessions that chain over several days, and ordinary users.
"""

import random

import pytest

from loginledger.operators import timeline as tl

DAY = 86400


def _rows():
    rnd = random.Random(11)
    rows = []
    base = 1_640_995_200
    # A scripted user: a login every 20 minutes for three days, crossing day edges, plus bursts.
    t = base + DAY - 3 * 3600
    for _ in range(3 * 72):
        rows.append((7, t, rnd.choice(["US", "Spain"])))
        t += 1200
    for edge in (base + DAY, base + 2 * DAY):
        for k in range(-30, 30, 3):
            rows.append((7, edge + k, "US"))
    # Ordinary users with sparse logins, some at equal seconds.
    for user in range(1, 30):
        for _ in range(40):
            ts = base + rnd.randrange(0, 20 * DAY)
            rows.append((user, ts, rnd.choice(["Finland", "India", "US"])))
            if rnd.random() < 0.1:
                rows.append((user, ts, "India"))
    return rows


def _sessions(rows, gap):
    out = {}
    by_user = {}
    for u, ts, _ in rows:
        by_user.setdefault(u, []).append(ts)
    for u, times in by_user.items():
        times.sort()
        start = prev = times[0]
        count = 0
        for ts in times:
            if ts - prev > gap:
                out[(u, start)] = (prev, count)
                start, count = ts, 0
            count += 1
            prev = ts
        out[(u, start)] = (prev, count)
    return out


def _densest(rows, span):
    best = {}
    by_user = {}
    for u, ts, _ in rows:
        by_user.setdefault(u, []).append(ts)
    for u, times in by_user.items():
        candidates = []
        for b in set(times):
            n = sum(1 for x in times if b - span + 1 <= x <= b)
            candidates.append((n, -(b - span + 1)))
        n, neg = max(candidates)
        best[u] = (n, -neg)
    return best


def _hops(rows, reach):
    out = {}
    for u, ts, c in rows:
        hop = any(u2 == u and c2 != c and abs(ts2 - ts) <= reach for u2, ts2, c2 in rows)
        h, n = out.get(u, (0, 0))
        out[u] = (h + hop, n + 1)
    return out


@pytest.fixture(scope="module")
def logins(spark):
    return spark.createDataFrame(_rows(), "user_id int, timestamp long, country string")


def test_sessions_match_brute_force(logins):
    got = {(r.user_id, r.session_start): (r.session_end, r.logins) for r in tl.sessions(logins, 1800).collect()}
    assert got == _sessions(_rows(), 1800)


def test_densest_span_matches_brute_force(logins):
    got = {r.user_id: (r.max_per_span, r.span_start) for r in tl.densest_span(logins, 60).collect()}
    assert got == _densest(_rows(), 60)


def test_country_hops_match_brute_force(logins):
    flagged = tl.mixed_neighbourhood(logins, "country", 3600)
    got = {}
    for r in flagged.collect():
        h, n = got.get(r.user_id, (0, 0))
        got[r.user_id] = (h + (r.n if r.mixed else 0), n + r.n)
    assert got == _hops(_rows(), 3600)


def test_halo_rejects_reach_wider_than_bucket(logins):
    with pytest.raises(ValueError):
        tl.with_halo_buckets(logins, "timestamp", 100, 200, 0)
