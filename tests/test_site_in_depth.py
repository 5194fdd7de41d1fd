"""Journeys, ordered funnels, reach, page paths, exits and test intervals against brute force.

The log is made up for the tests: one visit holds most views and one user most visits; rows
repeat, some views have no time, and some orders and views belong to unknown visits."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from shoplens.operators.reach import count_reach, write_daily_reach
from shoplens.plans import experiments, funnels, journeys, pages, paths, users
from shoplens.session import fresh_dir
from shoplens.sources.schemas import SCHEMAS
from shoplens.streaming import reports as streams

STEPS = [["/products"], ["/the-original-mr-fuzzy", "/the-velvet-otter"], ["/cart"], ["/shipping"],
         ["/billing", "/billing-2"], ["/thank-you-for-your-order"]]
URLS = ["/home", "/lander-1", "/home?gclid=1", *[url for step in STEPS for url in step]]
START = dt.datetime(2013, 1, 30)


class Log:
    def __init__(self, seed=5):
        rnd = random.Random(seed)
        self.sessions = {i: (i, START + dt.timedelta(days=rnd.choice([0, 0, 1, 20, 30, 45, 60]),
                                                     minutes=rnd.randint(0, 3)),
                             rnd.choice(["g", "b", None]), rnd.choice(["x", None]), None, None)
                         for i in range(1, 300)}
        self.owner = {i: 7 if i % 3 else rnd.choice([None, 8, 9, *range(20, 60)])
                      for i in range(1, 310) if i % 11}
        self.views, at = [], 100
        for visit in [1] * 1500 + [v for v in range(2, 305) for _ in range(rnd.randint(0, 9))]:
            at += rnd.randint(1, 40)
            time = START + dt.timedelta(minutes=rnd.randint(0, 70) + 1440 * (visit % 50))
            step = rnd.choice(URLS) if rnd.random() < 0.5 or visit == 1 else None
            page = step or URLS[(at // 40 + visit) % len(URLS)]
            self.views.append((at, None if rnd.random() < 0.02 else time, visit, page))
        self.orders = [(i, START + dt.timedelta(days=i % 90), rnd.randint(1, 305), 1,
                        D(rnd.randint(100, 999)) / 100, None) for i in range(1, 80)]
        self.items = [(i, START, i // 2 + 1, 1, 1, D(1), D(1)) for i in range(1, 150)]
        self.refunds = [(i, START, rnd.randint(1, 170), D(i) / 100) for i in range(1, 60)]
        self.paths = defaultdict(list)
        for view in sorted(self.views):
            self.paths[view[2]].append(view)
        self.paths = dict(self.paths)

    def frames(self, spark, *names):
        rows = {"website_sessions": [*self.sessions.values()], "website_pageviews": self.views,
                "session_users": [*self.owner.items()], "web_orders": self.orders,
                "order_items": self.items, "order_item_refunds": self.refunds}
        unique = ("web_orders", "order_items", "order_item_refunds")
        return [spark.createDataFrame(rows[n] + ([] if n in unique else rows[n][:40]), SCHEMAS[n])
                .repartition(4) for n in names]

    def by_user(self):
        """Known users' visits in order of time, with the orders of each."""
        placed, visits = defaultdict(list), defaultdict(list)
        for order in self.orders:
            placed[order[2]].append(order)
        for i, row in sorted(self.sessions.items(), key=lambda x: (x[1][1], x[0])):
            key = self.owner.get(i)
            visits[(key, None) if key is not None else (None, i)].append((row, placed[i]))
        return visits


@pytest.fixture(scope="module")
def log():
    return Log()


S, V, U, O = "website_sessions", "website_pageviews", "session_users", "web_orders"


def test_ordered_funnel(spark, log):
    want = defaultdict(lambda: [0] * 7)
    for i, row in log.sessions.items():
        best = 0
        views = [(v[1], next((k for k, s in enumerate(STEPS) if v[3] in s), None))
                 for v in log.paths.get(i, []) if v[1]]
        for start, (begin, step) in enumerate(views):
            if step == 0:
                at, passed = start, 1
                for k in range(1, 6):
                    at = next((j for j in range(at + 1, len(views)) if views[j][1] == k
                               and views[j][0] <= begin + dt.timedelta(minutes=30)), None)
                    if at is None:
                        break
                    passed += 1
                best = max(best, passed)
        for k in range(best + 1):
            want[row[1].year, row[1].month][k] += 1
    got = funnels.ordered_funnel(*log.frames(spark, S, V))
    assert {tuple(r) for r in got.collect()} == {(*k, *v) for k, v in want.items()}


def test_user_journeys(spark, log):
    want = set()
    for (user, _), visits in log.by_user().items():
        if user is None:
            continue
        groups = []
        for row, placed in visits:
            if not groups or row[1] > groups[-1][-1][0][1] + dt.timedelta(days=30):
                groups.append([])
            groups[-1].append((row, placed))
        for group in groups:
            placed = [o for _, orders in group for o in orders]
            want.add((user, group[0][0][1], group[-1][0][1], len(group), len(placed),
                      min((o[1] for o in placed), default=None)))
    got = journeys.user_journeys(*log.frames(spark, S, U, O))
    assert {tuple(r) for r in got.collect()} == want


def test_user_summary(spark, log):
    order_of = {i[0]: i[2] for i in log.items}
    refunded = Counter()
    for _, _, item, amount in log.refunds:
        refunded[order_of.get(item)] += amount
    want = set()
    for (user, _), visits in log.by_user().items():
        if user is not None:
            placed, first = [o for _, orders in visits for o in orders], visits[0][0]
            want.add((user, first[1], first[2], first[3], visits[-1][0][1], len(visits), len(placed),
                      max((o[1] for o in placed), default=None), sum((o[4] for o in placed), D(0)),
                      sum((D(refunded[o[0]]) for o in placed), D(0))))
    got = users.user_summary(*log.frames(spark, S, U, O, "order_items", "order_item_refunds"))
    assert {tuple(r) for r in got.collect()} == want


def solve(steps, goal, without=None):
    """Chance of ``goal`` from every state, given counted steps."""
    states = sorted({a for a, _ in steps}, key=str)
    total = Counter()
    for (a, _), n in steps.items():
        total[a] += n
    matrix, direct = np.eye(len(states)), np.zeros(len(states))
    for (a, b), n in steps.items():
        if b == goal:
            direct[states.index(a)] += n / total[a]
        elif b in states and b != without:
            matrix[states.index(a), states.index(b)] -= n / total[a]
    return dict(zip(states, np.linalg.solve(matrix, direct)))


def test_channel_removal_effect(spark, log):
    steps, placed = Counter(), 0
    for visits in log.by_user().values():
        state = "start"
        for row, orders in visits:
            steps[state, row[2:4]] += 1
            state, placed = row[2:4], placed + len(orders)
            if orders:
                steps[state, "order"] += 1
                state = "start"
        if state != "start":
            steps[state, "no order"] += 1
    channels = {row[2:4] for row in log.sessions.values()}
    whole = solve(steps, "order")["start"]
    effect = {c: 1 - solve(steps, "order", c)["start"] / whole for c in channels}
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           journeys.channel_removal_effect(*log.frames(spark, S, U, O)).collect()}
    assert got.keys() == channels
    for channel, value in effect.items():
        assert got[channel] == pytest.approx(
            (value, placed * value / sum(effect.values())), rel=1e-5, abs=1e-7)
    nobody = journeys.channel_removal_effect(*log.frames(spark, S, U), log.frames(spark, O)[0].limit(0))
    assert {tuple(r[2:]) for r in nobody.collect()} == {(0.0, 0.0)}


def test_page_exit_cost(spark, log):
    goal, made = "/thank-you-for-your-order", set()
    for visit, views in log.paths.items():
        urls = [v[3] for v in views] + ["exit"]
        made |= {(a, b, visit) for a, b in zip(urls, urls[1:])}
    steps = Counter((a, b) for a, b, _ in made)
    chance = solve(Counter({k: n for k, n in steps.items() if k[0] != goal}), goal) | {goal: 1.0}
    got = {r[0]: tuple(r[1:]) for r in pages.page_exit_cost(*log.frames(spark, V)).collect()}
    assert got.keys() == {a for a, _ in steps}
    for page, (order_chance, exits, lost) in got.items():
        on = {b: n for (a, b), n in steps.items() if a == page and b != "exit"}
        mean = sum(chance[b] * n for b, n in on.items()) / max(1, sum(on.values()))
        assert exits == steps[page, "exit"]
        assert order_chance == pytest.approx(chance[page], rel=1e-5, abs=1e-7)
        assert lost == pytest.approx(0 if page == goal else exits * mean, rel=1e-5, abs=1e-7)


@pytest.mark.parametrize("percent", [1, 4])
def test_common_page_paths(spark, log, percent):
    holders = defaultdict(set)
    for visit, views in log.paths.items():
        urls = tuple(v[3] for v in views)
        for size in range(2, 12):
            for at in range(len(urls) - size + 1):
                holders[urls[at:at + size]].add(visit)
    common = {p: len(v) for p, v in holders.items() if 100 * len(v) >= percent * len(log.paths)}
    assert max(map(len, common)) < 11
    inner = {p[i:][:len(p) - 1] for p in common for i in (0, 1)}
    want = {(p, len(p), n) for p, n in common.items() if p not in inner}
    got = paths.common_page_paths(*log.frames(spark, V), percent)
    assert {(tuple(r[0]), r[1], r[2]) for r in got.collect()} == want


def test_page_reach(spark, log):
    seen = defaultdict(lambda: (set(), set()))
    for _, at, visit, url in log.views:
        periods = [("all", None)]
        if at:
            day = at.date()
            periods += [("week", day - dt.timedelta(days=(day.weekday() + 1) % 7)),
                        ("month", day.replace(day=1)), ("year", day.replace(month=1, day=1))]
        for period in periods:
            for page in (url, None):
                seen[*period, page][0].add(visit)
                seen[*period, page][1].add(log.owner.get(visit))
    want = {(*key, len(visits), len(owners - {None})) for key, (visits, owners) in seen.items()}
    reach = write_daily_reach(*log.frames(spark, V, U), fresh_dir(spark, "reach-test"))
    assert {tuple(r) for r in pages.page_reach(reach).select(
        "grain", "period_start", "pageview_url", "sessions", "users").collect()} == want
    # Any other span of days and set of pages.
    some = reach.where("day between '2013-02-03' and '2013-02-09' and pageview_url like '/b%'")
    visits = {v for _, at, v, url in log.views
              if at and dt.date(2013, 2, 3) <= at.date() <= dt.date(2013, 2, 9) and url[1] == "b"}
    assert count_reach(some).first()["sessions"] == len(visits)


@pytest.mark.parametrize("overlap", [False, True])
def test_interval_of_a_difference(spark, overlap):
    rnd = random.Random(2)
    rows = [(None if i % 2 and not (overlap and i % 3 == 0) else rnd.choice([0, 0, 1]),
             rnd.choice([0, 1, 2]) if i % 2 else None) for i in range(900)]
    visits = spark.createDataFrame(rows, "old int, new int")
    got = experiments.difference_of_means(visits, "made up").first()
    old, new = ([r[i] for r in rows if r[i] is not None] for i in (0, 1))
    means = sum(old) / len(old), sum(new) / len(new)
    s = math.sqrt(sum(((0 if n is None else (n - means[1]) / len(new))
                       - (0 if o is None else (o - means[0]) / len(old))) ** 2 for o, n in rows))
    assert got[1:3] == (len(old), len(new))
    assert got[3:] == pytest.approx((means[1] - means[0], means[1] - means[0] - 1.96 * s,
                                     means[1] - means[0] + 1.96 * s))
    empty = experiments.difference_of_means(visits.where("old is null"), "made up").first()
    assert empty[3:] == (None, None, None)


def test_confidence_agrees_with_the_tests(spark, data_root):
    from shoplens import jobs

    folder = f"{data_root}/sf0.01"
    got = {r["test"]: r for r in jobs.ab_test_confidence(spark, folder).collect()}
    for test, readout, old, new, value in (
            ("landing page", jobs.landing_page_test, "/home", "/lander-1", "bounced_sessions"),
            ("billing page", jobs.billing_page_test, "/billing", "/billing-2", "orders")):
        sides = {r[0]: r for r in readout(spark, folder).collect()}
        mean = {k: r[value] / r["sessions"] for k, r in sides.items()}
        assert got[test][1:3] == (sides[old]["sessions"], sides[new]["sessions"])
        assert got[test]["difference"] == pytest.approx(mean[new] - mean[old])


def test_conversion_stream_with_early_orders_and_a_stop(spark, log, tmp_path):
    """The second half of the visits arrives after all orders, with repeated rows."""
    sessions, orders = log.frames(spark, S, O)
    out = fresh_dir(spark, "conversion-test")
    for part, condition in enumerate(("website_session_id % 2 = 0", "website_session_id % 7 > 0",
                                      "website_session_id % 7 = 0")):
        sessions.where(condition).write.mode("append").parquet(f"{tmp_path}/sessions")
        (orders if part == 0 else orders.limit(0)).write.mode("append").parquet(f"{tmp_path}/orders")
        streams.run_conversion(spark, f"{tmp_path}/sessions", f"{tmp_path}/orders", out)
    want = defaultdict(lambda: [0, 0, D(0)])
    for visits in log.by_user().values():
        for row, placed in visits:
            day = row[1].date()
            group = want[day - dt.timedelta(days=(day.weekday() + 1) % 7), row[2], row[3]]
            group[0], group[1] = group[0] + 1, group[1] + len(placed)
            group[2] += sum((o[4] for o in placed), D(0))
    got = {tuple(r)[:3]: list(r)[3:6] for r in streams.conversion_result(spark, out).collect()}
    assert got == want
