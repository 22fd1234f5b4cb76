"""Search by typed phrases, and periods with unusually many pages of a phrase."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from phrasescope.plans import corpus, surges

FIRST = datetime.date(2026, 1, 1)


def cheapest_runs(held: list[int], fetched: list[int], share: float) -> list[tuple[int, int, int, float]]:
    """Raised runs of the cheapest state sequence, by the costs of both states on every day."""
    def cost(day, rate):
        return -held[day] * math.log(rate) - (fetched[day] - held[day]) * math.log(1 - rate)

    normal, raised = ([cost(day, rate) for day in range(len(held))] for rate in (share, 2 * share))
    price = math.log(len(held))
    # Total cost, number of raised days and the states, for each state of the last day.
    best = {0: (0.0, 0, ())}
    for day in range(len(held)):
        following = {}
        for state in (0, 1):
            options = [
                (round(total + (raised[day] if state else normal[day]) + (price if state > last else 0), 9), n + state, (*way, state))
                for last, (total, n, way) in best.items()
            ]
            following[state] = min(options)
        best = following
    states = min(best.values())[2]
    runs, day = [], 0
    for state, days in itertools.groupby(states):
        end = day + len(list(days))
        if state:
            runs.append((day, end - 1, sum(held[day:end]), sum(normal[day:end]) - sum(raised[day:end])))
        day = end
    return runs


def test_surges_are_the_cheapest_state_sequences(spark):
    draw = random.Random(5)
    n_days = 60
    fetched = [0 if day in (20, 21, 40) else draw.randint(3, 12) for day in range(n_days)]
    phrases = {}
    for name in range(40):
        busy = draw.sample(range(n_days), 2)
        rate = [0.5 if any(0 <= day - start < 6 for start in busy) else 0.04 for day in range(n_days)]
        phrases[f"p {name}"] = [sum(draw.random() < rate[day] for _ in range(fetched[day])) for day in range(n_days)]
    phrases["on half"] = [(n + 1) // 2 for n in fetched]
    days = [FIRST + datetime.timedelta(n) for n in range(n_days)]
    held = [(name, days[n], count) for name, counts in phrases.items() for n, count in enumerate(counts) if count]
    found = defaultdict(list)
    pages = [(day, n) for day, n in zip(days, fetched) if n]
    rows = surges.find_surges(
        spark.createDataFrame(held, "phrase string, day date, held long"), spark.createDataFrame(pages, "day date, fetched long")
    )
    for row in rows.orderBy("phrase", "first_day").collect():
        found[row.phrase].append(((row.first_day - FIRST).days, (row.last_day - FIRST).days, row.pages, pytest.approx(row.strength)))
    assert sum(map(len, found.values())) > 20 and "on half" not in found
    for name, counts in phrases.items():
        if name != "on half":
            assert found[name] == cheapest_runs(counts, fetched, sum(counts) / sum(fetched)), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_surges_of_pages(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    pages = spark.read.parquet(f"{tables}/crawl_pages.parquet").selectExpr("id", "date(fetched_at) AS day").distinct().collect()
    day_of = {row.id: row.day for row in pages}
    first, last = min(day_of.values()), max(day_of.values())
    n_days = (last - first).days + 1
    fetched = Counter((day - first).days for day in day_of.values())
    held = defaultdict(Counter)
    for row in corpus.filter_stop_bigrams(spark, tables).collect():
        held[f"{row.w1} {row.w2}"][(day_of[row.id] - first).days] += 1
    expected = {}
    for phrase, counts in held.items():
        share = sum(counts.values()) / len(day_of)
        if share < 0.5 and sum(counts.values()) > 2:
            daily = [[table[day] for day in range(n_days)] for table in (counts, fetched)]
            for start, end, total, strength in cheapest_runs(*daily, share):
                days = (first + datetime.timedelta(start), first + datetime.timedelta(end))
                expected[phrase, days[0]] = (days[1], total, pytest.approx(strength))
    found = surges.phrase_surges(spark, tables).collect()
    assert {(r.phrase, r.first_day): (r.last_day, r.pages, r.strength) for r in found} == expected


def test_days_of_phrases_are_moved_once(spark, small_tables):
    plan = surges.phrase_surges(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning(phrase#" in line]) == 1


def test_no_pages_have_no_surges(spark):
    held, fetched = (spark.createDataFrame([], schema) for schema in ("phrase string, day date, held long", "day date, fetched long"))
    assert surges.find_surges(held, fetched).collect() == []
