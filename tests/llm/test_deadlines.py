from __future__ import annotations

import random
from heapq import heappop, heappush

from daytrail.llm.deadlines import assign_edf_slots
from daytrail.llm.frames import stored
from tests.builders import create_df, values


def test_edf_slots_match_sequential_scheduler_with_bursts_and_idle_periods(spark):
    rng, jobs, start = random.Random(0), [], 0
    for _ in range(25):
        weights = rng.choices(
            [rng.randint(1, 12) for _ in range(rng.randint(1, 5))],
            k=rng.randint(1, 600),
        )
        total, sample_rate = sum(weights), rng.choice([1, 1, 0.95, 0.5])
        for lane, weight in enumerate(weights):
            job_indices = [j for j in range(weight) if rng.random() < sample_rate]
            jobs += [
                (start + j * total // weight, start - (j + 1) * total // -weight, lane)
                for j in job_indices
            ]
        start += total + rng.choice([0, 0, 1, 1000])

    unreleased = sorted(jobs, reverse=True)
    ready_queue = []
    expected = []
    for slot in range(start):
        while unreleased and unreleased[-1][0] <= slot:
            heappush(ready_queue, unreleased.pop()[1:])
        if ready_queue:
            expected.append((slot, *heappop(ready_queue)))
    slots_df = assign_edf_slots(
        create_df(spark, jobs, "release long, deadline long, lane long"), 600, stored
    )
    assert values(slots_df, "slot", "deadline", "lane") == expected
