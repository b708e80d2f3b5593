"""Loops in the flow table against a walk of every chain."""

import random

from limnoframe.operators.geo import loop_report


def test_loops_equal_a_walk(spark):
    rng = random.Random(5)
    down = {i: rng.choice([None, 900, *range(120), *range(120)]) for i in range(120)}
    down |= {200: 200, 201: 200, **{i: i + 1 for i in range(300, 340)}, 340: 330}
    want = {}
    for cell in down:
        seen, at = [], cell
        while at in down and at not in seen:
            seen.append(at)
            at = down[at]
        if at in down:
            loop = seen[seen.index(at):]
            want[cell] = (min(loop), len(loop), seen.index(at))
    flow = spark.createDataFrame(list(down.items()), "cell_id long, downstream_id long")
    assert {r[0]: tuple(r[1:]) for r in loop_report(flow).collect()} == want
    assert loop_report(flow.where("downstream_id is null")).count() == 0
