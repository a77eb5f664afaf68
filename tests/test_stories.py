"""Records grouped by story. All records are made up."""

from __future__ import annotations

import itertools
import random

from lines import lines_frame

from topicpulse.operators.components import connected
from topicpulse.operators.stories import same_story_records


def _line(day: int, source: str, names: list[str]) -> bytes:
    fields = [""] * 27
    fields[0], fields[1], fields[3] = "id", f"201502{day}120000", source
    fields[23] = ";".join(f"{name},{i}" for i, name in enumerate(names))
    return "\t".join(fields).encode()


def brute_stories(rows: list[tuple[int, str, list[str]]]) -> dict[int, tuple[int, int, int]]:
    """Number of the record: that of the story's first one, records and sources."""
    story = list(range(len(rows)))
    for (i, a), (j, b) in itertools.combinations(enumerate(rows), 2):
        shared, either = len({*a[2]} & {*b[2]} - {""}), len({*a[2]} | {*b[2]} - {""})
        if a[0] == b[0] and shared >= 3 and 2 * shared >= either:
            low, high = sorted((story[i], story[j]))
            story = [low if s == high else s for s in story]
    groups = {s: [i for i, other in enumerate(story) if other == s] for s in story}
    return {i: (s, len(m), len({rows[j][1] for j in m} - {""})) for s, m in groups.items() if len(m) > 1 for i in m}


def _found(spark, rows) -> dict[int, tuple[int, int, int]]:
    lines = lines_frame(spark, [("f", i, _line(*row)) for i, row in enumerate(rows)])
    return {r.line_no: (r.story_line_no, r.records, r.sources) for r in same_story_records(lines).collect()}


def test_stories_match_brute_force(spark):
    rng = random.Random(5)
    stories = [rng.sample([f"Name {i}" for i in range(60)], rng.randint(3, 14)) for _ in range(25)]
    rows = []
    for _ in range(250):
        names = [name for name in rng.choice(stories) if rng.random() < 0.8]
        names += rng.sample([f"Name {i}" for i in range(60)], rng.randint(0, 2)) + ["Everywhere"] * (rng.random() < 0.7)
        rows.append((rng.choice([19, 20]), rng.choice(["a.com", "b.com", ""]), names))
    want = brute_stories(rows)
    assert len({story for story, *_ in want.values()}) > 5
    assert _found(spark, rows) == want


def test_the_bounds_of_a_link(spark):
    rows = [
        (19, "a.com", ["A", "B", "C"]),
        (19, "a.com", ["A", "B", "C", "D", "E", "F"]),  # half of all names
        (19, "", ["C", "B", "A", "B"]),  # the same names
        (20, "b.com", ["A", "B", "C"]),  # another day
        (21, "b.com", ["A", "B", "C"]),
        (21, "b.com", ["A", "B", "C", "D", "E", "F", "G"]),  # less than half
        (22, "b.com", ["A", "B"]),
        (22, "b.com", ["A", "B"]),  # equal, but too few names
    ]
    assert _found(spark, rows) == {0: (0, 3, 1), 1: (0, 3, 1), 2: (0, 3, 1)}
    assert _found(spark, []) == {}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101)]
    found = dict(map(tuple, connected(spark.createDataFrame(links, "a bigint, b bigint"), "test").collect()))
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
