"""The snapshot archive against the days it was built from, on made-up records."""

import random
from collections import Counter
from datetime import date

from shelterstar.plans import archive


def test_archived_days_are_restored_exactly_and_unchanged_records_stored_once(spark, tmp_path):
    rng, root, days = random.Random(2), str(tmp_path / "archive"), [date(2026, 12, d) for d in (1, 2, 4, 5)]
    width = len(archive.RECORD) - 2
    lines = [(feed, f"A{i}", *[None if i % 3 else "x"] * width) for feed in ("f", "g") for i in range(6)]
    landed = {day: rng.choices(lines[:6] if day.day == 2 else lines, k=14) for day in days}  # feed g has no rows on the second
    frame = lambda day: spark.createDataFrame(landed[day], ", ".join(f"{c} string" for c in archive.RECORD))
    for day in [*days, days[1]]:
        archive.archive_day(spark, frame(day), root, day)
    expected = []
    for line in lines:
        own = [d for d in days if any(r[0] == line[0] for r in landed[d])]
        runs = []
        for i, day in enumerate(own):
            n = landed[day].count(line)
            if n and runs and runs[-1][0] == n and runs[-1][2] == own[i - 1]:
                runs[-1][2] = day
            elif n:
                runs.append([n, day, day])
        expected += [(*line, *run) for run in runs]
    assert Counter(map(tuple, archive.archived_runs(spark, root).collect())) == Counter(expected)
    for day in days:
        assert Counter(map(tuple, archive.restore_day(spark, root, day).collect())) == Counter(landed[day])
