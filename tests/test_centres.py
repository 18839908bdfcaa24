"""Tertiary centres, referred patients and the mortality chart of each ICU."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from neurocohort import jobs
from neurocohort.plans import centres
from neurocohort.sources.registry import Registry, read_registry
from tests.helpers import assert_matches_sql, frames

QUERIES = {
    "tertiary_center_comparison": centres.TERTIARY_CENTER_COMPARISON_SQL,
    "referral_outcomes": centres.REFERRAL_OUTCOMES_SQL,
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, medium, name):
    assert_matches_sql(getattr(jobs, name)(spark, medium), QUERIES[name], medium)


def plain_chart(reg: Registry) -> dict[int, tuple]:
    """The chart by one loop over all stays."""
    scores = {r[0]: r[1] for r in reg.sir_saps3.select("VtfId_LopNr", "SAPS3_Score").collect() if r[1] is not None and r[1] >= 0}
    deaths = {r[0]: r[1] for r in reg.dors.selectExpr("LopNr", "unix_date(try_to_date(DODSDAT, 'yyyyMMdd'))").collect()}
    units, bands = defaultdict(list), defaultdict(list)
    for stay, patient, unit, at in reg.sir_basdata.select("VtfId_LopNr", "LopNr", "AvdNamn", "InskrTidPunkt").collect():
        if stay in scores:
            died = deaths.get(patient) is not None and deaths[patient] - at // 86400 <= 30
            units[unit].append((at, stay, scores[stay] // 10, died))
            bands[scores[stay] // 10].append(died)
    chart = {}
    for unit, stays in units.items():
        sums = [0.0, 0.0]
        for number, (_, stay, band, died) in enumerate(sorted(stays), 1):
            p = sum(bands[band]) / len(bands[band])
            sums = [max(0.0, s + math.log((r if died else 1) / (1 - p + r * p))) for s, r in zip(sums, (2, 0.5))]
            alarm = "worse" if sums[0] >= 4.5 else "better" if sums[1] >= 4.5 else None
            chart[stay] = (unit, number, round(sums[0], 6), round(sums[1], 6), alarm)
            sums = [0.0 if s >= 4.5 else s for s in sums]
    return chart


@pytest.mark.parametrize("block", [7, 10_000])
def test_chart_equals_one_loop_over_all_stays(spark, block):
    # Made-up stays: one unit loses many patients for a while, one has no name, some share a second or lack a score.
    rng = random.Random(3)
    stays, scores, deaths = [], [], []
    for stay in range(900):
        unit, at = rng.choice(["A", "A", "B", None]), rng.randrange(400) * 40_000
        stays.append((stay, stay, at, None, unit, None, None, None, None))
        scores.append((stay, *[None] * 8, rng.choice([None, -1, 35, 48, 52, 61]), None, None))
        if rng.random() < (0.6 if unit == "A" and at > 8_000_000 else 0.05):
            deaths.append((stay, "I60", "19700801" if rng.random() < 0.1 else "19700101"))
    tables = frames(spark, {"sir_basdata": stays, "sir_saps3": [s for s in scores if s[0] % 10], "dors": deaths})
    reg = Registry(**tables)
    found = {r[0]: (r[1], r[2], round(r[3], 6), round(r[4], 6), r[5]) for r in centres.unit_mortality_chart(reg, block=block).collect()}
    assert found == plain_chart(reg)
    assert {"worse", None} <= {row[4] for row in found.values()}


def test_ends_of_a_block_hold_for_every_start():
    rng = random.Random(5)
    for _ in range(200):
        changes = [rng.choice([0.6, -0.1, -0.4, 1.7]) for _ in range(rng.randrange(1, 30))]
        ends = centres.last_sums(changes)
        assert ends[-1][0] == centres.ALARM and ends == sorted(ends)
        for start in (0.0, 0.013, 0.77, 2.0191, 4.4931):
            below, moved, value = next(end for end in ends if start < end[0])
            *_, last = centres.running_sums(changes, start)
            assert (start + value if moved else value) == pytest.approx(0.0 if last >= centres.ALARM else last)


def test_chart_covers_every_scored_stay(spark, small):
    reg = read_registry(spark, small)
    scored = reg.sir_basdata.join(reg.sir_saps3.where("SAPS3_Score >= 0"), "VtfId_LopNr").count()
    assert jobs.unit_mortality_chart(spark, small).count() == scored
