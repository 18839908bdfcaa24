"""The stay-to-admission link equals a brute-force pairing on generated rows near the window edges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from neurocohort.operators.linkage import _with_candidate_days
from neurocohort.plans.study import CohortBuild
from neurocohort.sources.registry import registry_from_frames
from tests.helpers import frames


def test_links_equal_brute_force_pairs(spark):
    rnd = random.Random(17)
    par, stays = [], []
    for i in range(400):
        patient = rnd.randint(1, 12)
        day = 14700 + rnd.randint(-40, 40)
        site = rnd.choice(["11001", "11003", "51001"])
        par.append((patient, day, day + 1, site, 40, "1", f"M{i}", "S065", ""))
    for stay_id in range(60):
        patient = rnd.randint(1, 13)
        # ICU admission times at, just before and just after midnight, 14 and 15 days from admissions
        day = 14700 + rnd.randint(-30, 30)
        seconds = rnd.choice([0, 1, 43200, 86399])
        t = day * 86400 + seconds
        stays.append((stay_id, patient, t, t + 3600, rnd.choice(["S-CIVA", "S-NIVA", "IVA-X"]), None, 60, None, None))
    build = CohortBuild(registry_from_frames(frames(spark, {"par": par, "sir_basdata": stays})))
    adm = [(r.HADM_ID, r.LopNr, r.INDATUM, r.SJUKHUS) for r in build.admissions.collect()]
    want = set()
    for stay_id, patient, t, *_rest in stays:
        unit = _rest[1]
        if unit not in ("S-CIVA", "S-NIVA"):
            continue
        icu_day = t // 86400
        for hadm, lopnr, indatum, site in adm:
            if lopnr == patient and site in ("11001", "11003") and -14 <= indatum - icu_day <= 14:
                want.add((stay_id, hadm))
    got = {(r.VtfId_LopNr, r.HADM_ID) for r in build.links().collect()}
    assert got == want
    assert len(want) > 50


def test_a_stay_moves_at_most_twice_to_meet_its_admissions(spark):
    stays = spark.range(100).select("id", (F.col("id") * 86400).alias("InskrTidPunkt"))
    moved = _with_candidate_days(stays, 14, 14).groupBy("id").count()
    assert moved.count() == 100 and moved.agg(F.max("count")).first()[0] == 2
