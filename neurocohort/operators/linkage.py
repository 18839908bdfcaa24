"""Linking ICU stays to hospital admissions and choosing one admission per stay.

The link is a band join: same patient, and the admission day within
``[-before, +after]`` days of the ICU admission day. The calendar is cut into
blocks as long as that window, so that each stay can only link to admissions
in two of them, and stays and admissions meet in an equi-join on
``(LopNr, block)``. A stay is therefore moved twice at most, however long the
window is, and a patient with very many admissions (such as a placeholder
patient number) is spread over many join keys instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurocohort.functions.dates import epoch_day
from neurocohort.operators.numbering import first_per_group
from neurocohort.operators.phenotypes import OTHER, link_priority
from neurocohort.session import materialize

LINK_COLUMNS = (
    "VtfId_LopNr", "HADM_ID", "LopNr", "InskrTidPunkt", "UtskrTidPunkt", "AvdNamn",
    "INDATUM", "UTDATUM", "MVO", "SJUKHUS",
)

_CANDIDATE_DAYS = "_nc_candidate_days"


def _with_candidate_days(stays: DataFrame, before: int, after: int) -> DataFrame:
    """Each stay once for every block of days that its window touches: one or two."""
    icu_day, length = epoch_day(F.col("InskrTidPunkt")), before + after + 1
    blocks = F.sequence(F.floor((icu_day - before) / length), F.floor((icu_day + after) / length))
    return stays.select("*", F.explode(blocks).alias(_CANDIDATE_DAYS))


def _in_window(stays: DataFrame, days: DataFrame, before: int, after: int) -> Column:
    """Whether a stay of :func:`_with_candidate_days` links to a row of ``days``."""
    icu_day, day = epoch_day(stays["InskrTidPunkt"]), days["INDATUM"]
    block = F.floor(day / (before + after + 1))
    return (stays["LopNr"] == days["LopNr"]) & (stays[_CANDIDATE_DAYS] == block) & (day - icu_day).between(-before, after)


def link_stays_to_days(stays: DataFrame, days: DataFrame, before: int = 14, after: int = 14) -> DataFrame:
    """Each stay with the rows of ``days`` in its window; ``days`` has one row per ``LopNr`` and ``INDATUM``.

    For counting links without forming every pair of a stay and an admission.
    """
    expanded = _with_candidate_days(stays.select("VtfId_LopNr", "LopNr", "InskrTidPunkt"), before, after)
    return expanded.join(days, _in_window(expanded, days, before, after)).select(days["*"], "VtfId_LopNr", "InskrTidPunkt")


def link_stays_to_admissions(
    stays: DataFrame,
    admissions: DataFrame,
    before: int = 14,
    after: int = 14,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every (stay, admission) pair of one patient with ``INDATUM - icu_day`` in ``[-before, after]``.

    ``icu_day`` is ``InskrTidPunkt div 86400``. Only the admission start
    counts. Stays without a partner are absent. ``carry`` names extra
    admission columns to keep on each pair.
    """
    expanded = _with_candidate_days(stays, before, after)
    adm_columns = ["HADM_ID", "LopNr", "INDATUM", "UTDATUM", "MVO", "SJUKHUS", *carry]
    adm = admissions.select(*dict.fromkeys(adm_columns))
    pairs = expanded.join(adm, _in_window(expanded, adm, before, after), "inner")
    ordered = [
        expanded["VtfId_LopNr"], adm["HADM_ID"], expanded["LopNr"], expanded["InskrTidPunkt"],
        expanded["UtskrTidPunkt"], expanded["AvdNamn"], adm["INDATUM"], adm["UTDATUM"],
        adm["MVO"], adm["SJUKHUS"],
    ]
    extra = [adm[c] for c in dict.fromkeys(carry) if c not in LINK_COLUMNS]
    return pairs.select(*ordered, *extra)


TIME_FIRST = "time_first"
PRIORITY_FIRST = "priority_first"


def classified_links(links: DataFrame) -> DataFrame:
    """Drop candidates whose admission belongs to no diagnosis group."""
    return links.where(F.col("DX_GROUP") != F.lit(OTHER))


def rank_links(stays: DataFrame, admissions: DataFrame, ranking: str = TIME_FIRST, before: int = 14, after: int = 14) -> DataFrame:
    """Link stays to classified ``admissions`` and number each stay's candidates 1..n as ``DX_ORDER``.

    ``time_first``: earliest admission day, then diagnosis priority.
    ``priority_first``: diagnosis priority, then earliest admission day.
    The admission id settles the rest.

    Admissions of one patient, day and priority follow one another in the
    candidates of every stay that meets them. They are numbered once, and a
    stay only adds up how many come before them. Pairs of a stay and an
    admission appear in the result alone: none is sorted, moved or stored,
    however many a patient with many stays and admissions has.
    """
    cell = ["LopNr", "INDATUM", "_nc_priority"]
    keyed = classified_links(admissions).withColumn("_nc_priority", link_priority(F.col("DX_GROUP")))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("HADM_ID")).cast("long")
    placed = materialize(keyed.withColumn("_nc_place", place), "placed_admissions")
    cells = placed.groupBy(*cell).agg(F.max("_nc_place").alias("_nc_size"))

    expanded = _with_candidate_days(stays, before, after)
    columns = ["VtfId_LopNr", "InskrTidPunkt", "UtskrTidPunkt", "AvdNamn"]
    met = expanded.join(cells, _in_window(expanded, cells, before, after)).select(*columns, cells["*"])
    order = [*(cell[1:] if ranking == TIME_FIRST else reversed(cell[1:])), "LopNr"]
    # A stay that is recorded several times meets each admission as often.
    repeated = Window.partitionBy("VtfId_LopNr", *order)
    copies, copy = F.count("*").over(repeated), F.row_number().over(repeated.orderBy(*columns[1:]))
    so_far = F.sum("_nc_size").over(Window.partitionBy("VtfId_LopNr").orderBy(*order))
    met = met.select(*columns, *cell, copies.alias("_nc_copies"), (so_far - copies * F.col("_nc_size") + copy).alias("_nc_first"))
    number = F.col("_nc_first") + F.col("_nc_copies") * (F.col("_nc_place") - 1)
    return placed.join(met, cell).select(
        *LINK_COLUMNS, F.col("Diagnos").alias("DIAGNOS"), F.col("Op").alias("OP"), "DX_GROUP", number.alias("DX_ORDER")
    )


def top_link(
    links: DataFrame,
    ranking: str = TIME_FIRST,
    tie_break: Sequence[str] = ("HADM_ID",),
    keys: Sequence[str] = ("VtfId_LopNr",),
    lead: Sequence[str] = (),
) -> DataFrame:
    """The best classified candidate per group of ``keys``, as one aggregate per group.

    With the default keys this is the ``DX_ORDER = 1`` candidate of each stay.
    ``lead`` puts columns before the candidate order: with ``keys=["LopNr"]``
    and ``lead=["InskrTidPunkt", "VtfId_LopNr"]`` the result is each patient's
    earliest stay that has a classified candidate, with that stay's best
    candidate, in a single aggregation.
    """
    keyed = classified_links(links).withColumn("_nc_priority", link_priority(F.col("DX_GROUP")))
    head = ["INDATUM", "_nc_priority"] if ranking == TIME_FIRST else ["_nc_priority", "INDATUM"]
    order = [*lead, *head, *tie_break]
    best = first_per_group(keyed, list(keys), order, carry=links.columns)
    return best.select(*links.columns, F.lit(1).cast("long").alias("DX_ORDER"))


def top_link_of_each_ranking(links: DataFrame) -> DataFrame:
    """(VtfId_LopNr, time_first, priority_first): the best classified candidate of each stay under both rankings.

    Each choice is a struct with ``HADM_ID`` and ``DX_GROUP``; one aggregate finds both.
    """
    keyed = classified_links(links).withColumn("_nc_priority", link_priority(F.col("DX_GROUP")))
    rest = ("HADM_ID", "DX_GROUP")
    return keyed.groupBy("VtfId_LopNr").agg(
        F.min(F.struct("INDATUM", "_nc_priority", *rest)).alias(TIME_FIRST),
        F.min(F.struct("_nc_priority", "INDATUM", *rest)).alias(PRIORITY_FIRST),
    )


def best_admission_per_day(admissions: DataFrame, tie_break: Sequence[str]) -> DataFrame:
    """Each patient's best classified admission per day: by diagnosis priority, then ``tie_break``.

    Both rankings order a stay's candidates of one day this way, so a stay
    that keeps one candidate needs no other. It then meets at most one
    admission for each day of the link window, however many a patient has.
    """
    keyed = classified_links(admissions).withColumn("_nc_priority", link_priority(F.col("DX_GROUP")))
    best = first_per_group(keyed, ["LopNr", "INDATUM"], ["_nc_priority", *tie_break], carry=admissions.columns)
    return best.select(*admissions.columns)


def membership_flags(
    df: DataFrame, child: DataFrame, key: str, flags: Mapping[str, Column]
) -> DataFrame:
    """Add one 0/1 column per named predicate: 1 when any child row of the key matches.

    The child table is first reduced to rows where some predicate holds, then
    aggregated to one row per key with a conditional ``max``; the left join to
    that per-key table can never multiply rows of ``df``.
    """
    any_hit = None
    for pred in flags.values():
        any_hit = pred if any_hit is None else (any_hit | pred)
    per_key = child.where(any_hit).groupBy(key).agg(
        *[F.max(F.when(pred, F.lit(1)).otherwise(F.lit(0))).alias(name) for name, pred in flags.items()]
    )
    joined = df.join(per_key, key, "left")
    return joined.select(
        *[joined[c] for c in df.columns],
        *[F.coalesce(F.col(name), F.lit(0)).alias(name) for name in flags],
    )
