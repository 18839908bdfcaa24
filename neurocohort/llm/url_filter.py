"""Accepting or rejecting web addresses by rules, and by language models where no rule fits.

Two character-level Markov models are counted, one over the urls that rules
allow and one over those that rules block. A url without a rule is judged by
the difference of its log-likelihoods under the two, per character, against a
cut calibrated on labelled urls that were held out of the counting.

The models have variable order: the probability of a character after up to
three others is smoothed with the one after fewer, down to a uniform one. Urls
are first mapped to an alphabet of ``len(ALPHABET)`` symbols, which bounds the
model at ``len(ALPHABET) ** 4`` strings however large the corpus is; that is
why the model may be broadcast. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurocohort.session import materialize

ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_?=&%:#~^"  # digits become 0, all else ~; ^ stands before the start
LONGEST = 4  # characters: one and the three before it
WEIGHT = 2.0  # how many observations the shorter context counts for
HELD_OUT = 5  # one labelled url in so many is kept for calibration
BINS_PER_NAT = 50  # resolution of the calibrated cut
FAR = 1000  # bins beyond this number from zero are merged

Rule = tuple[str, str, str]  # verdict, host, path


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits: the host or a parent domain, and the start of the path."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [
        F.when(
            ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path),
            F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, rule_host, rule_path in longest_first
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _symbols(url: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(F.lower(url), "[0-9]", "0"), r"[^a-z0./\-_?=&%:#]", "~")
    return F.concat(F.lit("^" * (LONGEST - 1)), plain)


def _windows(urls: DataFrame) -> DataFrame:
    """A row for each character of each url: the string of it and the three before it."""
    return urls.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("symbols") - LONGEST + 1))).withColumn(
        "gram", F.col("symbols").substr(F.col("at"), F.lit(LONGEST))
    )


def character_models(urls: DataFrame) -> DataFrame:
    """(gram, accepted, rejected): how often each string of 1 to 4 symbols occurs in the urls of each verdict.

    ``urls`` has columns ``symbols`` and ``accept``. The empty string holds the totals.
    """
    grams = _windows(urls).groupBy("gram").agg(
        F.sum(F.col("accept").cast("long")).alias("accepted"), F.sum((~F.col("accept")).cast("long")).alias("rejected")
    )
    endings = F.explode(F.array(*[F.expr(f"right(gram, {n})") for n in range(LONGEST + 1)]))
    return grams.select(endings.alias("gram"), "accepted", "rejected").groupBy("gram").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
    )


def gram_scores(grams: DataFrame, models: DataFrame) -> DataFrame:
    """(gram, score): log-ratio of the last character's probability after the first three, accepted to rejected."""
    contexts = models.withColumn("context", F.expr("left(gram, length(gram) - 1)")).where("gram != ''")
    totals = contexts.groupBy("context").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    accepted = rejected = F.lit(1.0 / len(ALPHABET))
    found = grams
    for n in range(1, LONGEST + 1):
        seen = models.select(F.col("gram").alias(f"g{n}"), F.col("accepted").alias(f"a{n}"), F.col("rejected").alias(f"r{n}"))
        after = totals.select(F.col("context").alias(f"c{n}"), F.col("accepted").alias(f"ta{n}"), F.col("rejected").alias(f"tr{n}"))
        found = found.join(F.broadcast(seen), F.expr(f"right(gram, {n})") == F.col(f"g{n}"), "left")
        found = found.join(F.broadcast(after), F.expr(f"left(right(gram, {n}), {n - 1})") == F.col(f"c{n}"), "left")
        smooth = lambda count, total, lower: (F.coalesce(count, F.lit(0)) + WEIGHT * lower) / (F.coalesce(total, F.lit(0)) + WEIGHT)
        accepted = smooth(F.col(f"a{n}"), F.col(f"ta{n}"), accepted)
        rejected = smooth(F.col(f"r{n}"), F.col(f"tr{n}"), rejected)
    return found.select("gram", (F.log(accepted) - F.log(rejected)).alias("score"))


def url_scores(urls: DataFrame, models: DataFrame) -> DataFrame:
    """(url, score): log-likelihood of each different url as accepted less that as rejected, per character."""
    windows = _windows(urls.select("url", "symbols").distinct())
    scores = materialize(gram_scores(windows.select("gram").distinct(), models), "url-grams")
    scores = scores.withColumnRenamed("gram", "_gram")
    scored = windows.join(F.broadcast(scores), F.col("gram") == F.col("_gram"))
    return scored.groupBy("url").agg(F.avg("score").alias("score"))


def calibrated_cut(scored: DataFrame) -> float:
    """The cut with the best mean of both classes' accuracy; ``scored`` has columns ``score`` and ``accept``.

    Scores are counted in bins of 1/``BINS_PER_NAT``, so a table of bounded
    size reaches the driver. Without urls of both kinds the cut is 0.
    """
    bin_of = F.greatest(F.least(F.floor(F.col("score") * BINS_PER_NAT), F.lit(FAR)), F.lit(-FAR))
    bins = scored.groupBy(bin_of.alias("bin"), "accept").agg(F.count("*").alias("n")).collect()
    totals = {kind: sum(r["n"] for r in bins if r["accept"] == kind) for kind in (True, False)}
    if not all(totals.values()):
        return 0.0

    def right(cut: int) -> float:
        return sum(r["n"] / totals[r["accept"]] for r in bins if (r["bin"] >= cut) == r["accept"])

    cuts = range(min(r["bin"] for r in bins), max(r["bin"] for r in bins) + 2)
    best = max(map(right, cuts))
    equal = [cut for cut in cuts if right(cut) == best]
    return equal[len(equal) // 2] / BINS_PER_NAT


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) of every row.

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, or
    the models' where ``rule`` is null. A null url or one without ``://`` has
    an empty host and path; a null or empty url scores 0. Repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = (
        rows.where("found is not null")
        .select("url", _symbols(F.col("url")).alias("symbols"), (F.col("found.verdict") == "allow").alias("accept"))
        .distinct()
        .withColumn("held", F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(HELD_OUT)) == 0)
    )
    models = materialize(character_models(labelled.where("not held")), "url-models")
    open_urls = rows.where("found is null and url != ''").select("url", _symbols(F.col("url")).alias("symbols"))
    held = labelled.where("held")
    scores = materialize(url_scores(open_urls.unionByName(held.select("url", "symbols")), models), "url-scores")
    scores = scores.withColumnRenamed("url", "_url")
    cut = calibrated_cut(held.join(scores, F.col("url") == F.col("_url")).select("score", "accept"))
    judged = rows.join(scores, F.col("url") == F.col("_url"), "left")
    by_model = F.when(F.coalesce("score", F.lit(0.0)) >= cut, "allow").otherwise("block")
    return judged.select(
        "id", "host", "path", "found.rule", F.coalesce("found.verdict", by_model).alias("verdict"),
        F.when(F.col("found").isNull(), F.coalesce("score", F.lit(0.0))).alias("score"),
    )
