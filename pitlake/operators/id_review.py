"""Reviews of the id crosswalk and the member list: matches that are probably wrong, and names that would give a better one."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.operators.identifiers import current_members
from pitlake.schemas import SPAN_END, SPAN_START

# Guards the rounding of products such as 0.7 * 10.
ROUNDING = 1e-9


def reduced_name(c: str) -> Column:
    """A name in lower case with letters and digits only, so that case, spaces and punctuation don't matter."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")


def reused_tickers(crosswalk: DataFrame, former: DataFrame, fallback: DataFrame) -> DataFrame:
    """Former members that took a registry id although the fallback list has another id or the page another name.

    Their ticker probably belongs to another company now, whose filings would be joined to the old prices.
    """
    known = fallback.groupBy("ticker").agg(F.min("cik").alias("fallback_cik"))
    rows = crosswalk.where("source = 'registry'").select("ticker", "cik", F.col("company_name").alias("registry_name"))
    rows = rows.join(former.select("ticker", F.col("company_name").alias("page_name")), "ticker").join(known, "ticker", "left")
    digits = lambda c: F.ltrim(F.col(c), F.lit("0"))
    differ = lambda a, b: F.coalesce(a != b, F.lit(False))
    flagged = rows.withColumns(
        {"id_differs": differ(digits("fallback_cik"), digits("cik")), "name_differs": differ(reduced_name("registry_name"), reduced_name("page_name"))}
    )
    return flagged.where("id_differs or name_differs").select("ticker", "cik", "registry_name", "page_name", "fallback_cik", "id_differs", "name_differs")


def membership_conflicts(constituents: DataFrame, intervals: DataFrame, start: _dt.date = SPAN_START, end: _dt.date = SPAN_END) -> DataFrame:
    """Current members whose listed joining date isn't the start of their present stay by the change log.

    Stays begin at the span's first day at the earliest, so older joining dates count as that day.
    """
    present = intervals.where(F.col("valid_to") == F.lit(end)).select("ticker", F.col("valid_from").alias("rebuilt_from"))
    listed = current_members(constituents).select("ticker", "date_added").where("date_added is not null")
    return listed.join(present, "ticker").where(F.greatest("date_added", F.lit(start)) != F.col("rebuilt_from"))


def similar_forms(left: DataFrame, right: DataFrame, minimum: float) -> DataFrame:
    """``(left_form, right_form, similarity)`` for all forms that share enough of their three-character runs.

    ``left`` and ``right`` have a column ``form``, each value once. Similarity is that of sets: common runs over all runs. Runs
    are put in order from rare to frequent. Two forms that are similar enough must share one of the first runs in this order, so
    only these are joined, and frequent ones such as those of company suffixes hardly ever are.
    """
    run = lambda i: F.substring(F.col("form"), i, F.lit(3))
    runs_of = lambda forms: forms.where(F.length("form") >= 3).select("form", F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("form") - 2), run))).alias("run"))
    found = runs_of(left).withColumn("side", F.lit("left")).union(runs_of(right).withColumn("side", F.lit("right")))
    frequency = found.groupBy("run").agg(F.count("*").alias("n"))
    ordered = found.join(frequency, "run").groupBy("side", "form").agg(F.sort_array(F.collect_list(F.struct("n", "run")))["run"].alias("runs"))
    needed = F.ceil(F.size("runs") * minimum - ROUNDING).cast("int")
    first = ordered.withColumn("first", F.slice("runs", F.lit(1), F.size("runs") - needed + 1))
    side = lambda name: first.where(F.col("side") == name).select("form", "runs", "first", F.explode("first").alias("run")).alias(name)
    size = lambda name: F.size(f"{name}.runs")
    # A pair meets at each common first run and is kept at one of them.
    once = F.col("left.run") == F.array_intersect("left.first", "right.first")[0]
    lengths = F.least(size("left"), size("right")) >= F.greatest(size("left"), size("right")) * minimum - ROUNDING
    pairs = side("left").join(side("right"), (F.col("left.run") == F.col("right.run")) & lengths & once)
    common = F.size(F.array_intersect("left.runs", "right.runs"))
    scored = pairs.select(F.col("left.form").alias("left_form"), F.col("right.form").alias("right_form"), (common / (size("left") + size("right") - common)).alias("similarity"))
    return scored.where(F.col("similarity") >= minimum)


def registry_name_matches(former: DataFrame, entries: DataFrame, crosswalk: DataFrame, minimum: float = 0.7) -> DataFrame:
    """The registry entry whose name is most like that of each former member, whatever its ticker.

    Finds ids of companies whose ticker left the registry or went to another company; ``crosswalk_cik`` is the id that the ticker
    gave. Ties go to the smallest id, then the smallest entry key. Members without a similar entry give no row.
    """
    former = former.select("ticker", "company_name", reduced_name("company_name").alias("form"))
    entry = F.struct("cik", "entry_key", F.col("company_name").alias("registry_name"))
    named = entries.groupBy(reduced_name("company_name").alias("form")).agg(F.min(entry).alias("entry"))
    pairs = similar_forms(former.select("form").distinct(), named.select("form"), minimum)
    ranked = pairs.join(named, F.col("right_form") == F.col("form")).select(F.col("left_form").alias("form"), F.struct((-F.col("similarity")).alias("rank"), "entry").alias("match"))
    best = ranked.groupBy("form").agg(F.min("match").alias("match"))
    ids = crosswalk.select("ticker", F.col("cik").alias("crosswalk_cik"))
    return former.join(best, "form").join(ids, "ticker", "left").select(
        "ticker", "company_name", "match.entry.cik", "match.entry.registry_name", (-F.col("match.rank")).alias("similarity"), "crosswalk_cik"
    )
