"""Table transforms for preparing enrollment, projecting cost and exercising validation at scale.

Random choices are seeded hashes of row keys (``seeded_unit``), so a transform gives the same
rows on every run and under any partitioning. Fixed-size picks rank only the few rows around the cutoff.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.functions.exprs import month_ordinal, ordinal_label, seeded_unit
from claimscope.functions.frames import merge_rows, with_totals
from claimscope.operators.cleaning import enrolled_claims
from claimscope.params import DEFAULT, Params
from claimscope.sources.schemas import MONEY

DRAW_BINS = 1 << 16

# Line of business of each payer type.
LINE_OF_BUSINESS = {"Commercial": "Commercial", "Medicaid": "Medicaid", "Medicare": "Medicare Advantage"}

# Member cost-share rate by line of business.
COST_SHARE_RATES = {"Commercial": Decimal("0.18"), "Medicaid": Decimal("0.01"), "Medicare Advantage": Decimal("0.08")}

# Field-fault rates per claims row.
FIELD_FAULT_RATES = {
    "negate_amounts": 0.002,
    "overpay": 0.003,
    "null_category": 0.0025,
    "null_provider": 0.002,
    "early_date": 0.001,
}

# Row-fault rates per claims row.
ROW_FAULT_RATES = {"orphans": 0.0015, "duplicates": 0.004}


def _lookup(mapping: dict[str, object], key: Column, value_type: T.DataType | None = None) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v) if value_type is None else F.lit(v).cast(value_type)]
    return F.try_element_at(F.create_map(*pairs), key)


def coverage_spans(enrollment: DataFrame) -> DataFrame:
    """Per member: first and last enrolled month and, when exactly one month inside is missing,
    that gap month (found as the span's month-sum minus the enrolled month-sum)."""
    months = enrollment.select("member_id", month_ordinal("enrollment_month").alias("m")).where(
        F.col("m").isNotNull()
    ).distinct()
    s = months.groupBy("member_id").agg(
        F.min("m").alias("start"), F.max("m").alias("end"), F.count(F.lit(1)).alias("n"), F.sum("m").alias("total")
    )
    span = F.col("end") - F.col("start") + 1
    expected = (F.col("start") + F.col("end")) * span / 2
    return s.select(
        "member_id", "start", "end",
        F.when(span - F.col("n") == 1, (expected - F.col("total")).cast("int")).alias("gap"),
    )


def expand_coverage(spans: DataFrame) -> DataFrame:
    """One row per member and covered month from ``start`` to ``end`` (month ordinals), except
    ``gap``. A span with start after end gives no rows."""
    m = F.explode(F.sequence(F.col("start"), F.col("end"))).alias("m")
    rows = spans.where(F.col("start") <= F.col("end")).select("member_id", "gap", m)
    rows = rows.where(F.col("gap").isNull() | (F.col("m") != F.col("gap")))
    return rows.select(
        "member_id", ordinal_label("m").alias("enrollment_month"), F.floor(F.col("m") / 12).cast("int").alias("year")
    )


def enrich_members(enrollment: DataFrame, payer: DataFrame, provider_org: DataFrame) -> DataFrame:
    """Line of business (from payer type), region, base PMPM and trend rates on enrollment rows."""
    p = payer.select("payer_id", "payer_type", "base_pmpm", "annual_trend")
    o = provider_org.select("provider_org_id", F.col("region").alias("org_region"), "org_trend_adj")
    e = enrollment.select("member_id", "enrollment_month", "payer_id", "provider_org_id")
    out = e.join(p, "payer_id", "left").join(o, "provider_org_id", "left")
    return out.select(
        "member_id", "enrollment_month", "payer_id", "provider_org_id",
        _lookup(LINE_OF_BUSINESS, F.col("payer_type")).alias("line_of_business"),
        F.col("org_region").alias("region"), "base_pmpm", "annual_trend", "org_trend_adj",
    )


def expected_cost(
    enrollment: DataFrame, payer: DataFrame, provider_org: DataFrame, service_category: DataFrame,
    params: Params = DEFAULT,
) -> DataFrame:
    """Expected claims and allowed dollars per payer, provider, year and category.

    With g = payer trend + provider adjustment and i = year - first year, per category
    (normalized share s, mean price m, extra trend e, e_bar the s*m-weighted mean of e):
    claims per member-month = s * base_pmpm / sum(s*m) * (1 + g/2)^i and
    price = m * (1 + g/2)^i * (1 + e - e_bar)^i.
    """
    cells = enrollment.where(
        F.col("payer_id").isNotNull() & F.col("provider_org_id").isNotNull() & F.col("year").isNotNull()
    ).groupBy("payer_id", "provider_org_id", "year").agg(F.count(F.lit(1)).alias("member_months"))
    cells = cells.join(payer.select("payer_id", "base_pmpm", "annual_trend"), "payer_id").join(
        provider_org.select("provider_org_id", "org_trend_adj"), "provider_org_id"
    )
    sc = service_category.select("service_category", "share", "mean_allowed", "extra_trend")
    norm = sc.agg(F.sum("share").alias("share_total"))
    sc = with_totals(sc, norm).withColumn("s", F.col("share") / F.col("share_total"))
    weights = sc.agg(
        F.sum(F.col("s") * F.col("mean_allowed")).alias("sm"),
        F.sum(F.col("s") * F.col("mean_allowed") * F.col("extra_trend")).alias("sme"),
    )
    cats = with_totals(sc, weights).select(
        "service_category", "s", "mean_allowed", "extra_trend", "sm", (F.col("sme") / F.col("sm")).alias("e_bar")
    ).agg(F.collect_list(F.struct("service_category", "s", "mean_allowed", "extra_trend", "sm", "e_bar")).alias("c"))
    grid = with_totals(cells, cats).select("*", F.explode("c").alias("k")).drop("c")
    g = F.col("annual_trend") + F.col("org_trend_adj")
    i = (F.col("year") - F.lit(params.first_year)).cast("double")
    step = F.pow(F.lit(1.0) + g / 2, i)
    per_mm = F.col("k.s") * F.col("base_pmpm") / F.col("k.sm") * step
    price = F.col("k.mean_allowed") * step * F.pow(F.lit(1.0) + F.col("k.extra_trend") - F.col("k.e_bar"), i)
    out = grid.select(
        "payer_id", "provider_org_id", "year", F.col("k.service_category").alias("service_category"),
        "member_months", per_mm.alias("claims_per_mm"), price.alias("price"),
    )
    return out.withColumn("expected_claims", F.col("claims_per_mm") * F.col("member_months")).withColumn(
        "expected_allowed", F.col("expected_claims") * F.col("price")
    )


def split_cost_share(
    claims: DataFrame, rates: dict[str, Decimal] | None = None, cap: Decimal | None = None
) -> DataFrame:
    """Member share = allowed x line-of-business rate (clipped to 0..0.6, half-even cents, optional
    dollar cap); paid = allowed - share. Denied claims pay 0 and the member owes all."""
    rates = rates or COST_SHARE_RATES
    rate = _lookup({k: min(max(v, Decimal(0)), Decimal("0.6")) for k, v in rates.items()},
                   F.col("line_of_business"), T.DecimalType(5, 4))
    allowed = F.col("allowed_amount")
    share = F.bround(allowed * rate, 2)
    if cap is not None:
        share = F.least(share, F.lit(Decimal(cap)))
    denied = F.col("claim_status") == "Denied"
    known = allowed.isNotNull() & rate.isNotNull()
    member = F.when(~known, F.lit(None)).when(denied, allowed).otherwise(share).cast(MONEY)
    paid = F.when(~known, F.lit(None)).when(denied, F.lit(Decimal(0))).otherwise(allowed - share).cast(MONEY)
    return claims.withColumn("member_cost_share", member).withColumn("paid_amount", paid)


def high_cost_members(claims: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Distinct members with a claims row above the threshold."""
    return claims.where(F.col("allowed_amount") > F.lit(Decimal(params.truncation))).select("member_id").distinct()


def pick_members(members: DataFrame, how_many: Column, seed: int, salt: str) -> DataFrame:
    """Exactly ``how_many`` members (a one-row expression over ``members``), chosen by seeded hash.

    The draws are counted in ``DRAW_BINS`` even bins. Bins below the cutoff are taken whole; only the
    members of the bin that it falls in are ranked.
    """
    drawn = members.select("member_id").distinct().withColumn("u", seeded_unit("member_id", seed, salt))
    drawn = drawn.withColumn("bin", F.floor(F.col("u") * DRAW_BINS))
    upto = F.sum("n").over(Window.orderBy("bin"))  # at most DRAW_BINS rows
    bins = drawn.groupBy("bin").agg(F.count(F.lit(1)).alias("n")).select("bin", (upto - F.col("n")).alias("before"), upto.alias("upto"))
    bins = with_totals(bins, drawn.agg(how_many.alias("k"))).where("before < k")
    met = drawn.join(F.broadcast(bins), "bin")
    place = F.col("before") + F.row_number().over(Window.partitionBy("bin").orderBy("u", "member_id"))
    cutoff = met.where("upto > k").withColumn("place", place).where("place <= k")
    return met.where("upto <= k").select("member_id").unionByName(cutoff.select("member_id"))


def sample_cohort(enrollment: DataFrame, fraction: float = 0.02, seed: int = 7) -> DataFrame:
    """``max(1, floor(n x fraction))`` distinct members, each with one of their enrolled months."""
    n = F.count(F.lit(1))
    chosen = pick_members(enrollment, F.greatest(F.lit(1), F.floor(n * F.lit(fraction))), seed, "cohort")
    months = enrollment.join(chosen, "member_id", "left_semi").select(
        "member_id", "enrollment_month",
        seeded_unit(F.concat_ws("|", "member_id", "enrollment_month"), seed, "month").alias("u"),
    )
    first = months.groupBy("member_id").agg(F.min(F.struct("u", "enrollment_month")).alias("f"))
    return first.select("member_id", F.col("f.enrollment_month").alias("enrollment_month"))


def reattribute_members(
    claims: DataFrame, enrollment: DataFrame, provider_org: DataFrame, target: str = "ORG0042", share: float = 0.45,
    params: Params = DEFAULT, seed: int = 11,
) -> tuple[DataFrame, DataFrame]:
    """Move ``floor(n x share)`` of the high-cost members to ``target`` and its region, in both facts.

    No change when ``share`` is 0 or the target is not in the provider lookup.
    """
    region = provider_org.where(F.col("provider_org_id") == target).select(F.col("region").alias("_to_region"))
    cohort = high_cost_members(claims, params)
    moved = pick_members(cohort, F.floor(F.count(F.lit(1)) * F.lit(share)), seed, "reattribute")
    target_region = region.agg(F.min("_to_region").alias("_to_region"))
    moved = with_totals(moved, target_region).where(F.col("_to_region").isNotNull()).withColumn("_moved", F.lit(True))

    def apply(df: DataFrame) -> DataFrame:
        j = df.join(moved, "member_id", "left")
        hit = F.coalesce(F.col("_moved"), F.lit(False))
        return j.withColumn("provider_org_id", F.when(hit, F.lit(target)).otherwise(F.col("provider_org_id"))).withColumn(
            "region", F.when(hit, F.col("_to_region")).otherwise(F.col("region"))
        ).select(df.columns)

    return apply(claims), apply(enrollment)


def inject_field_faults(
    claims: DataFrame, rates: dict[str, float] | None = None, seed: int = 3, params: Params = DEFAULT
) -> DataFrame:
    """Plant field defects at set rates, each picked by its own seeded draw on ``claim_id``:
    negated amounts, paid = 1.25 x |allowed|, null category, null provider, and a service date of
    15 June two years before the first measured year."""
    r = {**FIELD_FAULT_RATES, **(rates or {})}

    def hit(name: str) -> Column:
        return seeded_unit("claim_id", seed, name) < F.lit(r[name])

    allowed, paid = F.col("allowed_amount"), F.col("paid_amount")
    neg = hit("negate_amounts")
    allowed2 = F.when(neg, -allowed).otherwise(allowed)
    paid2 = F.when(neg, -paid).otherwise(paid)
    paid3 = F.when(hit("overpay"), F.bround(F.abs(allowed2) * F.lit(Decimal("1.25")), 2)).otherwise(paid2).cast(MONEY)
    early = F.make_date(F.lit(params.first_year - 2), F.lit(6), F.lit(15))
    return (
        claims.withColumn("allowed_amount", allowed2.cast(MONEY))
        .withColumn("paid_amount", paid3)
        .withColumn("service_category", F.when(hit("null_category"), F.lit(None)).otherwise(F.col("service_category")))
        .withColumn("provider_org_id", F.when(hit("null_provider"), F.lit(None)).otherwise(F.col("provider_org_id")))
        .withColumn("service_date", F.when(hit("early_date"), early).otherwise(F.col("service_date")))
    )


def inject_row_faults(
    claims: DataFrame, enrollment: DataFrame, rates: dict[str, float] | None = None, seed: int = 5
) -> DataFrame:
    """Append orphan copies (new claim id, unknown member) and then exact duplicates.

    New ids are the largest existing id followed by ``~`` and the original id, so they are longer
    than and sort after every existing id: none can already exist. One orphan copy is made per
    picked claim id (its first copy), so orphans never duplicate each other. Duplicates are drawn from
    enrolled members' rows alone, so that they add no orphans, at a rate that makes up for the others.
    """
    r = {**ROW_FAULT_RATES, **(rates or {})}
    top = merge_rows(claims.agg(F.max("claim_id").alias("_max_claim")),
                     enrollment.agg(F.max("member_id").alias("_max_member")))
    picked = claims.where(seeded_unit("claim_id", seed, "orphans") < F.lit(r["orphans"]))
    first = picked.groupBy("claim_id").agg(F.min(F.struct(*[c for c in claims.columns if c != "claim_id"])).alias("f"))
    first = first.select("claim_id", "f.*").select(claims.columns)
    orphans = with_totals(first, top).withColumn(
        "member_id", F.concat(F.coalesce("_max_member", F.lit("")), F.lit("~"), F.col("member_id"))
    ).withColumn("claim_id", F.concat(F.col("_max_claim"), F.lit("~"), F.col("claim_id"))).select(claims.columns)
    enrolled = enrolled_claims(claims, enrollment)
    share = merge_rows(claims.agg(F.count(F.lit(1)).alias("_rows")), enrolled.agg(F.count(F.lit(1)).alias("_enrolled")))
    draw = seeded_unit("claim_id", seed, "duplicates") * F.col("_enrolled") / F.col("_rows")
    dupes = with_totals(enrolled, share).where(draw < F.lit(r["duplicates"])).select(claims.columns)
    return claims.unionByName(orphans).unionByName(dupes)


def thin_submission(
    claims: DataFrame, payer_id: str = "PAY007", year: int = 2023, keep: float = 0.55, seed: int = 13
) -> DataFrame:
    """Keep a seeded fraction of one payer-year's claims (copies of a claim go together)."""
    in_cell = F.coalesce((F.col("payer_id") == payer_id) & (F.year("service_date") == year), F.lit(False))
    return claims.where(~in_cell | (seeded_unit("claim_id", seed, "thin") < F.lit(keep)))
