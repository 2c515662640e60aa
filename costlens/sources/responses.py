"""Saved responses of the cost-analytics API, one JSON document per row.

Documents are parsed with ``from_json`` against explicit schemas that
declare every leaf as text; numbers are converted afterwards with
``try_cast`` so '' or 'N/A' become NULL instead of failing the job.
Document order - generated_at, page, response_id, then array position - is
kept as columns so later steps can pick first or last entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.columns import parse_iso_utc

S = T.StringType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v, True) for k, v in fields.items()])


SP_UTILIZATION_DOC = _struct(
    SavingsPlansUtilizationsByTime=T.ArrayType(_struct(
        Utilization=_struct(TotalCommitment=S, UsedCommitment=S, UnusedCommitment=S,
                            UtilizationPercentage=S))))

SP_DETAIL = _struct(
    AccountId=S, HourlyCommitmentToPurchase=S, EstimatedSavingsAmount=S,
    EstimatedSavingsPercentage=S, SavingsPlansDetails=_struct(InstanceFamily=S))

SP_RECOMMENDATION_DOC = _struct(
    SavingsPlansPurchaseRecommendation=_struct(
        SavingsPlansPurchaseRecommendationDetails=T.ArrayType(SP_DETAIL)))

RI_DETAIL = _struct(
    AccountId=S,
    InstanceDetails=_struct(
        ElastiCacheInstanceDetails=_struct(NodeType=S, ProductDescription=S),
        RDSInstanceDetails=_struct(InstanceType=S, DatabaseEngine=S)),
    AverageUtilization=S, RecommendedNumberOfInstancesToPurchase=S,
    RecommendedNormalizedUnitsToPurchase=S, EstimatedMonthlySavingsAmount=S,
    EstimatedBreakEvenInMonths=S)

RI_RECOMMENDATION_DOC = _struct(
    Metadata=_struct(GenerationTimestamp=S),
    Recommendations=T.ArrayType(_struct(
        TermInYears=S, PaymentOption=S, RecommendationDetails=T.ArrayType(RI_DETAIL))))

SAVINGS_PLAN_DOC = _struct(
    savingsPlans=T.ArrayType(_struct(
        savingsPlanArn=S, commitment=S, state=S, start=S, end=S, savingsPlanType=S,
        paymentOption=S, ec2InstanceFamily=S)))


def number(c: Column) -> Column:
    """Text to double; text that is not a number gives NULL."""
    return F.trim(c).try_cast("double")


def _doc(schema: T.StructType) -> Column:
    return F.from_json(F.col("body"), schema)


def sp_utilization_totals(responses: DataFrame) -> DataFrame:
    """account_id, period_start, requested_at, response_id and ``total`` = the
    first period's TotalCommitment as a double (NULL when unusable)."""
    doc = _doc(SP_UTILIZATION_DOC)
    first = F.get(doc["SavingsPlansUtilizationsByTime"], 0)
    return responses.select(
        "response_id", "account_id", "period_start", "requested_at",
        number(first["Utilization"]["TotalCommitment"]).alias("total"))


def sp_recommendation_details(responses: DataFrame) -> DataFrame:
    """One typed row per Savings Plan recommendation detail at the nested
    details path; details elsewhere are not read."""
    doc = _doc(SP_RECOMMENDATION_DOC)
    details = doc["SavingsPlansPurchaseRecommendation"]["SavingsPlansPurchaseRecommendationDetails"]
    exploded = responses.select(
        "response_id", "recommendation_type", "generated_at", "page",
        F.posexplode(details).alias("detail_index", "d"))
    d = F.col("d")
    return exploded.select(
        "response_id", "recommendation_type", "generated_at", "page",
        F.col("detail_index").cast("int").alias("detail_index"),
        d["AccountId"].alias("account_id"),
        d["SavingsPlansDetails"]["InstanceFamily"].alias("instance_family"),
        number(d["HourlyCommitmentToPurchase"]).alias("hourly_commitment"),
        number(d["EstimatedSavingsAmount"]).alias("savings_amount"),
        number(d["EstimatedSavingsPercentage"]).alias("savings_pct"))


def _ri_detail_columns(d: Column) -> list[Column]:
    cache = d["InstanceDetails"]["ElastiCacheInstanceDetails"]
    rds = d["InstanceDetails"]["RDSInstanceDetails"]
    return [
        d["AccountId"].alias("account_id"),
        F.coalesce(cache["NodeType"], rds["InstanceType"]).alias("instance_type"),
        F.coalesce(cache["ProductDescription"], rds["DatabaseEngine"]).alias("engine"),
        number(d["AverageUtilization"]).alias("average_utilization"),
        number(d["RecommendedNumberOfInstancesToPurchase"]).alias("quantity"),
        number(d["RecommendedNormalizedUnitsToPurchase"]).alias("normalized_units"),
        number(d["EstimatedMonthlySavingsAmount"]).alias("monthly_savings"),
        number(d["EstimatedBreakEvenInMonths"]).alias("break_even_months"),
    ]


def ri_recommendation_details(responses: DataFrame) -> DataFrame:
    """One typed row per detail of each document's first recommendation."""
    doc = _doc(RI_RECOMMENDATION_DOC)
    first = F.get(doc["Recommendations"], 0)
    exploded = responses.select(
        "response_id", "service", "page", "generated_at",
        doc["Metadata"]["GenerationTimestamp"].alias("generation_timestamp"),
        F.posexplode(first["RecommendationDetails"]).alias("detail_index", "d"))
    return exploded.select(
        "response_id", "service", "page",
        F.col("detail_index").cast("int").alias("detail_index"),
        F.col("generation_timestamp").alias("generated_at"),
        *_ri_detail_columns(F.col("d")),
        F.col("generated_at").alias("response_generated_at"))


def ri_recommendation_all_terms(responses: DataFrame) -> DataFrame:
    """One typed row per detail of every recommendation (all terms)."""
    doc = _doc(RI_RECOMMENDATION_DOC)
    recs = responses.select(
        "response_id", "service",
        F.posexplode(doc["Recommendations"]).alias("recommendation_index", "r"))
    details = recs.select(
        "response_id", "service", "recommendation_index",
        F.col("r")["TermInYears"].alias("term"), F.col("r")["PaymentOption"].alias("payment"),
        F.posexplode(F.col("r")["RecommendationDetails"]).alias("detail_index", "d"))
    return details.select(
        "response_id", "service",
        F.col("recommendation_index").cast("int").alias("recommendation_index"),
        F.col("detail_index").cast("int").alias("detail_index"),
        "term", "payment", *_ri_detail_columns(F.col("d")))


def _listed_plans(responses: DataFrame, *more: str) -> DataFrame:
    """One typed row per plan of each saved listing page, with the response columns ``more``."""
    doc = _doc(SAVINGS_PLAN_DOC)
    exploded = responses.select(
        "response_id", *more, F.posexplode(doc["savingsPlans"]).alias("plan_index", "p"))
    p = F.col("p")
    return exploded.select(
        "response_id", *more, F.col("plan_index").cast("int").alias("plan_index"),
        p["savingsPlanArn"].alias("arn"),
        F.regexp_extract(p["savingsPlanArn"], r"::(.*?):savingsplan/", 1).alias("_acct"),
        number(p["commitment"]).alias("commitment"),
        p["state"].alias("state"), p["savingsPlanType"].alias("plan_type"),
        p["paymentOption"].alias("payment_option"),
        parse_iso_utc(p["start"]).alias("start_time"),
        parse_iso_utc(p["end"]).alias("end_time"),
        F.nullif(p["ec2InstanceFamily"], F.lit("")).alias("instance_family"),
    ).select("response_id", *more, "plan_index", "arn",
             F.when(F.col("arn").contains(":savingsplan/") & F.col("arn").contains("::"),
                    F.col("_acct")).alias("account_id"),
             "commitment", "state", "plan_type", "payment_option", "start_time", "end_time", "instance_family")


def savings_plan_listing(responses: DataFrame) -> DataFrame:
    """One typed row per plan of each saved listing page."""
    return _listed_plans(responses).drop("instance_family")


def latest_plans(responses: DataFrame) -> DataFrame:
    """The last saved entry of each Savings Plan, with its instance family (NULL for plans of any family)."""
    order = ["fetched_at", "response_id", "plan_index"]
    entries = _listed_plans(responses, "fetched_at").filter("arn IS NOT NULL")
    last = F.max_by(F.struct(*[c for c in entries.columns if c != "arn"]), F.struct(*order))
    return entries.groupBy("arn").agg(last.alias("_last")).select("arn", "_last.*").drop(*order)


def sp_commitment_by_account(listing: DataFrame) -> DataFrame:
    """Active hourly commitment per owning account; each ARN counts once
    with its largest non-NULL commitment."""
    per_arn = (listing.filter(F.col("state") == "active")
               .groupBy("arn").agg(F.min("account_id").alias("account_id"),
                                   F.max("commitment").alias("commitment")))
    return per_arn.groupBy("account_id").agg(
        F.countDistinct("arn").alias("plans"),
        F.sum("commitment").alias("total_hourly_commitment"))


# Paths each reader needs; a response without its path is unusable.
def _array_len(body: Column, path: str) -> Column:
    return F.json_array_length(F.get_json_object(body, path))


def _missing_path(table: str) -> Column:
    body = F.col("body")
    if table == "sp_utilization_responses":
        return F.get_json_object(
            body, "$.SavingsPlansUtilizationsByTime[0].Utilization.TotalCommitment").isNull()
    if table == "sp_recommendation_responses":
        return _array_len(
            body,
            "$.SavingsPlansPurchaseRecommendation.SavingsPlansPurchaseRecommendationDetails").isNull()
    if table == "ri_recommendation_responses":
        return F.coalesce(_array_len(body, "$.Recommendations"), F.lit(0)) == 0
    if table == "savings_plan_responses":
        return _array_len(body, "$.savingsPlans").isNull()
    raise ValueError(f"unknown response table {table}")


def response_quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """Unusable responses across the response tables: source_table,
    response_id and the first reason (null_body, bad_json, missing_path)."""
    out = None
    for name, df in tables.items():
        body = F.col("body")
        reason = (F.when(body.isNull(), "null_body")
                  .when(F.json_object_keys(body).isNull() | ~body.rlike(r"\}\s*$"), "bad_json")
                  .when(_missing_path(name), "missing_path"))
        part = df.select(F.lit(name).alias("source_table"), "response_id",
                         reason.alias("reason")).filter(F.col("reason").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out
