"""Reports over the claim history: labels, features, enrichment and error profiles.

Every report starts from the current lines (latest loaded version per claim line) unless
it says otherwise, and only reads the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.functions.columns import age_group as age_band
from claimrisk.functions.columns import error_label as error_expr
from claimrisk.functions.columns import finite_sum, overpaid_sum, ratio, share, woe
from claimrisk.operators.binning import monotonic_bins
from claimrisk.operators.current import current_lines, labelled
from claimrisk.operators.enrich import CODE_MAPS, MAPS_BY_NAME, enrich_for_training, lookup
from claimrisk.operators.woe import encode, fit_woe, information_value
from claimrisk.sources.tables import read_feed, read_history, read_maps, read_table

ENRICHED_COLUMNS = ("hc_claim_id", "seq", "lob", "age_group", "icd_map", "cpt_map", "drg_map", "tos_map", "pos_map")
_CLAIM_CODES = tuple(m.claim_code for m in CODE_MAPS)


def error_labels(history: DataFrame) -> DataFrame:
    """Every distinct loaded version of a claim line with its payment-error label."""
    return (
        history.select("hc_claim_id", "seq", "lob", "loaded_at", "adj_int_amt")
        .distinct()
        .withColumn("error", error_expr("adj_int_amt"))
    )


def age_groups(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Every distinct member age in history or feed (null once) with its age band."""
    ages = history.select("mem_age").union(feed.select("mem_age")).distinct()
    return ages.withColumn("age_group", age_band("mem_age"))


def select_features(history: DataFrame) -> DataFrame:
    """Current lines projected to key, raw model features and label."""
    raw = [f for f in config.RAW_FEATURES if f != "age_group"]
    lines = labelled(current_lines(history, [*raw, "mem_age", "revenue_code", "adj_int_amt"]))
    return lines.select(
        "hc_claim_id",
        "seq",
        "lob",
        "placeofservice",
        age_band("mem_age").alias("age_group"),
        *[f for f in raw if f != "placeofservice"],
        "revenue_code",
        "error",
    )


def enrich_one(history: DataFrame, map_df: DataFrame, map_name: str) -> DataFrame:
    """Current lines with one map's description; every matching map row gives its own line."""
    spec = MAPS_BY_NAME[map_name]
    lines = current_lines(history, [spec.claim_code])
    carry = spec.carried_in_scoring
    out = lookup(lines, map_df, spec, carry=carry)
    return out.select("hc_claim_id", "seq", "lob", spec.claim_code, spec.output, *carry)


def enriched_lines(
    history: DataFrame, maps: dict[str, DataFrame], extra: tuple[str, ...] = (), map_sizes: dict[str, int] | None = None
) -> DataFrame:
    """Current lines, labelled, with age band and all five descriptions (repeated map rows multiply)."""
    raw = [f for f in config.RAW_FEATURES if f != "age_group"]
    lines = labelled(current_lines(history, [*raw, "mem_age", "adj_int_amt", *_CLAIM_CODES, *extra]))
    return enrich_for_training(lines, maps, map_sizes)


def enrich_claims(history: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Current lines with age band and all five map descriptions, as preparation does."""
    return enriched_lines(history, maps).select(*ENRICHED_COLUMNS)


def woe_table(history: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Weight-of-evidence statistics of the fifteen features per LOB."""
    return fit_woe(enriched_lines(history, maps))


def woe_encode(history: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Enriched lines with each feature replaced by its fitted weight of evidence."""
    lines = enriched_lines(history, maps).checkpoint(eager=True)
    stats = fit_woe(lines).checkpoint(eager=True)
    enc = encode(lines, stats, fields=["woe"])
    return enc.select("hc_claim_id", "seq", "lob", "error", *[f"{f}_woe" for f in config.FEATURES])


def revenue_code_bins(history: DataFrame) -> DataFrame:
    """Monotonic quantile bins of revenue code per LOB."""
    lines = labelled(current_lines(history, ["revenue_code", "adj_int_amt"]))
    return monotonic_bins(lines, "revenue_code")


def lob_summary(history: DataFrame) -> DataFrame:
    """Per LOB: loaded rows, current lines, claims, errors, error rate, paid and overpaid amounts."""
    loaded = history.groupBy("lob").agg(F.count(F.lit(1)).alias("loaded_rows"))
    lines = labelled(current_lines(history, ["adj_int_amt", "paid_amt"]))
    cur = lines.groupBy("lob").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("hc_claim_id").alias("claims"),
        F.sum("error").cast("long").alias("errors"),
        finite_sum("paid_amt").alias("paid_amount"),
        overpaid_sum().alias("overpaid_amount"),
    )
    return loaded.join(cur, "lob", "left").select(
        "lob",
        F.col("loaded_rows").cast("long"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        ratio("errors", "lines").alias("error_rate"),
        F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"),
        F.coalesce("overpaid_amount", F.lit(0.0)).alias("overpaid_amount"),
    )


def error_profile(history: DataFrame, column: str) -> DataFrame:
    """Per LOB and value of ``column`` (null is one group): lines, errors, rate, overpaid, WOE.

    The per-value aggregate is combined map-side, so a value holding a tenth of all lines is
    counted in full without ever moving as raw rows.
    """
    lines = labelled(current_lines(history, [column, "adj_int_amt"]))
    per = lines.groupBy("lob", column).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("error").cast("long").alias("errors"),
        overpaid_sum().alias("overpaid_amount"),
    )
    totals = per.groupBy("lob").agg(F.sum("errors").alias("_E"), F.sum(F.col("lines") - F.col("errors")).alias("_N"))
    out = per.join(totals, "lob")
    return out.select(
        "lob",
        column,
        "lines",
        "errors",
        ratio("errors", "lines").alias("error_rate"),
        "overpaid_amount",
        woe(share("errors", "_E"), share(F.col("lines") - F.col("errors"), "_N")).alias("woe"),
    )


def monthly_error_trend(history: DataFrame) -> DataFrame:
    """Per LOB and month of service: lines, errors, error rate and overpaid amount."""
    lines = labelled(current_lines(history, ["service_date", "adj_int_amt"]))
    per = lines.groupBy("lob", F.trunc("service_date", "month").alias("service_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("error").cast("long").alias("errors"),
        overpaid_sum().alias("overpaid_amount"),
    )
    return per.select("lob", "service_month", "lines", "errors", ratio("errors", "lines").alias("error_rate"), "overpaid_amount")


def overpayment_by_service_type(history: DataFrame, tos_map: DataFrame) -> DataFrame:
    """Per LOB and service type: lines, errors, overpaid amount and its share of the LOB's total.

    A line takes the smallest description among the map rows of its code, so lines are
    never multiplied.
    """
    lines = labelled(current_lines(history, ["tos", "adj_int_amt"]))
    one_per_code = tos_map.groupBy("tos").agg(F.min("tos_desc").alias("tos_desc"))
    typed = lookup(lines, one_per_code, MAPS_BY_NAME["tos"]).withColumnRenamed("tos_map", "service_type")
    per = typed.groupBy("lob", "service_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("error").cast("long").alias("errors"),
        overpaid_sum().alias("overpaid_amount"),
    )
    totals = per.groupBy("lob").agg(F.sum("overpaid_amount").alias("_total"))
    return per.join(totals, "lob").select(
        "lob", "service_type", "lines", "errors", "overpaid_amount", ratio("overpaid_amount", "_total").alias("overpaid_share")
    )


def claim_error_rollup(history: DataFrame) -> DataFrame:
    """Current lines rolled up to whole claims."""
    lines = labelled(current_lines(history, ["adj_int_amt", "paid_amt", "service_date"]))
    return lines.groupBy("hc_claim_id", "lob").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("error").cast("long").alias("error_lines"),
        (F.sum("error") > 0).alias("any_error"),
        overpaid_sum().alias("overpaid_amount"),
        finite_sum("paid_amt").alias("paid_amount"),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
    )


def duplicate_history_lines(history: DataFrame) -> DataFrame:
    """Claim lines loaded more than once: versions, load times, amount changes, exact repeats."""
    key, amount = list(config.LINE_KEY), F.col("adj_int_amt")
    # Dealt out by line once: both steps below then find a line's rows in one place.
    distinct = history.repartition(*key).groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_copies"))
    some_null = (F.count(amount) > 0) & (F.count(amount) < F.count(F.lit(1)))
    per = distinct.groupBy(*key).agg(
        F.sum("_copies").alias("loaded_rows"),
        F.countDistinct("loaded_at").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (some_null | F.coalesce(F.min(amount) < F.max(amount), F.lit(False))).alias("amount_changed"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per.where(F.col("loaded_rows") > 1).select(
        *key,
        F.col("loaded_rows").cast("long"),
        F.col("versions").cast("long"),
        "first_loaded_at",
        "last_loaded_at",
        "amount_changed",
        (F.col("loaded_rows") - F.col("_distinct_rows")).cast("long").alias("exact_repeats"),
    )


def null_profile(history: DataFrame) -> DataFrame:
    """Per LOB and column: rows where the value is null (or NaN for doubles), and the LOB's rows."""
    doubles = {f.name for f in history.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in history.columns:
        missing = F.col(c).isNull() | F.isnan(c) if c in doubles else F.col(c).isNull()
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias(c))
    wide = history.groupBy(F.col("lob").alias("_lob")).agg(*aggs)
    long = wide.unpivot(["_lob", "_rows"], list(history.columns), "column_name", "null_count")
    return long.select(F.col("_lob").alias("lob"), "column_name", "null_count", F.col("_rows").cast("long").alias("row_count"))


def unmatched_codes(history: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Per map, claim code values on current lines that no map row describes, with line counts."""
    lines = current_lines(history, list(_CLAIM_CODES))
    parts = []
    for spec in CODE_MAPS:
        per_code = lines.groupBy(F.col(spec.claim_code).alias("code")).agg(F.count(F.lit(1)).alias("lines"))
        codes = maps[spec.table].select(F.col(spec.code).alias("_mcode")).distinct()
        missing = per_code.join(F.broadcast(codes), per_code["code"].eqNullSafe(codes["_mcode"]), "left_anti")
        parts.append(missing.select(F.lit(spec.name).alias("map_name"), "code", F.col("lines").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_match_rates(history: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Per LOB and map: lines, lines whose code matches a map row, their rate, and ambiguous lines."""
    lines = current_lines(history, list(_CLAIM_CODES))
    parts = []
    for spec in CODE_MAPS:
        per_code = lines.groupBy("lob", F.col(spec.claim_code).alias("code")).agg(F.count(F.lit(1)).alias("_n"))
        rows_per_code = maps[spec.table].groupBy(F.col(spec.code).alias("_mcode")).agg(F.count(F.lit(1)).alias("_k"))
        j = per_code.join(F.broadcast(rows_per_code), per_code["code"].eqNullSafe(rows_per_code["_mcode"]), "left")
        agg = j.groupBy("lob").agg(
            F.sum("_n").alias("lines"),
            F.sum(F.when(F.col("_k") >= 1, F.col("_n")).otherwise(0)).alias("matched_lines"),
            F.sum(F.when(F.col("_k") >= 2, F.col("_n")).otherwise(0)).alias("ambiguous_lines"),
        )
        parts.append(
            agg.select(
                "lob",
                F.lit(spec.name).alias("map_name"),
                F.col("lines").cast("long"),
                F.col("matched_lines").cast("long"),
                ratio("matched_lines", "lines").alias("match_rate"),
                F.col("ambiguous_lines").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----- jobs over a folder of tables -----


def error_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_labels(read_history(spark, tables_dir))


def age_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_groups(read_history(spark, tables_dir), read_feed(spark, tables_dir))


def select_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_features(read_history(spark, tables_dir))


def _enrich_job(map_name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        spec = MAPS_BY_NAME[map_name]
        return enrich_one(read_history(spark, tables_dir), read_table(spark, tables_dir, spec.table), map_name)

    job.__name__ = f"enrich_{map_name}_job"
    job.__doc__ = f"Current history lines with their {_MAP_SUBJECTS[map_name]} description."
    return job


# What each code map describes, for the lookup jobs' docstrings.
_MAP_SUBJECTS = {"icd": "diagnosis", "cpt": "procedure", "drg": "diagnosis-group", "tos": "type-of-service", "pos": "place-of-service"}


enrich_icd_job = _enrich_job("icd")
enrich_cpt_job = _enrich_job("cpt")
enrich_drg_job = _enrich_job("drg")
enrich_tos_job = _enrich_job("tos")
enrich_pos_job = _enrich_job("pos")


def enrich_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_claims(read_history(spark, tables_dir), read_maps(spark, tables_dir))


def woe_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return woe_table(read_history(spark, tables_dir), read_maps(spark, tables_dir))


def information_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return information_value(woe_table_job(spark, tables_dir))


def woe_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return woe_encode(read_history(spark, tables_dir), read_maps(spark, tables_dir))


def monotonic_bins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_code_bins(read_history(spark, tables_dir))


def lob_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lob_summary(read_history(spark, tables_dir))


def provider_error_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_profile(read_history(spark, tables_dir), "servicing_provider_id")


def processor_error_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_profile(read_history(spark, tables_dir), "userid")


def monthly_error_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_error_trend(read_history(spark, tables_dir))


def overpayment_by_service_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overpayment_by_service_type(read_history(spark, tables_dir), read_table(spark, tables_dir, "tos_map"))


def claim_error_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_error_rollup(read_history(spark, tables_dir))


def duplicate_history_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_history_lines(read_history(spark, tables_dir))


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(read_history(spark, tables_dir))


def unmatched_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_codes(read_history(spark, tables_dir), read_maps(spark, tables_dir))


def lookup_match_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_match_rates(read_history(spark, tables_dir), read_maps(spark, tables_dir))


# ----- DuckDB statements stating what the reports return (views named after the tables) -----

# Current lines: the latest loaded version of each claim line, with its error label.
CURRENT_LINES_SQL = """
  SELECT *, CASE WHEN NOT isnan(adj_int_amt) AND adj_int_amt > 0 THEN 1 ELSE 0 END AS error
  FROM claim_history
  QUALIFY row_number() OVER (PARTITION BY hc_claim_id, seq, lob ORDER BY loaded_at DESC) = 1
"""

# Age bands as a CASE expression over mem_age.
AGE_GROUP_SQL_EXPR = """CASE WHEN mem_age > 0 AND mem_age <= 10 THEN 'Children'
  WHEN mem_age > 10 AND mem_age <= 20 THEN 'Adolescent'
  WHEN mem_age > 20 AND mem_age <= 30 THEN 'Teenage'
  WHEN mem_age > 30 AND mem_age <= 50 THEN 'Adults'
  WHEN mem_age > 50 AND mem_age <= 60 THEN 'Older-Adults'
  WHEN mem_age > 60 AND mem_age <= 100 THEN 'Senior-Citizen'
  ELSE 'nan' END"""

ERROR_LABEL_SQL = """
SELECT DISTINCT hc_claim_id, seq, lob, loaded_at, adj_int_amt,
  CASE WHEN NOT isnan(adj_int_amt) AND adj_int_amt > 0 THEN 1 ELSE 0 END AS error
FROM claim_history
"""

AGE_GROUP_SQL = f"""
SELECT mem_age, {AGE_GROUP_SQL_EXPR} AS age_group
FROM (SELECT mem_age FROM claim_history UNION SELECT mem_age FROM daily_feed)
"""

SELECT_FEATURES_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT hc_claim_id, seq, lob, placeofservice, {AGE_GROUP_SQL_EXPR} AS age_group, userid, meme_sex,
  meme_marital_status, auth_indicator, refferal_indicator, cob_ind, cap_ind, servicing_provider_id,
  revenue_code, error
FROM cur
"""

ENRICH_ICD_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT c.hc_claim_id, c.seq, c.lob, c.idcd_id, m.abs AS icd_map
FROM cur c LEFT JOIN icd_map m ON c.idcd_id IS NOT DISTINCT FROM m.icd_cm_codes
"""

ENRICH_CPT_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT c.hc_claim_id, c.seq, c.lob, c.cpt_hcpc, m.description AS cpt_map
FROM cur c LEFT JOIN cpt_map m ON c.cpt_hcpc IS NOT DISTINCT FROM m.codes
"""

ENRICH_DRG_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT c.hc_claim_id, c.seq, c.lob, c.drg_code, coalesce(m.description, 'Others') AS drg_map
FROM cur c LEFT JOIN drg_map m ON c.drg_code IS NOT DISTINCT FROM m.codes
"""

ENRICH_TOS_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT c.hc_claim_id, c.seq, c.lob, c.tos, m.tos_desc AS tos_map, m.tos_group
FROM cur c LEFT JOIN tos_map m ON c.tos IS NOT DISTINCT FROM m.tos
"""

ENRICH_POS_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT c.hc_claim_id, c.seq, c.lob, c.pos, m.pos_name AS pos_map, m.pos_setting
FROM cur c LEFT JOIN pos_map m ON c.pos IS NOT DISTINCT FROM m.pos
"""

# Enriched current lines as preparation builds them (every repeated map row multiplies).
ENRICHED_LINES_SQL = f"""
  SELECT c.*, {AGE_GROUP_SQL_EXPR.replace('mem_age', 'c.mem_age')} AS age_group,
    i.abs AS icd_map, p.description AS cpt_map, coalesce(d.description, 'Others') AS drg_map,
    t.tos_desc AS tos_map, o.pos_name AS pos_map
  FROM ({CURRENT_LINES_SQL}) c
  LEFT JOIN icd_map i ON c.idcd_id IS NOT DISTINCT FROM i.icd_cm_codes
  LEFT JOIN cpt_map p ON c.cpt_hcpc IS NOT DISTINCT FROM p.codes
  LEFT JOIN drg_map d ON c.drg_code IS NOT DISTINCT FROM d.codes
  LEFT JOIN tos_map t ON c.tos IS NOT DISTINCT FROM t.tos
  LEFT JOIN pos_map o ON c.pos IS NOT DISTINCT FROM o.pos
"""

ENRICH_CLAIMS_SQL = f"""
SELECT hc_claim_id, seq, lob, age_group, icd_map, cpt_map, drg_map, tos_map, pos_map
FROM ({ENRICHED_LINES_SQL})
"""

_FEATURE_LIST = ", ".join(config.FEATURES)

WOE_TABLE_SQL = f"""
WITH e AS ({ENRICHED_LINES_SQL}),
longf AS (
  UNPIVOT (SELECT lob, error, {", ".join(f"coalesce(CAST({f} AS VARCHAR), 'NA') AS {f}" for f in config.FEATURES)} FROM e)
  ON {_FEATURE_LIST} INTO NAME variable_name VALUE category),
c AS (SELECT lob, variable_name, category, count(*) AS n, sum(error) AS ev FROM longf GROUP BY ALL),
t AS (SELECT lob, variable_name, sum(ev) AS ee, sum(n - ev) AS nn FROM c GROUP BY ALL),
s AS (
  SELECT c.lob, c.variable_name, c.category, c.n, c.ev,
    CASE WHEN t.ee = 0 THEN 0 ELSE c.ev / t.ee END AS p,
    CASE WHEN t.nn = 0 THEN 0 ELSE (c.n - c.ev) / t.nn END AS q
  FROM c JOIN t USING (lob, variable_name)),
w AS (SELECT *, CASE WHEN p = 0 OR q = 0 THEN 0 ELSE ln(p / q) END AS woe FROM s)
SELECT lob, variable_name, category, CAST(n AS BIGINT) AS count, CAST(ev AS BIGINT) AS event,
  CAST(n - ev AS BIGINT) AS non_event, ev / n AS event_rate, (n - ev) / n AS non_event_rate,
  p AS event_distribution, q AS non_event_distribution, woe,
  sum((p - q) * woe) OVER (PARTITION BY lob, variable_name) AS information_value
FROM w
"""

INFORMATION_VALUE_SQL = f"""
WITH w AS ({WOE_TABLE_SQL}),
v AS (SELECT lob, variable_name, max(information_value) AS information_value, count(*) AS categories FROM w GROUP BY ALL)
SELECT lob, variable_name, information_value, categories,
  CAST(row_number() OVER (PARTITION BY lob ORDER BY information_value DESC, variable_name) AS INTEGER) AS rank
FROM v
"""

LOB_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
loaded AS (SELECT lob, count(*) AS loaded_rows FROM claim_history GROUP BY lob),
c AS (
  SELECT lob, count(*) AS lines, count(DISTINCT hc_claim_id) AS claims, sum(error) AS errors,
    coalesce(sum(CASE WHEN NOT isnan(paid_amt) THEN paid_amt END), 0) AS paid_amount,
    coalesce(sum(CASE WHEN error = 1 THEN adj_int_amt END), 0) AS overpaid_amount
  FROM cur GROUP BY lob)
SELECT lob, loaded_rows, lines, claims, CAST(errors AS BIGINT) AS errors, errors / lines AS error_rate,
  paid_amount, overpaid_amount
FROM loaded JOIN c USING (lob)
"""


def _profile_sql(column: str) -> str:
    return f"""
WITH cur AS ({CURRENT_LINES_SQL}),
per AS (
  SELECT lob, {column}, count(*) AS lines, sum(error) AS errors,
    coalesce(sum(CASE WHEN error = 1 THEN adj_int_amt END), 0) AS overpaid_amount
  FROM cur GROUP BY lob, {column}),
t AS (SELECT lob, sum(errors) AS ee, sum(lines - errors) AS nn FROM per GROUP BY lob),
s AS (
  SELECT per.*, CASE WHEN ee = 0 THEN 0 ELSE errors / ee END AS p,
    CASE WHEN nn = 0 THEN 0 ELSE (lines - errors) / nn END AS q
  FROM per JOIN t USING (lob))
SELECT lob, {column}, lines, CAST(errors AS BIGINT) AS errors, errors / lines AS error_rate, overpaid_amount,
  CASE WHEN p = 0 OR q = 0 THEN 0 ELSE ln(p / q) END AS woe
FROM s
"""


PROVIDER_ERROR_PROFILE_SQL = _profile_sql("servicing_provider_id")
PROCESSOR_ERROR_PROFILE_SQL = _profile_sql("userid")

MONTHLY_ERROR_TREND_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT lob, CAST(date_trunc('month', service_date) AS DATE) AS service_month, count(*) AS lines,
  CAST(sum(error) AS BIGINT) AS errors, sum(error) / count(*) AS error_rate,
  coalesce(sum(CASE WHEN error = 1 THEN adj_int_amt END), 0) AS overpaid_amount
FROM cur GROUP BY ALL
"""

OVERPAYMENT_BY_SERVICE_TYPE_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
m AS (SELECT tos, min(tos_desc) AS tos_desc FROM tos_map GROUP BY tos),
typed AS (SELECT c.*, m.tos_desc AS service_type FROM cur c LEFT JOIN m ON c.tos IS NOT DISTINCT FROM m.tos),
per AS (
  SELECT lob, service_type, count(*) AS lines, CAST(sum(error) AS BIGINT) AS errors,
    coalesce(sum(CASE WHEN error = 1 THEN adj_int_amt END), 0) AS overpaid_amount
  FROM typed GROUP BY ALL)
SELECT per.*, CASE WHEN sum(overpaid_amount) OVER (PARTITION BY lob) = 0 THEN NULL
  ELSE overpaid_amount / sum(overpaid_amount) OVER (PARTITION BY lob) END AS overpaid_share
FROM per
"""

CLAIM_ERROR_ROLLUP_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT hc_claim_id, lob, count(*) AS lines, CAST(sum(error) AS BIGINT) AS error_lines, sum(error) > 0 AS any_error,
  coalesce(sum(CASE WHEN error = 1 THEN adj_int_amt END), 0) AS overpaid_amount,
  coalesce(sum(CASE WHEN NOT isnan(paid_amt) THEN paid_amt END), 0) AS paid_amount,
  min(service_date) AS first_service_date, max(service_date) AS last_service_date
FROM cur GROUP BY hc_claim_id, lob
"""


def _map_union(template: str) -> str:
    parts = [
        template.format(name="icd", table="icd_map", code="icd_cm_codes", claim="idcd_id"),
        template.format(name="cpt", table="cpt_map", code="codes", claim="cpt_hcpc"),
        template.format(name="drg", table="drg_map", code="codes", claim="drg_code"),
        template.format(name="tos", table="tos_map", code="tos", claim="tos"),
        template.format(name="pos", table="pos_map", code="pos", claim="pos"),
    ]
    return "\nUNION ALL\n".join(parts)


UNMATCHED_CODES_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
""" + _map_union(
    """SELECT '{name}' AS map_name, c.{claim} AS code, count(*) AS lines FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM {table} m WHERE m.{code} IS NOT DISTINCT FROM c.{claim})
GROUP BY c.{claim}"""
)

LOOKUP_MATCH_RATES_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
""" + _map_union(
    """SELECT lob, '{name}' AS map_name, count(*) AS lines,
  CAST(sum(CASE WHEN k >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS matched_lines,
  sum(CASE WHEN k >= 1 THEN 1 ELSE 0 END) / count(*) AS match_rate,
  CAST(sum(CASE WHEN k >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS ambiguous_lines
FROM (SELECT c.lob, (SELECT count(*) FROM {table} m WHERE m.{code} IS NOT DISTINCT FROM c.{claim}) AS k FROM cur c)
GROUP BY lob"""
)

DUPLICATE_HISTORY_LINES_SQL = """
WITH g AS (
  SELECT hc_claim_id, seq, lob, count(*) AS loaded_rows, count(DISTINCT loaded_at) AS versions,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(DISTINCT coalesce(CAST(adj_int_amt AS VARCHAR), '<null>')) > 1 AS amount_changed
  FROM claim_history GROUP BY ALL HAVING count(*) > 1),
d AS (SELECT hc_claim_id, seq, lob, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM claim_history) GROUP BY ALL)
SELECT g.*, loaded_rows - distinct_rows AS exact_repeats FROM g JOIN d USING (hc_claim_id, seq, lob)
"""

NULL_PROFILE_SQL = """
WITH wide AS (
  SELECT lob AS lob_value, count(*) AS row_count,
  """ + ",\n  ".join(
    (
        f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS {c}"
        if c in ("adj_int_amt", "paid_amt", "mem_age")
        else f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
    )
    for c in (
        "hc_claim_id", "seq", "lob", "service_date", "loaded_at", "adj_int_amt", "paid_amt", "mem_age", "idcd_id",
        "cpt_hcpc", "drg_code", "tos", "pos", "placeofservice", "userid", "meme_sex", "meme_marital_status",
        "auth_indicator", "refferal_indicator", "cob_ind", "cap_ind", "servicing_provider_id", "revenue_code", "remark",
    )
) + """
  FROM claim_history GROUP BY lob)
SELECT lob_value AS lob, column_name, null_count, row_count
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (lob_value, row_count)) INTO NAME column_name VALUE null_count)
"""


def encoding_joins_sql(rows_sql: str, woe_sql: str, value_sql) -> tuple[str, str]:
    """FROM clause joining every feature's fitted row, and the list of per-feature values."""
    joins = [f"({rows_sql}) r"]
    values = []
    for i, f in enumerate(config.FEATURES):
        joins.append(
            f"LEFT JOIN ({woe_sql}) w{i} ON w{i}.lob = r.lob AND w{i}.variable_name = '{f}' AND w{i}.category = CAST(r.{f} AS VARCHAR)"
        )
        values.append(value_sql(i, f))
    return "\n".join(joins), ",\n  ".join(values)


_WOE_ENCODE_FROM, _WOE_ENCODE_VALUES = encoding_joins_sql(
    ENRICHED_LINES_SQL, WOE_TABLE_SQL, lambda i, f: f"coalesce(w{i}.woe, 0) AS {f}_woe"
)
WOE_ENCODE_SQL = f"""
SELECT r.hc_claim_id, r.seq, r.lob, r.error,
  {_WOE_ENCODE_VALUES}
FROM {_WOE_ENCODE_FROM}
"""


def _stats_struct_sql(i: int, f: str) -> str:
    fields = ", ".join(
        f"{n} := coalesce(w{i}.{n}, CAST(0 AS {'BIGINT' if n in ('count', 'event', 'non_event') else 'DOUBLE'}))"
        for n in config.STAT_NAMES
    )
    return f"struct_pack({fields}) AS {f}_stats"


_PREPARED_FROM, _PREPARED_VALUES = encoding_joins_sql(ENRICHED_LINES_SQL, WOE_TABLE_SQL, _stats_struct_sql)
PREPARE_TRAINING_SET_SQL = f"""
SELECT r.hc_claim_id, r.seq, r.lob, r.error,
  {_PREPARED_VALUES}
FROM {_PREPARED_FROM}
"""
