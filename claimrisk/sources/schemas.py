"""Declared schemas of every table the jobs read.

Reading with a declared schema means no type inference and codes always stay text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
DATE, TS_NTZ = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_CLAIM_TAIL = (
    ("paid_amt", D),
    ("mem_age", D),
    ("idcd_id", S),
    ("cpt_hcpc", S),
    ("drg_code", S),
    ("tos", S),
    ("pos", S),
    ("placeofservice", S),
    ("userid", S),
    ("meme_sex", S),
    ("meme_marital_status", S),
    ("auth_indicator", S),
    ("refferal_indicator", S),
    ("cob_ind", S),
    ("cap_ind", S),
    ("servicing_provider_id", S),
    ("revenue_code", I),
    ("remark", S),
)

CLAIM_HISTORY = _schema(
    ("hc_claim_id", L),
    ("seq", I),
    ("lob", S),
    ("service_date", DATE),
    ("loaded_at", TS_NTZ),
    ("adj_int_amt", D),
    *_CLAIM_TAIL,
)

DAILY_FEED = _schema(
    ("feed_date", DATE),
    ("received_at", TS_NTZ),
    ("hc_claim_id", L),
    ("seq", I),
    ("lob", S),
    ("service_date", DATE),
    *_CLAIM_TAIL,
)

WORKFLOW_RUNS = _schema(
    ("workflow_id", S),
    ("lob", S),
    ("process_name", S),
    ("run_status", I),
    ("trigger_date_time", TS_NTZ),
    ("row_count", L),
    ("message", S),
)

MODEL_VERSIONS = _schema(
    ("name", S),
    ("version", I),
    ("current_stage", S),
    ("source", S),
    ("run_id", S),
    ("creation_time", TS_NTZ),
)

ICD_MAP = _schema(("icd_cm_codes", S), ("abs", S))
CPT_MAP = _schema(("codes", S), ("description", S), ("category", S))
DRG_MAP = _schema(("codes", S), ("description", S), ("relative_weight", S))
TOS_MAP = _schema(("tos", S), ("tos_desc", S), ("tos_group", S))
POS_MAP = _schema(("pos", S), ("pos_name", S), ("pos_setting", S))

TABLES: dict[str, T.StructType] = {
    "claim_history": CLAIM_HISTORY,
    "daily_feed": DAILY_FEED,
    "workflow_runs": WORKFLOW_RUNS,
    "stopped_run": WORKFLOW_RUNS,
    "model_versions": MODEL_VERSIONS,
    "icd_map": ICD_MAP,
    "cpt_map": CPT_MAP,
    "drg_map": DRG_MAP,
    "tos_map": TOS_MAP,
    "pos_map": POS_MAP,
}

# Status rows appended by every stage check.
AUDIT = _schema(
    ("workflow_id", S),
    ("lob", S),
    ("process_name", S),
    ("run_status", I),
    ("trigger_date_time", TS_NTZ),
    ("row_count", L),
    ("message", S),
)

HISTORY_COLUMNS: tuple[str, ...] = tuple(CLAIM_HISTORY.fieldNames())
FEED_COLUMNS: tuple[str, ...] = tuple(DAILY_FEED.fieldNames())
