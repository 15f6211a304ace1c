"""Declared schemas of the raw tables and of the nested snapshot."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 per-round measures, in the order the scraped tables and snapshots list them.
STATS = [
    "kd", "sig_str_landed", "sig_str_attempts", "total_str_landed",
    "total_str_attempts", "td_landed", "td_attempts", "sub_att", "rev",
    "ctrl_time_s", "head_landed", "head_attempts", "body_landed",
    "body_attempts", "leg_landed", "leg_attempts", "distance_landed",
    "distance_attempts", "clinch_landed", "clinch_attempts", "ground_landed",
    "ground_attempts",
]
OPP_STATS = [f"opp_{s}" for s in STATS]

FIGHT_TEXT_COLUMNS = [
    "fight_id", "event_id", "fight_date", "fight_link", "fighter1_id",
    "fighter2_id", "winner_id", "loser_id", "method", "fight_format",
    "fight_type", "referee", "end_time", "weight_class",
]

RAW_FIGHTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in FIGHT_TEXT_COLUMNS]
    + [T.StructField("scraped_at", T.TimestampNTZType())])

RAW_ROUNDS = T.StructType(
    [T.StructField("fight_id", T.StringType()),
     T.StructField("fighter_id", T.StringType()),
     T.StructField("round_number", T.DoubleType())]
    + [T.StructField(s, T.DoubleType()) for s in STATS]
    + [T.StructField("scraped_at", T.TimestampNTZType())])

RAW_FIGHTERS = T.StructType([
    T.StructField("fighter_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("height_in", T.DoubleType()),
    T.StructField("weight_lbs", T.DoubleType()),
    T.StructField("reach_in", T.DoubleType()),
    T.StructField("stance", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

LISTING = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

TRANSFER_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("fight_id", T.StringType()),
    T.StructField("p_f1", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

SNAPSHOT_DOCS = T.StructType([
    T.StructField("doc_key", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])

DECLARED = {
    "fights": RAW_FIGHTS,
    "rounds": RAW_ROUNDS,
    "fighters": RAW_FIGHTERS,
    "local_files": LISTING,
    "remote_objects": LISTING,
    "transfer_log": TRANSFER_LOG,
    "model_scores": MODEL_SCORES,
    "snapshot_docs": SNAPSHOT_DOCS,
}

# Nested snapshot. Counts are read as doubles because documents write some of
# them as integers and some as floats; readers cast afterwards.
ROUND = T.StructType(
    [T.StructField("fighter_id", T.StringType()),
     T.StructField("round_number", T.DoubleType())]
    + [T.StructField(s, T.DoubleType()) for s in STATS])

PRIOR_FIGHT = T.StructType(
    [T.StructField("fight_id", T.StringType()),
     T.StructField("fight_date", T.StringType()),
     T.StructField("opponent_id", T.StringType()),
     T.StructField("result", T.StringType()),
     T.StructField("method", T.StringType()),
     T.StructField("weight_class", T.StringType()),
     T.StructField("end_time", T.StringType()),
     T.StructField("fight_format", T.DoubleType())]
    + [T.StructField(s, T.DoubleType()) for s in STATS]
    + [T.StructField(s, T.DoubleType()) for s in OPP_STATS]
    + [T.StructField("rounds", T.ArrayType(ROUND))])

CORNER_RATES = ["slpm", "str_acc", "sapm", "str_def", "td_avg", "td_acc",
                "td_def", "sub_avg"]
PROFILE_FIELDS = ["height_in", "weight_lbs", "reach_in", "stance", "dob"]


def _corner_fields(c: str) -> list[T.StructField]:
    return (
        [T.StructField(f"{c}_height_in", T.DoubleType()),
         T.StructField(f"{c}_weight_lbs", T.DoubleType()),
         T.StructField(f"{c}_reach_in", T.DoubleType()),
         T.StructField(f"{c}_stance", T.StringType()),
         T.StructField(f"{c}_dob", T.StringType()),
         T.StructField(f"{c}_win", T.DoubleType()),
         T.StructField(f"{c}_loss", T.DoubleType())]
        + [T.StructField(f"{c}_{r}", T.DoubleType()) for r in CORNER_RATES])


SNAPSHOT_JSON = T.StructType(
    [T.StructField("fight_id", T.StringType()),
     T.StructField("event_id", T.StringType()),
     T.StructField("fight_date", T.StringType()),
     T.StructField("fight_link", T.StringType()),
     T.StructField("fighter1_id", T.StringType()),
     T.StructField("fighter2_id", T.StringType()),
     T.StructField("fighter1_name", T.StringType()),
     T.StructField("fighter2_name", T.StringType()),
     T.StructField("winner_id", T.StringType()),
     T.StructField("loser_id", T.StringType()),
     T.StructField("method", T.StringType()),
     T.StructField("fight_format", T.DoubleType()),
     T.StructField("fight_type", T.StringType()),
     T.StructField("referee", T.StringType()),
     T.StructField("end_time", T.StringType()),
     T.StructField("weight_class", T.StringType())]
    + _corner_fields("f1") + _corner_fields("f2")
    + [T.StructField("prior_cnt_f1", T.DoubleType()),
       T.StructField("prior_cnt_f2", T.DoubleType()),
       T.StructField("prior_f1", T.ArrayType(PRIOR_FIGHT)),
       T.StructField("prior_f2", T.ArrayType(PRIOR_FIGHT))])


def _stored(kind: T.DataType, name: str = "") -> T.DataType:
    """The type under which a snapshot field is stored: dates and whole numbers as such."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_stored(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _stored(f.dataType, f.name)) for f in kind])
    if name.endswith(("fight_date", "_dob")):
        return T.DateType()
    if name == "fight_format":
        return T.IntegerType()
    return T.LongType() if name.startswith("prior_cnt") or name.endswith(("_win", "_loss")) else kind


#: The nested snapshot table.
SNAPSHOT_TABLE = _stored(SNAPSHOT_JSON)
