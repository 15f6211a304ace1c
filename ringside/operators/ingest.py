"""Typing, validation and deduplication of the scraped tables.

Every raw table may hold exact copies and later re-scrapes of a row. The
latest scrape of a key wins; rows that fail a check are kept aside with a
reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import (
    clean_text, clock_seconds, iso_date, nan_to_null, normalise_name,
    normalise_stance, whole_int,
)
from ringside.schema import FIGHT_TEXT_COLUMNS, STATS

CONFORMED_FIGHT_COLUMNS = [
    "fight_id", "event_id", "fight_date", "fight_link", "fighter1_id",
    "fighter2_id", "winner_id", "loser_id", "method", "fight_format",
    "fight_type", "referee", "end_time", "end_s", "weight_class", "scraped_at",
]

FIGHT_REJECT_REASONS = ["missing_key", "bad_date", "same_fighter", "bad_winner",
                        "bad_format", "duplicate"]


def conform_fights(raw: DataFrame) -> DataFrame:
    """Type raw fight rows without dropping any.

    Text is trimmed and empty text becomes null; the date, the scheduled
    rounds and the end clock are parsed, bad values becoming null; the method
    is lower-cased. Ids keep their case.
    """
    text = {c: clean_text(F.col(c)) for c in FIGHT_TEXT_COLUMNS}
    return raw.select(
        text["fight_id"].alias("fight_id"),
        text["event_id"].alias("event_id"),
        iso_date(text["fight_date"]).alias("fight_date"),
        text["fight_link"].alias("fight_link"),
        text["fighter1_id"].alias("fighter1_id"),
        text["fighter2_id"].alias("fighter2_id"),
        text["winner_id"].alias("winner_id"),
        text["loser_id"].alias("loser_id"),
        F.lower(text["method"]).alias("method"),
        whole_int(text["fight_format"]).alias("fight_format"),
        text["fight_type"].alias("fight_type"),
        text["referee"].alias("referee"),
        text["end_time"].alias("end_time"),
        clock_seconds(text["end_time"]).alias("end_s"),
        text["weight_class"].alias("weight_class"),
        F.col("scraped_at"),
    )


def fight_row_reason() -> Column:
    """First check a conformed fight row fails on its own, or null.

    Only the row's own values are used (no window), so the same checks run on
    a stream.
    """
    return (
        F.when(F.col("fight_id").isNull() | F.col("fighter1_id").isNull()
               | F.col("fighter2_id").isNull(), F.lit("missing_key"))
        .when(F.col("fight_date").isNull(), F.lit("bad_date"))
        .when(F.col("fighter1_id") == F.col("fighter2_id"), F.lit("same_fighter"))
        .when(F.col("winner_id").isNotNull()
              & (F.col("winner_id") != F.col("fighter1_id"))
              & (F.col("winner_id") != F.col("fighter2_id")), F.lit("bad_winner"))
        .when(~F.coalesce(F.col("fight_format").isin(3, 5), F.lit(False)),
              F.lit("bad_format")))


def tag_fight_rejects(raw: DataFrame) -> DataFrame:
    """Every raw fight row, conformed, with the first reason it is rejected.

    Row checks come first; among rows that pass them, every row of a fight_id
    except one with the latest scrape is a duplicate. The window is keyed by
    fight_id, so a fight's scrapes meet in one task and nothing else does.
    """
    c = conform_fights(raw)
    tagged = c.withColumn("_row_reason", fight_row_reason())
    # Rows already rejected are ranked alone (keyed by a hash of the whole row),
    # so null or bad ids never pile up in one window partition.
    part = F.when(F.col("_row_reason").isNull(), F.col("fight_id")).otherwise(
        F.concat(F.lit("!"), F.xxhash64(*[F.col(x) for x in CONFORMED_FIGHT_COLUMNS]).cast("string")))
    latest_first = Window.partitionBy(part).orderBy(
        F.col("scraped_at").desc_nulls_last(),
        *[F.col(x).asc_nulls_last() for x in CONFORMED_FIGHT_COLUMNS if x != "scraped_at"])
    return (tagged
            .withColumn("_rank", F.row_number().over(latest_first))
            .withColumn("reject_reason", F.coalesce(
                F.col("_row_reason"),
                F.when(F.col("_rank") > 1, F.lit("duplicate"))))
            .drop("_row_reason", "_rank"))


def clean_fights(raw: DataFrame) -> DataFrame:
    """One current row per fight: the kept rows of :func:`tag_fight_rejects`."""
    return (tag_fight_rejects(raw)
            .where(F.col("reject_reason").isNull())
            .select(*CONFORMED_FIGHT_COLUMNS))


def fight_revisions(raw: DataFrame) -> DataFrame:
    """Every version of each fight's record with the time span in which it was current.

    A valid scrape makes a version, even when it repeats the one before. The order
    in which scrapes arrive does not matter, as versions are numbered by scrape time.
    """
    scrapes = conform_fights(raw).where(fight_row_reason().isNull())
    # Rows of one scrape time are copies; the same one is kept as in the clean table.
    copies = Window.partitionBy("fight_id", "scraped_at").orderBy(
        *[F.col(x).asc_nulls_last() for x in CONFORMED_FIGHT_COLUMNS if x != "scraped_at"])
    versions = scrapes.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    w = Window.partitionBy("fight_id").orderBy("scraped_at")
    changed = (~F.col("winner_id").eqNullSafe(F.lag("winner_id").over(w))
               | ~F.col("method").eqNullSafe(F.lag("method").over(w)))
    return versions.select(
        "fight_id", F.row_number().over(w).alias("version"), F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(w).alias("valid_to"), "winner_id", "method", "referee",
        ((F.row_number().over(w) > 1) & changed).alias("result_changed"))


def fight_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected fight rows with their reason."""
    return tag_fight_rejects(raw).where(F.col("reject_reason").isNotNull())


ROUND_COLUMNS = ["fight_id", "fighter_id", "round_number", *STATS, "scraped_at"]


def tag_round_rejects(raw_rounds: DataFrame, fights: DataFrame) -> DataFrame:
    """Every raw round row with a reason it is rejected, or null.

    ``fights`` are clean fights. The check joins on fight_id only, so the
    rounds are shuffled once by fight; the later deduplication and per-fight
    totals reuse that partitioning instead of shuffling again.
    """
    f = fights.select(
        "fight_id",
        F.col("fighter1_id").alias("_f1"),
        F.col("fighter2_id").alias("_f2"),
        F.col("fight_format").alias("_format"),
        F.lit(True).alias("_known"))
    r = raw_rounds.select(
        "fight_id", "fighter_id", "round_number",
        *[nan_to_null(F.col(s)).alias(s) for s in STATS], "scraped_at")
    joined = r.join(f, "fight_id", "left")
    rn = F.col("round_number")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("orphan_fight"))
        .when(~F.coalesce((F.col("fighter_id") == F.col("_f1"))
                          | (F.col("fighter_id") == F.col("_f2")), F.lit(False)),
              F.lit("not_in_fight"))
        .when(~F.coalesce((rn == F.floor(rn)) & (rn >= 1) & (rn <= F.col("_format")),
                          F.lit(False)), F.lit("bad_round")))
    return joined.withColumn("reject_reason", reason).drop("_f1", "_f2", "_format", "_known")


def latest_rounds(kept: DataFrame) -> DataFrame:
    """The latest scrape of each (fight, fighter, round) among kept round rows.

    Identical copies collapse into one. A grouped ``max_by`` rather than a
    window lets Spark combine partially before any shuffle. Rows of one key
    with the same scrape time are copies, so taking each measure's latest
    value separately gives the latest row; separate aggregates also let a
    query that uses a few measures read only those from the scan.
    """
    return (kept.groupBy("fight_id", "fighter_id", "round_number")
            .agg(*[F.max_by(s, "scraped_at").alias(s) for s in STATS],
                 F.max("scraped_at").alias("scraped_at")))


def valid_rounds(raw_rounds: DataFrame, fights: DataFrame) -> DataFrame:
    """Every scrape of a round that passes the checks."""
    return tag_round_rejects(raw_rounds, fights).where(F.col("reject_reason").isNull())


def clean_rounds(raw_rounds: DataFrame, fights: DataFrame) -> DataFrame:
    """Kept round rows: the latest scrape of each (fight, fighter, round)."""
    return latest_rounds(valid_rounds(raw_rounds, fights))


def round_quarantine(raw_rounds: DataFrame, fights: DataFrame) -> DataFrame:
    """Rejected round rows with their reason."""
    return tag_round_rejects(raw_rounds, fights).where(F.col("reject_reason").isNotNull())


PROFILE_COLUMNS = ["fighter_id", "name", "height_in", "weight_lbs", "reach_in",
                   "stance", "dob", "scraped_at"]


def conform_profiles(scrapes: DataFrame) -> DataFrame:
    """Normalise name, stance and unknown weight of profile scrapes."""
    return scrapes.select(
        F.col("fighter_id"),
        normalise_name(F.col("name")).alias("name"),
        F.col("height_in").cast("double").alias("height_in"),
        F.when(F.col("weight_lbs") != 0, F.col("weight_lbs").cast("double")).alias("weight_lbs"),
        F.col("reach_in").cast("double").alias("reach_in"),
        normalise_stance(F.col("stance")).alias("stance"),
        F.col("dob").cast("date").alias("dob"),
        F.col("scraped_at"),
    )


def merge_profiles(dimension: DataFrame | None, scrapes: DataFrame) -> DataFrame:
    """Merge profile scrapes into a fighter dimension, latest scrape per id.

    New ids are inserted, ids with a later scrape are updated, and an older
    scrape never overwrites a newer one, so merging in batches in any order
    equals merging everything at once. Measurements come from the latest
    scrape as they are, nulls included. Aggregating with ``max_by`` combines
    map-side, so a fighter with very many scrapes does not load one task.
    """
    rows = conform_profiles(scrapes)
    if dimension is not None:
        rows = dimension.select(*PROFILE_COLUMNS).unionByName(rows)
    payload = F.struct(*[F.col(c) for c in PROFILE_COLUMNS if c != "fighter_id"])
    order = F.struct(F.col("scraped_at"), F.col("name"), F.col("weight_lbs"),
                     F.col("height_in"), F.col("reach_in"), F.col("stance"), F.col("dob"))
    merged = (rows.where(F.col("fighter_id").isNotNull())
              .groupBy("fighter_id")
              .agg(F.max_by(payload, order).alias("_p")))
    return merged.select("fighter_id", *[F.col(f"_p.{c}").alias(c)
                                         for c in PROFILE_COLUMNS if c != "fighter_id"])


PLACEHOLDER_NAME = "(unlinked fighter)"


def placeholder_ids(profiles: DataFrame) -> DataFrame:
    """Ids the source uses for opponents it could not link to a real profile."""
    return (profiles.where(F.trim(F.col("name")) == PLACEHOLDER_NAME)
            .select("fighter_id").distinct())


# SQL statements (DuckDB dialect, raw tables as views under their names) that
# state the same results independently of the DataFrame code; the tests
# compare both.
def sql_nan_to_null(expr: str) -> str:
    """NaN to null in DuckDB; the text test survives its constant folding of isnan."""
    return f"CASE WHEN CAST({expr} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {expr} END"


_MEASURES_NAN_TO_NULL = ",\n".join(
    f"  {sql_nan_to_null('r.' + s)} AS {s}" for s in STATS)

CONFORMED_FIGHTS_CTE = """
conformed AS (
  SELECT
    nullif(trim(fight_id), '') AS fight_id,
    nullif(trim(event_id), '') AS event_id,
    CASE WHEN regexp_full_match(trim(fight_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(trim(fight_date), '%Y-%m-%d')::DATE END AS fight_date,
    nullif(trim(fight_link), '') AS fight_link,
    nullif(trim(fighter1_id), '') AS fighter1_id,
    nullif(trim(fighter2_id), '') AS fighter2_id,
    nullif(trim(winner_id), '') AS winner_id,
    nullif(trim(loser_id), '') AS loser_id,
    lower(nullif(trim(method), '')) AS method,
    CASE WHEN try_cast(trim(fight_format) AS DOUBLE) = floor(try_cast(trim(fight_format) AS DOUBLE))
         THEN try_cast(try_cast(trim(fight_format) AS DOUBLE) AS INTEGER) END AS fight_format,
    nullif(trim(fight_type), '') AS fight_type,
    nullif(trim(referee), '') AS referee,
    nullif(trim(end_time), '') AS end_time,
    CASE WHEN regexp_full_match(trim(end_time), '[0-9]{1,2}:[0-5][0-9]')
         THEN CAST(split_part(trim(end_time), ':', 1) AS INTEGER) * 60
              + CAST(split_part(trim(end_time), ':', 2) AS INTEGER) END AS end_s,
    nullif(trim(weight_class), '') AS weight_class,
    scraped_at
  FROM fights
)"""

TAGGED_FIGHTS_CTE = CONFORMED_FIGHTS_CTE + """,
checked AS (
  SELECT *, CASE
    WHEN fight_id IS NULL OR fighter1_id IS NULL OR fighter2_id IS NULL THEN 'missing_key'
    WHEN fight_date IS NULL THEN 'bad_date'
    WHEN fighter1_id = fighter2_id THEN 'same_fighter'
    WHEN winner_id IS NOT NULL AND winner_id <> fighter1_id AND winner_id <> fighter2_id THEN 'bad_winner'
    WHEN fight_format IS NULL OR fight_format NOT IN (3, 5) THEN 'bad_format'
  END AS row_reason
  FROM conformed
),
tagged AS (
  SELECT * EXCLUDE (row_reason, rk),
    coalesce(row_reason, CASE WHEN rk > 1 THEN 'duplicate' END) AS reject_reason
  FROM (SELECT *, row_number() OVER (
          PARTITION BY fight_id, row_reason IS NULL ORDER BY scraped_at DESC) AS rk
        FROM checked)
),
clean AS (SELECT * EXCLUDE (reject_reason) FROM tagged WHERE reject_reason IS NULL)"""

CLEAN_ROUNDS_CTE = TAGGED_FIGHTS_CTE + f""",
valid_rounds AS (
  SELECT r.fight_id, r.fighter_id, r.round_number,
{_MEASURES_NAN_TO_NULL},
    r.scraped_at
  FROM rounds r JOIN clean f ON r.fight_id = f.fight_id
  WHERE r.fighter_id IN (f.fighter1_id, f.fighter2_id)
    AND r.round_number = floor(r.round_number)
    AND r.round_number BETWEEN 1 AND f.fight_format
),
clean_rounds AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY fight_id, fighter_id, round_number
                                 ORDER BY scraped_at DESC) AS rk
    FROM valid_rounds) WHERE rk = 1
)"""

PROFILES_CTE = """
profiles AS (
  SELECT fighter_id,
    trim(regexp_replace(name, '\\s+', ' ', 'g')) AS name,
    height_in,
    CASE WHEN weight_lbs <> 0 THEN weight_lbs END AS weight_lbs,
    reach_in,
    CASE lower(trim(stance)) WHEN 'orthodox' THEN 'Orthodox' WHEN 'southpaw' THEN 'Southpaw'
      WHEN 'switch' THEN 'Switch' WHEN 'open stance' THEN 'Open Stance' END AS stance,
    dob, scraped_at
  FROM (SELECT *, row_number() OVER (PARTITION BY fighter_id ORDER BY scraped_at DESC) AS rk
        FROM fighters) WHERE rk = 1
)"""

CONFORM_FIGHTS_SQL = "WITH" + CONFORMED_FIGHTS_CTE + """
SELECT fight_id, event_id, fight_date, fighter1_id, fighter2_id, winner_id, loser_id,
  method, fight_format, fight_type, referee, end_time, end_s, weight_class, scraped_at
FROM conformed"""

CLEAN_FIGHTS_SQL = "WITH" + TAGGED_FIGHTS_CTE + """
SELECT fight_id, fight_date, fighter1_id, fighter2_id, winner_id, fight_format, end_s,
  scraped_at, reject_reason
FROM tagged"""

INGEST_FIGHTS_SQL = "WITH" + TAGGED_FIGHTS_CTE + """
SELECT fight_id, event_id, fight_date, fight_link, fighter1_id, fighter2_id, winner_id,
  loser_id, method, fight_format, fight_type, referee, end_time, end_s, weight_class,
  scraped_at
FROM clean"""

FIGHT_REVISIONS_SQL = "WITH" + TAGGED_FIGHTS_CTE + """,
versions AS (
  SELECT DISTINCT ON (fight_id, scraped_at) fight_id, scraped_at, winner_id, method, referee
  FROM checked WHERE row_reason IS NULL
)
SELECT fight_id, CAST(row_number() OVER w AS INTEGER) AS version, scraped_at AS valid_from,
  lead(scraped_at) OVER w AS valid_to, winner_id, method, referee,
  row_number() OVER w > 1 AND (winner_id IS DISTINCT FROM lag(winner_id) OVER w
    OR method IS DISTINCT FROM lag(method) OVER w) AS result_changed
FROM versions WINDOW w AS (PARTITION BY fight_id ORDER BY scraped_at)"""

INGEST_ROUNDS_SQL = "WITH" + CLEAN_ROUNDS_CTE + "\nSELECT * FROM clean_rounds"

UPSERT_FIGHTER_PROFILES_SQL = "WITH" + PROFILES_CTE + "\nSELECT * FROM profiles"
