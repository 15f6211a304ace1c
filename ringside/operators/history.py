"""Point-in-time measures from each fighter's earlier fights.

A fight sees only the fighter's clean fights on strictly earlier dates
(PRIOR); fights on the same day do not see each other.

Nothing here runs a window over raw appearances keyed by fighter alone: one
fighter (the placeholder the source uses for unlinked opponents) may hold a
large share of all rows. Instead appearances are first folded into a *daily
ledger*, one row per fighter and fight date with partial sums. Its size per
fighter is bounded by the number of distinct dates, not by the data volume.
Running sums over the ledger (``ROWS`` up to the previous day, which is
exactly "strictly earlier dates") are joined back to the appearances on
``(fighter_id, fight_date)``, a key that spreads even the busiest fighter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import ratio

FORM_WINDOWS = (3, 5)
MAX_FORM = max(FORM_WINDOWS)


def _when(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


#: Results as digits of two bits in one number, the latest fight in the lowest; 0 is no fight.
WIN, LOSS, UNDECIDED = 1, 2, 3


def _shifted(digits: Column, places: Column) -> Column:
    return F.call_function("shiftleft", digits.cast("long"), (2 * places).cast("int"))


def last_results(days: list[Column]) -> Column:
    """The digits of several fight days in a row, given as ``d_last``, the latest day first.

    A day's number has its digits above three bits that hold how many there are.
    """
    results, n = F.lit(0).cast("long"), F.lit(0)
    for day in days:
        day = F.coalesce(day, F.lit(0))
        results = results + _shifted(F.shiftright(day, 3), n)
        n = n + day.bitwiseAND(F.lit(7))
    return results


def daily_ledger(stats: DataFrame) -> DataFrame:
    """Partial sums per fighter and fight date, from attach_fight_stats rows."""
    own = F.col("n_rounds").isNotNull()
    slpm_ok = F.col("sig_str_landed").isNotNull() & F.col("duration_s").isNotNull()
    sapm_ok = F.col("opp_sig_str_landed").isNotNull() & F.col("duration_s").isNotNull()
    # Only the day's last few results are kept, as digits; recent form never needs more.
    from_last = F.row_number().over(Window.partitionBy("fighter_id", "fight_date").orderBy(F.desc("fight_id")))
    code = F.when(F.col("result") == "win", WIN).when(F.col("result") == "loss", LOSS).otherwise(UNDECIDED)
    digit = _when(F.col("_from_last") <= MAX_FORM, _shifted(code, F.col("_from_last") - 1))
    return (stats.withColumn("_from_last", from_last).groupBy("fighter_id", "fight_date").agg(
        F.count(F.lit(1)).alias("d_n"),
        F.count_if(F.col("result") == "win").alias("d_win"),
        F.count_if(F.col("result") == "loss").alias("d_loss"),
        F.sum(_when(slpm_ok, F.col("sig_str_landed"))).alias("d_slpm_num"),
        F.sum(_when(slpm_ok, F.col("duration_s"))).alias("d_slpm_den"),
        F.sum(_when(sapm_ok, F.col("opp_sig_str_landed"))).alias("d_sapm_num"),
        F.sum(_when(sapm_ok, F.col("duration_s"))).alias("d_sapm_den"),
        F.sum("sig_str_landed").alias("d_str_landed"),
        F.sum("sig_str_attempts").alias("d_str_att"),
        F.sum("opp_sig_str_landed").alias("d_opp_str_landed"),
        F.sum("opp_sig_str_attempts").alias("d_opp_str_att"),
        F.sum(_when(own, F.col("td_landed"))).alias("d_td_landed"),
        F.count(_when(own, F.col("td_landed"))).alias("d_td_n"),
        F.sum(_when(own, F.col("sub_att"))).alias("d_sub"),
        F.count(_when(own, F.col("sub_att"))).alias("d_sub_n"),
        F.sum(_when(own, F.col("td_attempts"))).alias("d_td_att"),
        F.sum(_when(own, F.col("opp_td_landed"))).alias("d_opp_td_landed"),
        F.sum(_when(own, F.col("opp_td_attempts"))).alias("d_opp_td_att"),
        (8 * F.sum(digit) + F.least(F.count(F.lit(1)), F.lit(MAX_FORM))).alias("d_last"),
    ))


SUM_COLUMNS = ["n", "win", "loss", "slpm_num", "slpm_den", "sapm_num", "sapm_den",
               "str_landed", "str_att", "opp_str_landed", "opp_str_att",
               "td_landed", "td_n", "sub", "sub_n", "td_att", "opp_td_landed",
               "opp_td_att"]
COUNT_COLUMNS = {"n", "win", "loss", "td_n", "sub_n"}


def form_value(results: Column, n: int) -> Column:
    """Share of wins among the decided ones of the last ``n`` results, given as digits."""
    last = [F.shiftright(results, 2 * i).bitwiseAND(F.lit(3)) for i in range(n)]
    wins = sum((r == WIN).cast("int") for r in last)
    losses = sum((r == LOSS).cast("int") for r in last)
    return F.when(wins + losses > 0, wins / (wins + losses))


def measures_from_sums(prefix: str = "p_") -> list[Column]:
    """Records and rates from cumulative sums named ``{prefix}{name}``."""
    s = {c: F.col(f"{prefix}{c}") for c in SUM_COLUMNS}
    return [
        F.coalesce(s["n"], F.lit(0)).alias("prior_cnt"),
        F.coalesce(s["win"], F.lit(0)).alias("win"),
        F.coalesce(s["loss"], F.lit(0)).alias("loss"),
        (60 * ratio(s["slpm_num"], s["slpm_den"])).alias("slpm"),
        ratio(s["str_landed"], s["str_att"]).alias("str_acc"),
        (60 * ratio(s["sapm_num"], s["sapm_den"])).alias("sapm"),
        (1 - ratio(s["opp_str_landed"], s["opp_str_att"])).alias("str_def"),
        ratio(s["td_landed"], s["td_n"]).alias("td_avg"),
        ratio(s["td_landed"], s["td_att"]).alias("td_acc"),
        (1 - ratio(s["opp_td_landed"], s["opp_td_att"])).alias("td_def"),
        ratio(s["sub"], s["sub_n"]).alias("sub_avg"),
    ]


def cumulative_ledger(ledger: DataFrame) -> DataFrame:
    """Each ledger day with the sums of all the fighter's earlier days."""
    by_day = Window.partitionBy("fighter_id").orderBy("fight_date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return ledger.select(
        "fighter_id", "fight_date", "d_n",
        *[F.sum(f"d_{c}").over(before).alias(f"p_{c}") for c in SUM_COLUMNS],
        last_results([F.lag("d_last", k).over(by_day) for k in range(1, MAX_FORM + 1)]).alias("p_results"),
        F.lag("fight_date").over(by_day).alias("p_last_date"),
    )


PRIOR_MEASURES = ["prior_cnt", "win", "loss", "slpm", "str_acc", "sapm", "str_def",
                  "td_avg", "td_acc", "td_def", "sub_avg", "form_3", "form_5",
                  "layoff_days", "fights_same_day"]


def prior_measures(stats: DataFrame) -> DataFrame:
    """Every appearance with the fighter's record, rates and form before it.

    ``stats`` are rows of attach_fight_stats. Output columns: fight_id,
    corner, fighter_id, opponent_id, fight_date, then ``PRIOR_MEASURES``.
    """
    cum = cumulative_ledger(daily_ledger(stats)).select(
        "fighter_id", "fight_date",
        *measures_from_sums("p_"),
        *[form_value(F.col("p_results"), n).alias(f"form_{n}") for n in FORM_WINDOWS],
        F.datediff("fight_date", "p_last_date").alias("layoff_days"),
        (F.col("d_n") - 1).alias("fights_same_day"),
    )
    return (stats.select("fight_id", "corner", "fighter_id", "opponent_id", "fight_date")
            .join(cum, ["fighter_id", "fight_date"], "left")
            .select("fight_id", "corner", "fighter_id", "opponent_id", "fight_date",
                    *PRIOR_MEASURES))


HISTORY_FIELDS = ["fight_id", "fight_date", "opponent_id", "result", "method"]


#: Careers are handed on in parts of so many fight days, so that a very long one is spread over tasks.
PART_DAYS = 32


def careers(entries: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Where each fight stands in its fighter's career, and the careers.

    Earlier fights are the first entries of a career, so no list has to be moved for
    every fight. The first table has ``fighter_id``, ``fight_id``, ``part`` and
    ``before``, the number of fights on earlier days, for every row of ``entries``. The
    second has, by ``fighter_id`` and ``part``, the ``career``: all fights up to the
    end of that part, by date and fight_id, each with ``fields``, of which the first is
    fight_id. Most fighters have one part. ``entries`` need a fighter and a date.
    """
    by_day = Window.partitionBy("fighter_id").orderBy("fight_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor((F.row_number().over(by_day) - 1) / PART_DAYS).cast("int")
    places = (entries.groupBy("fighter_id", "fight_date")
              .agg(F.count(F.lit(1)).alias("n"), F.collect_list("fight_id").alias("fights"))
              .withColumns({"part": part, "before": F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("int")})
              .select("fighter_id", "part", "before", F.explode("fights").alias("fight_id")))
    days = (entries.groupBy("fighter_id", "fight_date")
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("day"))
            .withColumn("part", part))
    parts = (days.groupBy("fighter_id", "part")
             .agg(F.sort_array(F.collect_list(F.struct("fight_date", "day"))).alias("days"))
             .select("fighter_id", "part", F.flatten("days.day").alias("fights")))
    so_far = Window.partitionBy("fighter_id").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    return places, parts.select(
        "fighter_id", "part", F.flatten(F.collect_list("fights").over(so_far)).alias("career"))


def prior_history(appearances: DataFrame, excluded_ids: DataFrame | None = None,
                  fields: list[str] | None = None) -> DataFrame:
    """Every appearance with the fighter's earlier fights, oldest first.

    Ties on a date are ordered by fight_id. Fighters in ``excluded_ids`` (the
    placeholder) get an empty array for their own appearances; their fights
    still appear in their opponents' histories. The history is as long as the
    career, so the result grows quadratically with it: only this operator
    builds it, and ``fields`` narrows what each entry carries. What is shuffled
    are careers, which grow with the number of fights.
    """
    fields = list(fields or HISTORY_FIELDS)
    if fields[0] != "fight_id":
        fields = ["fight_id", *[f for f in fields if f != "fight_id"]]
    known = F.col("fighter_id").isNotNull() & F.col("fight_date").isNotNull()
    source, others = appearances.where(known), appearances.where(~known)
    if excluded_ids is not None:
        others = others.unionByName(source.join(excluded_ids, "fighter_id", "left_semi"))
        source = source.join(excluded_ids, "fighter_id", "left_anti")
    places, whole = careers(source, fields)
    found = places.join(whole, ["fighter_id", "part"]).select(
        "fight_id", "fighter_id", F.slice("career", F.lit(1), F.col("before")).alias("prior"))
    empty = F.array().cast(found.schema["prior"].dataType)
    return found.unionByName(others.select("fight_id", "fighter_id", empty.alias("prior")))


def win_streaks(appearances: DataFrame) -> DataFrame:
    """Longest and current run of consecutive wins per fighter.

    Within a day the fights are ordered by fight_id. Each day is reduced to its
    leading, trailing and longest run, and runs are carried across days by
    gaps-and-islands over the daily rows.
    """
    won = F.coalesce(F.col("result") == "win", F.lit(False))
    so_far = (Window.partitionBy("fighter_id", "fight_date").orderBy("fight_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    # A run is a fight that was not won and the wins after it; run 0 has wins only.
    runs = (appearances.select("fighter_id", "fight_date", won.alias("won"),
                               F.sum(F.when(won, 0).otherwise(1)).over(so_far).alias("run"))
            .groupBy("fighter_id", "fight_date", "run").agg(F.count_if("won").alias("wins")))
    day = runs.groupBy("fighter_id", "fight_date").agg(
        F.sum("wins").alias("n"), (F.max("run") == 0).alias("all_win"),
        F.sum(F.when(F.col("run") == 0, F.col("wins")).otherwise(0)).alias("leading"),
        F.max_by("wins", "run").alias("trailing"), F.max("wins").alias("inner"))
    by_day = Window.partitionBy("fighter_id").orderBy("fight_date")
    day = day.withColumn("grp", F.sum(F.when(F.col("all_win"), 0).otherwise(1)).over(
        by_day.rowsBetween(Window.unboundedPreceding, 0)))
    in_grp = (Window.partitionBy("fighter_id", "grp").orderBy("fight_date")
              .rowsBetween(Window.unboundedPreceding, 0))
    day = day.withColumn("run_end", F.sum(
        F.when(F.col("all_win"), F.col("n")).otherwise(F.col("trailing"))).over(in_grp))
    day = day.withColumn("prev_end", F.coalesce(F.lag("run_end").over(by_day), F.lit(0)))
    day = day.withColumn("best", F.greatest(
        F.col("inner"),
        F.col("prev_end") + F.when(F.col("all_win"), F.col("n")).otherwise(F.col("leading"))))
    return (day.groupBy("fighter_id")
            .agg(F.max("best").cast("int").alias("longest_streak"),
                 F.max_by("run_end", "fight_date").cast("int").alias("current_streak")))


def strength_of_schedule(appearances: DataFrame, record: DataFrame) -> DataFrame:
    """Mean pre-fight win rate of each fighter's earlier opponents.

    ``record`` holds prior_cnt, win and loss per (fight_id, fighter_id). The
    opponent's rate is taken as it stood going into the fight they shared.
    """
    opp_rate = record.select(
        "fight_id", F.col("fighter_id").alias("opponent_id"),
        ratio(F.col("win"), F.col("win") + F.col("loss")).alias("opp_rate"))
    rated = appearances.join(opp_rate, ["fight_id", "opponent_id"], "left")
    days = (rated.groupBy("fighter_id", "fight_date")
            .agg(F.sum("opp_rate").alias("d_sum"), F.count("opp_rate").alias("d_cnt")))
    before = (Window.partitionBy("fighter_id").orderBy("fight_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    cum = days.select("fighter_id", "fight_date",
                      F.sum("d_sum").over(before).alias("s"),
                      F.sum("d_cnt").over(before).alias("c"))
    return (appearances.select("fight_id", "fighter_id", "fight_date")
            .join(cum, ["fighter_id", "fight_date"], "left")
            .select("fight_id", "fighter_id",
                    ratio(F.col("s"), F.col("c")).alias("sos"),
                    F.coalesce(F.col("c"), F.lit(0)).cast("long").alias("n_rated")))


# SQL statements (DuckDB dialect) of the same results, for the tests. They use
# an inequality self-join (every earlier fight of the fighter) instead of the
# ledger, so they share no logic with the DataFrame code above.
PRIOR_ROWS_CTE = """
prior AS (
  SELECT a.fight_id AS at_fight, a.fighter_id AS at_fighter, a.fight_date AS at_date, p.*
  FROM apps a LEFT JOIN stats p
    ON p.fighter_id = a.fighter_id AND p.fight_date < a.fight_date
)"""

_OWN = "n_rounds IS NOT NULL"
MEASURES_CTE = PRIOR_ROWS_CTE + """,
measures AS (
  SELECT at_fight AS fight_id, at_fighter AS fighter_id,
    count(fight_id) AS prior_cnt,
    count(*) FILTER (WHERE result = 'win') AS win,
    count(*) FILTER (WHERE result = 'loss') AS loss,
    60 * sum(sig_str_landed) FILTER (WHERE sig_str_landed IS NOT NULL AND duration_s IS NOT NULL)
      / nullif(sum(duration_s) FILTER (WHERE sig_str_landed IS NOT NULL AND duration_s IS NOT NULL), 0) AS slpm,
    sum(sig_str_landed) / nullif(sum(sig_str_attempts), 0) AS str_acc,
    60 * sum(opp_sig_str_landed) FILTER (WHERE opp_sig_str_landed IS NOT NULL AND duration_s IS NOT NULL)
      / nullif(sum(duration_s) FILTER (WHERE opp_sig_str_landed IS NOT NULL AND duration_s IS NOT NULL), 0) AS sapm,
    1 - sum(opp_sig_str_landed) / nullif(sum(opp_sig_str_attempts), 0) AS str_def,
    avg(td_landed) FILTER (WHERE %(own)s) AS td_avg,
    sum(td_landed) FILTER (WHERE %(own)s) / nullif(sum(td_attempts) FILTER (WHERE %(own)s), 0) AS td_acc,
    1 - sum(opp_td_landed) FILTER (WHERE %(own)s) / nullif(sum(opp_td_attempts) FILTER (WHERE %(own)s), 0) AS td_def,
    avg(sub_att) FILTER (WHERE %(own)s) AS sub_avg,
    date_diff('day', max(fight_date), any_value(at_date)) AS layoff_days
  FROM prior GROUP BY at_fight, at_fighter
),
ranked_prior AS (
  SELECT at_fight, at_fighter, result,
    row_number() OVER (PARTITION BY at_fight, at_fighter ORDER BY fight_date DESC, fight_id DESC) AS back
  FROM prior WHERE fight_id IS NOT NULL
),
form AS (
  SELECT a.fight_id, a.fighter_id,
    count(*) FILTER (WHERE back <= 3 AND r.result = 'win')
      / nullif(count(*) FILTER (WHERE back <= 3 AND r.result IN ('win', 'loss')), 0) AS form_3,
    count(*) FILTER (WHERE back <= 5 AND r.result = 'win')
      / nullif(count(*) FILTER (WHERE back <= 5 AND r.result IN ('win', 'loss')), 0) AS form_5
  FROM apps a LEFT JOIN ranked_prior r ON r.at_fight = a.fight_id AND r.at_fighter = a.fighter_id
  GROUP BY a.fight_id, a.fighter_id
),
same_day AS (
  SELECT a.fight_id, a.fighter_id, count(o.fight_id) AS fights_same_day
  FROM apps a LEFT JOIN apps o ON o.fighter_id = a.fighter_id AND o.fight_date = a.fight_date
    AND o.fight_id <> a.fight_id
  GROUP BY a.fight_id, a.fighter_id
)""" % {"own": _OWN}


def _measures_sql(select: str) -> str:
    from ringside.operators.appearances import STATS_CTE
    from ringside.operators.ingest import CLEAN_ROUNDS_CTE
    return "WITH" + CLEAN_ROUNDS_CTE + "," + STATS_CTE + "," + MEASURES_CTE + "\n" + select


PRIOR_RECORD_SQL = _measures_sql(
    "SELECT fight_id, fighter_id, prior_cnt, win, loss FROM measures")
STRIKING_RATES_SQL = _measures_sql(
    "SELECT fight_id, fighter_id, slpm, str_acc, sapm, str_def FROM measures")
GRAPPLING_RATES_SQL = _measures_sql(
    "SELECT fight_id, fighter_id, td_avg, td_acc, td_def, sub_avg FROM measures")
RECENT_FORM_SQL = _measures_sql("SELECT fight_id, fighter_id, form_3, form_5 FROM form")
LAYOFF_DAYS_SQL = _measures_sql(
    "SELECT m.fight_id, m.fighter_id, m.layoff_days, s.fights_same_day "
    "FROM measures m JOIN same_day s USING (fight_id, fighter_id)")
STRENGTH_OF_SCHEDULE_SQL = _measures_sql("""
SELECT a.fight_id, a.fighter_id,
  avg(m.win / nullif(m.win + m.loss, 0)) AS sos,
  count(m.win / nullif(m.win + m.loss, 0)) AS n_rated
FROM apps a
LEFT JOIN apps p ON p.fighter_id = a.fighter_id AND p.fight_date < a.fight_date
LEFT JOIN measures m ON m.fight_id = p.fight_id AND m.fighter_id = p.opponent_id
GROUP BY a.fight_id, a.fighter_id""")
WIN_STREAKS_SQL = _measures_sql("""
, seq AS (
  SELECT fighter_id, coalesce(result = 'win', false) AS w,
    sum(CASE WHEN coalesce(result = 'win', false) THEN 0 ELSE 1 END) OVER (
      PARTITION BY fighter_id ORDER BY fight_date, fight_id ROWS UNBOUNDED PRECEDING) AS grp,
    row_number() OVER (PARTITION BY fighter_id ORDER BY fight_date DESC, fight_id DESC) AS from_end
  FROM apps
), runs AS (
  SELECT fighter_id, grp, count(*) FILTER (WHERE w) AS len, min(from_end) AS last_pos
  FROM seq GROUP BY fighter_id, grp
)
SELECT fighter_id, CAST(max(len) AS INTEGER) AS longest_streak,
  CAST(max(CASE WHEN last_pos = 1 THEN len END) AS INTEGER) AS current_streak
FROM runs GROUP BY fighter_id""")


def measures_as_of(stats: DataFrame, fighters: DataFrame, on: str) -> DataFrame:
    """Record, rates and form of the given fighters going into a fight on ``on``.

    Only fights on strictly earlier dates count; a fighter with none (or an
    unknown id) gets zero counts and null rates. ``fighters`` has a
    ``fighter_id`` column.
    """
    day = F.to_date(F.lit(on))
    ledger = daily_ledger(stats.join(fighters.select("fighter_id"), "fighter_id", "left_semi")
                          ).where(F.col("fight_date") < day)
    sums = ledger.groupBy("fighter_id").agg(
        *[F.sum(f"d_{c}").alias(f"p_{c}") for c in SUM_COLUMNS])
    latest_days = Window.partitionBy("fighter_id").orderBy(F.col("fight_date").desc())
    recent = (ledger.withColumn("_k", F.row_number().over(latest_days))
              .where(F.col("_k") <= MAX_FORM)
              .groupBy("fighter_id")
              .agg(last_results([F.max(F.when(F.col("_k") == k, F.col("d_last")))
                                 for k in range(1, MAX_FORM + 1)]).alias("p_results")))
    return (fighters.select("fighter_id").distinct()
            .join(sums, "fighter_id", "left").join(recent, "fighter_id", "left")
            .select("fighter_id", *measures_from_sums("p_"),
                    *[form_value(F.coalesce("p_results", F.lit(0)), n).alias(f"form_{n}") for n in FORM_WINDOWS]))
