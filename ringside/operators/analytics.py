"""Descriptive reports over clean fights and their statistics.

All are grouped aggregations with map-side combining, so a hot key (the
placeholder fighter, a busy weight class) is pre-aggregated in every task
before anything is shuffled. Top-k uses a ranking window with a limit,
which Spark turns into a per-partition group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import ratio

FINISHES = ("ko_tko", "sub")


def fighter_career_summary(stats: DataFrame) -> DataFrame:
    """Career totals per fighter from attach_fight_stats rows."""
    win = F.col("result") == "win"
    return (stats.groupBy("fighter_id").agg(
        F.count(F.lit(1)).alias("n_fights"),
        F.count_if(win).alias("wins"),
        F.count_if(F.col("result") == "loss").alias("losses"),
        F.count_if(win & (F.col("method") == "ko_tko")).alias("ko_wins"),
        F.count_if(win & (F.col("method") == "sub")).alias("sub_wins"),
        F.min("fight_date").alias("first_date"),
        F.max("fight_date").alias("last_date"),
        F.sum("sig_str_landed").alias("sig_str_landed"))
        .select("fighter_id", "n_fights", "wins", "losses",
                (F.col("n_fights") - F.col("wins") - F.col("losses")).alias("n_other"),
                "ko_wins", "sub_wins", "first_date", "last_date", "sig_str_landed"))


def head_to_head(fights: DataFrame, min_meetings: int = 2) -> DataFrame:
    """Unordered pairs of fighters who met at least ``min_meetings`` times."""
    a = F.least("fighter1_id", "fighter2_id")
    b = F.greatest("fighter1_id", "fighter2_id")
    return (fights.select(a.alias("fighter_a"), b.alias("fighter_b"), "winner_id", "fight_date")
            .groupBy("fighter_a", "fighter_b").agg(
                F.count(F.lit(1)).alias("n_meetings"),
                F.count_if(F.col("winner_id") == F.col("fighter_a")).alias("a_wins"),
                F.count_if(F.col("winner_id") == F.col("fighter_b")).alias("b_wins"),
                F.min("fight_date").alias("first_date"),
                F.max("fight_date").alias("last_date"))
            .where(F.col("n_meetings") >= min_meetings))


def rematch_outcomes(fights: DataFrame) -> DataFrame:
    """For pairs who met more than once: did the first meeting's winner win again?

    One grouped aggregate per unordered pair: the first meeting (by date,
    then fight_id) gives the first winner; rematches are the other meetings.
    When the first meeting had no winner, the first-winner counts are null.
    """
    a = F.least("fighter1_id", "fighter2_id")
    b = F.greatest("fighter1_id", "fighter2_id")
    g = (fights.select(a.alias("fighter_a"), b.alias("fighter_b"), "winner_id", "fight_date",
                       "fight_id")
         .groupBy("fighter_a", "fighter_b").agg(
             F.count(F.lit(1)).alias("n_meetings"),
             F.min("fight_date").alias("first_date"),
             F.min_by("winner_id", F.struct("fight_date", "fight_id")).alias("first_winner_id"),
             F.count_if(F.col("winner_id") == F.col("fighter_a")).alias("_a"),
             F.count_if(F.col("winner_id") == F.col("fighter_b")).alias("_b"),
             F.count_if(F.col("winner_id").isNull()).alias("_u"))
         .where(F.col("n_meetings") >= 2))
    first = F.col("first_winner_id")
    won_first = F.when(first == F.col("fighter_a"), F.col("_a") - 1).when(
        first == F.col("fighter_b"), F.col("_b") - 1)
    won_other = F.when(first == F.col("fighter_a"), F.col("_b")).when(
        first == F.col("fighter_b"), F.col("_a"))
    return g.select("fighter_a", "fighter_b", "n_meetings", "first_date", "first_winner_id",
                    won_first.cast("long").alias("rematches_won_by_first_winner"),
                    won_other.cast("long").alias("rematches_won_by_other"),
                    (F.col("_u") - F.when(first.isNull(), 1).otherwise(0)).cast("long")
                    .alias("rematches_undecided"))


def stance_matchup_rates(matchups: DataFrame) -> DataFrame:
    """Fighter 1's win rate per pair of stances, over labelled decided fights."""
    return (matchups.groupBy("f1_stance", "f2_stance")
            .agg(F.count(F.lit(1)).alias("n_fights"),
                 F.sum("label").cast("long").alias("f1_wins"),
                 F.avg("label").alias("f1_win_rate")))


def round_leader_by_strikes(fights: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Who landed more significant strikes in each round, and whether they won the fight.

    ``scrapes`` are all valid scrapes of rounds. The latest of each corner is taken in
    the same aggregate that puts the corners side by side, as every further one would
    hold all rounds of a task in memory again.

    The share of leading fighters who won is per round number, of which a fight has
    five at most, so that table is broadcast.
    """
    def latest(corner: str) -> F.Column:
        return F.max_by("sig_str_landed", F.when(F.col("fighter_id") == F.col(corner), F.col("scraped_at")))

    per_round = (scrapes.select("fight_id", "fighter_id", "round_number", "sig_str_landed", "scraped_at")
                 .join(fights.select("fight_id", "fighter1_id", "fighter2_id", "winner_id"), "fight_id")
                 .groupBy("fight_id", "round_number", "fighter1_id", "fighter2_id", "winner_id")
                 .agg(latest("fighter1_id").alias("f1_sig_landed"), latest("fighter2_id").alias("f2_sig_landed")))
    led = per_round.withColumn(
        "leader_id", F.when(F.col("f1_sig_landed") > F.col("f2_sig_landed"), F.col("fighter1_id"))
        .when(F.col("f1_sig_landed") < F.col("f2_sig_landed"), F.col("fighter2_id"))
    ).withColumn("leader_won", F.col("leader_id") == F.col("winner_id"))
    share = led.groupBy("round_number").agg(
        F.avg(F.col("leader_won").cast("int")).alias("leader_win_share"))
    return (led.join(F.broadcast(share), "round_number", "left")
            .select("fight_id", "round_number", "f1_sig_landed", "f2_sig_landed", "leader_id",
                    "leader_won", "leader_win_share"))


def title_fight_history(fights: DataFrame) -> DataFrame:
    """The chain of title fights per weight class, with the champion before and after each.

    Counts and last winners are carried from day to day, one row per class and day,
    and within a day from fight to fight; so no window grows with the number of fights.
    """
    titles = fights.where(F.col("fight_type") == "title").select(
        "weight_class", "fight_id", "fight_date", "winner_id")
    earlier_days = (Window.partitionBy("weight_class").orderBy("fight_date")
                    .rowsBetween(Window.unboundedPreceding, -1))
    same_day = Window.partitionBy("weight_class", "fight_date").orderBy("fight_id")
    days = (titles.groupBy("weight_class", "fight_date")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.max_by("winner_id", F.when(F.col("winner_id").isNotNull(), F.col("fight_id"))).alias("_last"))
            .select(F.col("weight_class").alias("_class"), F.col("fight_date").alias("_date"),
                    F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_before"),
                    F.last("_last", ignorenulls=True).over(earlier_days).alias("_champion")))
    champion = F.coalesce(
        F.last("winner_id", ignorenulls=True).over(same_day.rowsBetween(Window.unboundedPreceding, -1)),
        F.col("_champion"))
    return (titles.join(days, F.col("weight_class").eqNullSafe(F.col("_class"))
                        & (F.col("fight_date") == F.col("_date")))
            .select("weight_class",
                    (F.col("_before") + F.row_number().over(same_day)).alias("title_no"),
                    "fight_id", "fight_date", champion.alias("champion_id"), "winner_id")
            .withColumn("new_champion_id", F.coalesce("winner_id", "champion_id")))


def attribute_edge_win_rates(matchups: DataFrame, equal_within: float = 1e-9) -> DataFrame:
    """How often the fighter with the higher value of each measure wins.

    One pass over the matchups; differences up to ``equal_within`` count as none.
    """
    def counts(column: str) -> F.Column:
        d = F.col(column).cast("double")
        differs = F.abs(d) > equal_within
        return F.struct(F.lit(column.removeprefix("diff_")).alias("feature"),
                        F.count_if(differs).alias("n_fights"),
                        F.count_if(differs & ((d > 0) == (F.col("label") == 1))).alias("n_higher_won"))

    features = [c for c in matchups.columns if c.startswith("diff_")]
    return (matchups.agg(F.array(*[counts(c) for c in features]).alias("_rows"))
            .select(F.inline("_rows"))
            .withColumn("win_share", ratio(F.col("n_higher_won"), F.col("n_fights"))))


def method_mix_by_class_year(fights: DataFrame) -> DataFrame:
    """Fights per weight class, year and method, with the method's share."""
    counts = (fights.groupBy("weight_class", F.year("fight_date").alias("year"), "method")
              .agg(F.count(F.lit(1)).alias("n")))
    per = Window.partitionBy("weight_class", "year")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per))


def finish_time_profile(fights: DataFrame, rounds: DataFrame, round_seconds: int = 300) -> DataFrame:
    """Finishes per method and finishing round with their mean elapsed time."""
    last = rounds.groupBy("fight_id").agg(F.max("round_number").alias("finish_round"))
    f = (fights.where(F.col("method").isin(*FINISHES) & F.col("end_s").isNotNull())
         .select("fight_id", "method", "end_s").join(last, "fight_id"))
    elapsed = (F.col("finish_round") - 1) * round_seconds + F.col("end_s")
    return (f.groupBy("method", "finish_round")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(elapsed).alias("mean_elapsed_s")))


def referee_stoppage_rates(fights: DataFrame) -> DataFrame:
    """Fights, knockout stoppages, their share and title fights per referee."""
    return (fights.where(F.col("referee").isNotNull())
            .groupBy("referee").agg(
                F.count(F.lit(1)).alias("n_fights"),
                F.count_if(F.col("method") == "ko_tko").alias("n_ko_tko"),
                F.count_if(F.col("fight_type") == "title").alias("n_title"))
            .select("referee", "n_fights", "n_ko_tko",
                    (F.col("n_ko_tko") / F.col("n_fights")).alias("stoppage_share"), "n_title"))


def round_pace_profile(fights: DataFrame, rounds: DataFrame) -> DataFrame:
    """Strike attempts and accuracy per scheduled length and round number."""
    both = F.col("sig_str_landed").isNotNull() & F.col("sig_str_attempts").isNotNull()
    r = rounds.join(fights.select("fight_id", "fight_format"), "fight_id")
    return (r.groupBy("fight_format", "round_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sig_str_attempts").alias("mean_sig_attempts"),
        F.sum(F.when(both, F.col("sig_str_landed"))).alias("_l"),
        F.sum(F.when(both, F.col("sig_str_attempts"))).alias("_a"))
        .select("fight_format", "round_number", "n", "mean_sig_attempts",
                ratio(F.col("_l"), F.col("_a")).alias("accuracy")))


def upset_rate(fights: DataFrame, rates: DataFrame) -> DataFrame:
    """Per year, how often the corner with the lower prior win rate wins."""
    f = (fights.select("fight_id", "fight_date", "winner_id", "fighter1_id", "fighter2_id")
         .join(rates.select("fight_id", "f1_win_rate", "f2_win_rate"), "fight_id")
         .where((F.col("winner_id") == F.col("fighter1_id"))
                | (F.col("winner_id") == F.col("fighter2_id")))
         .where(F.col("f1_win_rate").isNotNull() & F.col("f2_win_rate").isNotNull()
                & (F.col("f1_win_rate") != F.col("f2_win_rate"))))
    underdog = F.when(F.col("f1_win_rate") < F.col("f2_win_rate"), F.col("fighter1_id")) \
        .otherwise(F.col("fighter2_id"))
    return (f.groupBy(F.year("fight_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_eligible"),
        F.count_if(F.col("winner_id") == underdog).alias("n_upsets"))
        .withColumn("upset_share", F.col("n_upsets") / F.col("n_eligible")))


def event_card_summary(fights: DataFrame, totals: DataFrame) -> DataFrame:
    """Per event: date, fights, title fights, finishes and strikes landed."""
    per_fight = totals.groupBy("fight_id").agg(F.sum("sig_str_landed").alias("_s"))
    return (fights.join(per_fight, "fight_id", "left").groupBy("event_id").agg(
        F.min("fight_date").alias("event_date"),
        F.count(F.lit(1)).alias("n_fights"),
        F.count_if(F.col("fight_type") == "title").alias("n_title"),
        F.count_if(F.col("method").isin(*FINISHES)).alias("n_finishes"),
        F.sum("_s").alias("sig_str_landed")))


def label_balance_by_year(fights: DataFrame) -> DataFrame:
    """Per year: fights, decided fights, fighter 1's share of wins, undecided fights."""
    c = fights.groupBy(F.year("fight_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_fights"),
        F.count("winner_id").alias("n_decided"),
        F.count_if(F.col("winner_id") == F.col("fighter1_id")).alias("_f1"))
    return c.select("year", "n_fights", "n_decided",
                    ratio(F.col("_f1"), F.col("n_decided")).alias("f1_win_share"),
                    (F.col("n_fights") - F.col("n_decided")).alias("n_undecided"))


def top_strikers(fights: DataFrame, totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fighters with most significant strikes landed per weight class."""
    per = (totals.where(F.col("sig_str_landed").isNotNull())
           .join(fights.select("fight_id", "weight_class"), "fight_id")
           .groupBy("weight_class", "fighter_id")
           .agg(F.sum("sig_str_landed").alias("sig_str_landed")))
    order = Window.partitionBy("weight_class").orderBy(F.col("sig_str_landed").desc(),
                                                      F.col("fighter_id"))
    return (per.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("weight_class", F.col("rank").cast("int"), "fighter_id", "sig_str_landed"))


def approx_distinct_opponents(appearances: DataFrame, precision: int = 14) -> DataFrame:
    """Exact fights and an estimated count of distinct opponents per fighter.

    HyperLogLog keeps one sketch per fighter, merged across tasks, so even the busiest
    fighter never needs its opponent set in one place. These sketches list the few
    opponents of an ordinary career and take their full size of ``2 ** precision`` bytes
    only for very active fighters. The standard error is 0.8% with 14.
    """
    return (appearances.groupBy("fighter_id").agg(
        F.count(F.lit(1)).alias("n_fights"),
        F.hll_sketch_estimate(F.hll_sketch_agg("opponent_id", precision)).alias("_a"))
        .select("fighter_id", "n_fights", F.least("_a", "n_fights").alias("approx_opponents")))


def approx_strike_quantiles(fights: DataFrame, totals: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-fight strikes by class."""
    v = (totals.where(F.col("sig_str_landed").isNotNull())
         .join(fights.select("fight_id", "weight_class"), "fight_id"))
    q = F.percentile_approx("sig_str_landed", [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy("weight_class").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("weight_class", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def stratified_fight_sample(fights: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the fights of every weight class.

    Each fight is kept by a seeded hash of its id, an independent draw that
    gives the same rows for the same seed whatever the partitioning or retries.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("fight_id")), F.lit(buckets)) / float(buckets)
    return fights.where(u < fraction).select("fight_id", "weight_class", "fight_date")


# SQL statements (DuckDB dialect) of the same results, for the tests.
def _base() -> str:
    from ringside.operators.features import FRAME_CTE
    return FRAME_CTE


FIGHTER_CAREER_SUMMARY_SQL = _base() + """
SELECT fighter_id, count(*) AS n_fights,
  count(*) FILTER (WHERE result = 'win') AS wins,
  count(*) FILTER (WHERE result = 'loss') AS losses,
  count(*) FILTER (WHERE result IS NULL OR result NOT IN ('win', 'loss')) AS n_other,
  count(*) FILTER (WHERE result = 'win' AND method = 'ko_tko') AS ko_wins,
  count(*) FILTER (WHERE result = 'win' AND method = 'sub') AS sub_wins,
  min(fight_date) AS first_date, max(fight_date) AS last_date,
  sum(sig_str_landed) AS sig_str_landed
FROM stats GROUP BY fighter_id"""

HEAD_TO_HEAD_SQL = _base() + """
SELECT least(fighter1_id, fighter2_id) AS fighter_a, greatest(fighter1_id, fighter2_id) AS fighter_b,
  count(*) AS n_meetings,
  count(*) FILTER (WHERE winner_id = least(fighter1_id, fighter2_id)) AS a_wins,
  count(*) FILTER (WHERE winner_id = greatest(fighter1_id, fighter2_id)) AS b_wins,
  min(fight_date) AS first_date, max(fight_date) AS last_date
FROM clean GROUP BY 1, 2 HAVING count(*) >= 2"""

REMATCH_OUTCOMES_SQL = _base() + """,
pairs AS (
  SELECT least(fighter1_id, fighter2_id) AS a, greatest(fighter1_id, fighter2_id) AS b,
    fight_date, fight_id, winner_id,
    row_number() OVER (PARTITION BY least(fighter1_id, fighter2_id),
      greatest(fighter1_id, fighter2_id) ORDER BY fight_date, fight_id) AS k
  FROM clean
), firsts AS (
  SELECT a, b, winner_id AS first_winner_id FROM pairs WHERE k = 1
)
SELECT p.a AS fighter_a, p.b AS fighter_b, count(*) AS n_meetings, min(p.fight_date) AS first_date,
  any_value(f.first_winner_id) AS first_winner_id,
  CASE WHEN any_value(f.first_winner_id) IS NOT NULL THEN
    count(*) FILTER (WHERE p.k > 1 AND p.winner_id = f.first_winner_id) END
    AS rematches_won_by_first_winner,
  CASE WHEN any_value(f.first_winner_id) IS NOT NULL THEN
    count(*) FILTER (WHERE p.k > 1 AND p.winner_id IS NOT NULL
                     AND p.winner_id <> f.first_winner_id) END AS rematches_won_by_other,
  count(*) FILTER (WHERE p.k > 1 AND p.winner_id IS NULL) AS rematches_undecided
FROM pairs p JOIN firsts f USING (a, b)
GROUP BY p.a, p.b HAVING count(*) >= 2"""

STANCE_MATCHUP_RATES_SQL = _base() + """
SELECT f.f1_stance, f.f2_stance, count(*) AS n_fights, CAST(sum(l.label) AS BIGINT) AS f1_wins,
  avg(l.label) AS f1_win_rate
FROM labelled l JOIN frame f USING (fight_id)
GROUP BY f.f1_stance, f.f2_stance"""

ROUND_LEADER_BY_STRIKES_SQL = _base() + """,
led AS (
  SELECT r.fight_id, r.round_number,
    max(sig_str_landed) FILTER (WHERE fighter_id = fighter1_id) AS f1,
    max(sig_str_landed) FILTER (WHERE fighter_id = fighter2_id) AS f2,
    any_value(fighter1_id) AS id1, any_value(fighter2_id) AS id2, any_value(winner_id) AS w
  FROM clean_rounds r JOIN clean c USING (fight_id) GROUP BY 1, 2
),
won AS (SELECT *, CASE WHEN f1 > f2 THEN id1 WHEN f2 > f1 THEN id2 END AS leader FROM led)
SELECT fight_id, round_number, f1 AS f1_sig_landed, f2 AS f2_sig_landed, leader AS leader_id,
  leader = w AS leader_won,
  avg(CAST(leader = w AS INTEGER)) OVER (PARTITION BY round_number) AS leader_win_share
FROM won"""

TITLE_FIGHT_HISTORY_SQL = _base() + """
SELECT weight_class, row_number() OVER w AS title_no, fight_id, fight_date,
  last_value(winner_id IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS champion_id,
  winner_id,
  last_value(winner_id IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_champion_id
FROM clean WHERE fight_type = 'title'
WINDOW w AS (PARTITION BY weight_class ORDER BY fight_date, fight_id)"""

METHOD_MIX_BY_CLASS_YEAR_SQL = _base() + """
SELECT weight_class, CAST(year(fight_date) AS INTEGER) AS year, method, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY weight_class, year(fight_date)) AS share
FROM clean GROUP BY weight_class, year(fight_date), method"""

FINISH_TIME_PROFILE_SQL = _base() + """
SELECT c.method, r.finish_round, count(*) AS n,
  avg((r.finish_round - 1) * 300 + c.end_s) AS mean_elapsed_s
FROM clean c JOIN (SELECT fight_id, max(round_number) AS finish_round FROM clean_rounds
                   GROUP BY fight_id) r USING (fight_id)
WHERE c.method IN ('ko_tko', 'sub') AND c.end_s IS NOT NULL
GROUP BY c.method, r.finish_round"""

REFEREE_STOPPAGE_RATES_SQL = _base() + """
SELECT referee, count(*) AS n_fights, count(*) FILTER (WHERE method = 'ko_tko') AS n_ko_tko,
  count(*) FILTER (WHERE method = 'ko_tko') / count(*) AS stoppage_share,
  count(*) FILTER (WHERE fight_type = 'title') AS n_title
FROM clean WHERE referee IS NOT NULL GROUP BY referee"""

ROUND_PACE_PROFILE_SQL = _base() + """
SELECT c.fight_format, r.round_number, count(*) AS n, avg(r.sig_str_attempts) AS mean_sig_attempts,
  sum(r.sig_str_landed) FILTER (WHERE r.sig_str_landed IS NOT NULL AND r.sig_str_attempts IS NOT NULL)
  / nullif(sum(r.sig_str_attempts) FILTER (WHERE r.sig_str_landed IS NOT NULL
                                           AND r.sig_str_attempts IS NOT NULL), 0) AS accuracy
FROM clean_rounds r JOIN clean c USING (fight_id)
GROUP BY c.fight_format, r.round_number"""

UPSET_RATE_SQL = _base() + """
SELECT CAST(year(f.fight_date) AS INTEGER) AS year, count(*) AS n_eligible,
  count(*) FILTER (WHERE (f.f1_win_rate < f.f2_win_rate AND f.winner_id = f.fighter1_id)
                      OR (f.f2_win_rate < f.f1_win_rate AND f.winner_id = f.fighter2_id)) AS n_upsets,
  count(*) FILTER (WHERE (f.f1_win_rate < f.f2_win_rate AND f.winner_id = f.fighter1_id)
                      OR (f.f2_win_rate < f.f1_win_rate AND f.winner_id = f.fighter2_id)) / count(*)
    AS upset_share
FROM frame f
WHERE (f.winner_id = f.fighter1_id OR f.winner_id = f.fighter2_id)
  AND f.f1_win_rate IS NOT NULL AND f.f2_win_rate IS NOT NULL AND f.f1_win_rate <> f.f2_win_rate
GROUP BY year(f.fight_date)"""

EVENT_CARD_SUMMARY_SQL = _base() + """
SELECT event_id, min(fight_date) AS event_date, count(*) AS n_fights,
  count(*) FILTER (WHERE fight_type = 'title') AS n_title,
  count(*) FILTER (WHERE method IN ('ko_tko', 'sub')) AS n_finishes,
  sum((SELECT sum(sig_str_landed) FROM totals t WHERE t.fight_id = c.fight_id)) AS sig_str_landed
FROM clean c GROUP BY event_id"""

LABEL_BALANCE_BY_YEAR_SQL = _base() + """
SELECT CAST(year(fight_date) AS INTEGER) AS year, count(*) AS n_fights, count(winner_id) AS n_decided,
  count(*) FILTER (WHERE winner_id = fighter1_id) / nullif(count(winner_id), 0) AS f1_win_share,
  count(*) - count(winner_id) AS n_undecided
FROM clean GROUP BY year(fight_date)"""

TOP_STRIKERS_SQL = _base() + """
SELECT weight_class, CAST(rk AS INTEGER) AS rank, fighter_id, s AS sig_str_landed FROM (
  SELECT weight_class, fighter_id, s,
    row_number() OVER (PARTITION BY weight_class ORDER BY s DESC, fighter_id) AS rk
  FROM (SELECT c.weight_class, t.fighter_id, sum(t.sig_str_landed) AS s
        FROM totals t JOIN clean c USING (fight_id)
        WHERE t.sig_str_landed IS NOT NULL GROUP BY 1, 2))
WHERE rk <= 10"""


def _edges_sql() -> str:
    from ringside.operators.features import DIFF_FEATURES, MATCHUP_FEATURES_SQL
    return "WITH mf AS (" + MATCHUP_FEATURES_SQL + "),\nedges AS (" + "\nUNION ALL ".join(
        f"SELECT '{c.removeprefix('diff_')}' AS feature, CAST({c} AS DOUBLE) AS d, label FROM mf"
        for c in DIFF_FEATURES) + """)
SELECT feature, count(*) FILTER (WHERE abs(d) > 1e-9) AS n_fights,
  count(*) FILTER (WHERE (d > 1e-9 AND label = 1) OR (d < -1e-9 AND label = 0)) AS n_higher_won,
  n_higher_won / nullif(n_fights, 0) AS win_share
FROM edges GROUP BY feature"""


ATTRIBUTE_EDGE_WIN_RATES_SQL = _edges_sql()
