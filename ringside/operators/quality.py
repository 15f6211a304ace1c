"""Data-quality reports over the scraped tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS = ["sig_str", "total_str", "td", "head", "body", "leg", "distance", "clinch", "ground"]


def profile_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Nulls, distinct values, min, max and mean per numeric column.

    Values are first counted per (column, value), a distributed grouping with
    map-side combining; the per-column summary then reads those counts.
    """
    long = (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value")
            .withColumn("value", F.when(~F.isnan("value"), F.col("value"))))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    known = F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.sum("c").alias("n_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("c"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        (F.sum(F.col("value") * F.col("c")) / F.sum(F.when(known, F.col("c")))).alias("mean"))


def _broken(cond: F.Column) -> F.Column:
    return F.coalesce(cond, F.lit(False))


def rounds_quality_report(rounds: DataFrame) -> DataFrame:
    """One row per kept round row and strike-count rule it breaks."""
    c = F.col
    gt = None
    for p in PAIRS:
        e = _broken(c(f"{p}_landed") > c(f"{p}_attempts"))
        gt = e if gt is None else gt | e
    def sums(parts, kind):
        total = None
        for p in parts:
            total = c(f"{p}_{kind}") if total is None else total + c(f"{p}_{kind}")
        return _broken(total != c(f"sig_str_{kind}"))
    rules = [
        ("landed_gt_attempts", gt),
        ("target_sum", sums(["head", "body", "leg"], "landed") | sums(["head", "body", "leg"], "attempts")),
        ("position_sum", sums(["distance", "clinch", "ground"], "landed")
         | sums(["distance", "clinch", "ground"], "attempts")),
        ("sig_gt_total", _broken(c("sig_str_landed") > c("total_str_landed"))),
        ("ctrl_over_round", _broken(c("ctrl_time_s") > 300)),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return (rounds.select("fight_id", "fighter_id", "round_number",
                          F.explode(broken).alias("rule")))


def fights_rounds_reconciliation(fights: DataFrame, raw_rounds: DataFrame) -> DataFrame:
    """Fights without rounds, one-sided rounds, mismatched counts and orphan rounds."""
    rows = raw_rounds.distinct()
    f = fights.select("fight_id", "fighter1_id", "fighter2_id")
    per = (rows.join(f, "fight_id", "left")
           .groupBy("fight_id").agg(
               F.count(F.lit(1)).alias("n_rows"),
               F.max(F.col("fighter1_id").isNotNull()).alias("_known"),
               F.count_distinct(F.when(F.col("fighter_id") == F.col("fighter1_id"),
                                       F.col("round_number"))).alias("_r1"),
               F.count_distinct(F.when(F.col("fighter_id") == F.col("fighter2_id"),
                                       F.col("round_number"))).alias("_r2")))
    side = F.col("_r1") > 0
    other = F.col("_r2") > 0
    issue = (F.when(~F.col("_known"), F.lit("orphan_rounds"))
             .when(side != other, F.lit("one_side_only"))
             .when(side & other & (F.col("_r1") != F.col("_r2")), F.lit("count_mismatch")))
    found = per.select("fight_id", issue.alias("issue"), "n_rows").where(F.col("issue").isNotNull())
    missing = (f.select("fight_id").join(rows.select("fight_id"), "fight_id", "left_anti")
               .select("fight_id", F.lit("no_rounds").alias("issue"), F.lit(0).cast("long").alias("n_rows")))
    return found.unionByName(missing)


def late_arrivals_report(conformed: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per year of fight: scrapes, scrapes later than the threshold, and the worst delay."""
    delay = F.datediff(F.to_date("scraped_at"), F.col("fight_date"))
    return (conformed.where(F.col("fight_date").isNotNull())
            .groupBy(F.year("fight_date").alias("year")).agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(delay > late_after_days).alias("n_late"),
                F.max(delay).alias("max_delay_days")))


def duplicate_report(df: DataFrame, name: str, key: list[str]) -> DataFrame:
    """Exact repeats, superseded re-scrapes and keys of one scraped table.

    One scan; each grouping works on what the one before has left.
    """
    different = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    scrapes = different.groupBy(*key, "scraped_at").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_different"))
    timed = F.when(F.col("scraped_at").isNotNull(), F.col("_different")).otherwise(0)
    keys = scrapes.groupBy(*key).agg(
        F.sum("_rows").alias("_rows"), F.sum("_different").alias("_different"),
        (F.sum(timed) - F.coalesce(F.max_by("_different", "scraped_at"), F.lit(0))).alias("_superseded"))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    return keys.agg(
        total(F.col("_rows")).alias("n_rows"), total(F.col("_rows") - F.col("_different")).alias("n_exact_repeats"),
        total(F.col("_superseded")).alias("n_superseded"), F.count(F.lit(1)).alias("n_keys")
    ).select(F.lit(name).alias("table_name"), "*")


# SQL statements (DuckDB dialect) of the same results, for the tests.
def _profile_sql() -> str:
    from ringside.operators.ingest import sql_nan_to_null
    from ringside.schema import STATS
    parts = []
    for c in ["round_number", *STATS]:
        v = sql_nan_to_null(c)
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({v}) AS n_null, "
            f"count(DISTINCT {v}) AS n_distinct, min({v}) AS min, max({v}) AS max, "
            f"avg({v}) AS mean FROM rounds")
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()


def _rules_sql() -> str:
    from ringside.operators.features import FRAME_CTE
    gt = " OR ".join(f"coalesce({p}_landed > {p}_attempts, false)" for p in PAIRS)
    def sums(parts):
        out = []
        for kind in ("landed", "attempts"):
            total = " + ".join(f"{p}_{kind}" for p in parts)
            out.append(f"coalesce({total} <> sig_str_{kind}, false)")
        return " OR ".join(out)
    rules = [("landed_gt_attempts", gt), ("target_sum", sums(["head", "body", "leg"])),
             ("position_sum", sums(["distance", "clinch", "ground"])),
             ("sig_gt_total", "coalesce(sig_str_landed > total_str_landed, false)"),
             ("ctrl_over_round", "coalesce(ctrl_time_s > 300, false)")]
    return FRAME_CTE + "\n" + "\nUNION ALL\n".join(
        f"SELECT fight_id, fighter_id, round_number, '{name}' AS rule FROM clean_rounds WHERE {cond}"
        for name, cond in rules)


ROUNDS_QUALITY_REPORT_SQL = _rules_sql()


def _reconcile_sql() -> str:
    from ringside.operators.features import FRAME_CTE
    return FRAME_CTE + """,
raw AS (SELECT DISTINCT * FROM rounds),
per AS (
  SELECT r.fight_id, count(*) AS n_rows,
    count(DISTINCT CASE WHEN r.fighter_id = c.fighter1_id THEN r.round_number END) AS r1,
    count(DISTINCT CASE WHEN r.fighter_id = c.fighter2_id THEN r.round_number END) AS r2,
    bool_or(c.fight_id IS NOT NULL) AS known
  FROM raw r LEFT JOIN clean c USING (fight_id) GROUP BY r.fight_id
)
SELECT fight_id, 'no_rounds' AS issue, 0 AS n_rows FROM clean
  WHERE fight_id NOT IN (SELECT fight_id FROM raw)
UNION ALL SELECT fight_id, 'orphan_rounds', n_rows FROM per WHERE NOT known
UNION ALL SELECT fight_id, 'one_side_only', n_rows FROM per WHERE known AND (r1 > 0) <> (r2 > 0)
UNION ALL SELECT fight_id, 'count_mismatch', n_rows FROM per WHERE known AND r1 > 0 AND r2 > 0 AND r1 <> r2"""


FIGHTS_ROUNDS_RECONCILIATION_SQL = _reconcile_sql()


def _late_sql() -> str:
    from ringside.operators.ingest import CONFORMED_FIGHTS_CTE
    return "WITH" + CONFORMED_FIGHTS_CTE + """
SELECT CAST(year(fight_date) AS INTEGER) AS year, count(*) AS n_rows,
  count(*) FILTER (WHERE date_diff('day', fight_date, CAST(scraped_at AS DATE)) > 30) AS n_late,
  CAST(max(date_diff('day', fight_date, CAST(scraped_at AS DATE))) AS INTEGER) AS max_delay_days
FROM conformed WHERE fight_date IS NOT NULL GROUP BY year(fight_date)"""


LATE_ARRIVALS_REPORT_SQL = _late_sql()


def _dup_sql(table: str, key: list[str]) -> str:
    k = ", ".join(key)
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_exact_repeats,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d
     WHERE scraped_at < (SELECT max(scraped_at) FROM {table} x
                         WHERE {" AND ".join(f"x.{c} IS NOT DISTINCT FROM d.{c}" for c in key)})) AS n_superseded,
  (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {table})) AS n_keys"""


DUPLICATE_SCRAPES_REPORT_SQL = "\nUNION ALL\n".join([
    _dup_sql("fights", ["fight_id"]),
    _dup_sql("rounds", ["fight_id", "fighter_id", "round_number"]),
    _dup_sql("fighters", ["fighter_id"])])
