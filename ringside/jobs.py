"""Named jobs over a data folder holding the raw tables.

Each function takes a session and the folder, reads the tables it needs and
returns a lazy DataFrame. They are the entry points a scheduler or notebook
calls; the work itself lives in ``ringside.operators``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import analytics as an
from ringside.operators import appearances as ap
from ringside.operators import evaluate as ev
from ringside.operators import filesets as fs
from ringside.operators import history as hi
from ringside.operators import ingest as ig
from ringside.operators import nested as ne
from ringside.operators import opponents as op
from ringside.operators import features as ft
from ringside.operators import graph as gr
from ringside.operators import preprocess as pp
from ringside.operators import quality as qa
from ringside.operators import ratings as ra
from ringside.operators import schedule as sc
from ringside.plans import backtest as bt
from ringside.plans import ingest_runs as ir
from ringside.plans import models as md
from ringside.plans import publishing as pb
from ringside.plans import snapshots as sp
from ringside.plans.fightdata import FightData
from ringside.session import scratch_path
from ringside.schema import STATS
from ringside.sources import snapshots as sn
from ringside.sources.tables import table_glob
from ringside.streaming import running as st


def ingest_fights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean fights: typed, validated, one latest row per fight.

    Writes the clean table and the quarantine of rejected rows under
    ``out_dir`` (default: a new folder under the checkpoint folder) and
    returns the stored clean table.
    """
    out_dir = out_dir or scratch_path(spark, "ingest")
    d = FightData(spark, data_dir)
    return ir.ingest_fights(spark, d.raw_fights, out_dir).select(
        "fight_id", "event_id", "fight_date", "fight_link", "fighter1_id",
        "fighter2_id", "winner_id", "loser_id", "method", "fight_format",
        "fight_type", "referee", "end_time", "end_s", "weight_class", "scraped_at")


def conform_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw fight row, typed, bad values as nulls."""
    return ig.conform_fights(FightData(spark, data_dir).raw_fights).select(
        "fight_id", "event_id", "fight_date", "fighter1_id", "fighter2_id",
        "winner_id", "loser_id", "method", "fight_format", "fight_type", "referee",
        "end_time", "end_s", "weight_class", "scraped_at")


def clean_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw fight row with the first reason it is rejected, or null."""
    return ig.tag_fight_rejects(FightData(spark, data_dir).raw_fights).select(
        "fight_id", "fight_date", "fighter1_id", "fighter2_id", "winner_id",
        "fight_format", "end_s", "scraped_at", "reject_reason")


def ingest_rounds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean rounds: validated against clean fights, latest scrape per round.

    Writes the clean fights, the clean rounds and both quarantines under
    ``out_dir`` and returns the stored clean rounds.
    """
    out_dir = out_dir or scratch_path(spark, "ingest")
    d = FightData(spark, data_dir)
    fights = ir.ingest_fights(spark, d.raw_fights, out_dir)
    return ir.ingest_rounds(spark, d.raw_rounds, fights, out_dir)


def upsert_fighter_profiles(spark: SparkSession, data_dir: str,
                            dimension_path: str | None = None) -> DataFrame:
    """Fighter dimension at ``dimension_path`` after merging all profile scrapes into it."""
    path = dimension_path or scratch_path(spark, "fighters")
    return ir.upsert_profiles(spark, FightData(spark, data_dir).raw_fighters, path)


def fighter_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per clean fight, one per corner."""
    return FightData(spark, data_dir).appearances


def fight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fight and fighter sums of the clean rounds."""
    return FightData(spark, data_dir).totals


def attach_fight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances with own and opponent fight totals."""
    return FightData(spark, data_dir).stats.select(
        "fight_id", "corner", "fighter_id", "opponent_id", "last_round", "duration_s",
        *STATS, *[f"opp_{s}" for s in STATS])


def prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appearance with the fighter's earlier fights, oldest first."""
    d = FightData(spark, data_dir)
    return hi.prior_history(d.appearances, ig.placeholder_ids(d.profiles))


def prior_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier fights, wins and losses going into every appearance."""
    return FightData(spark, data_dir).measures.select(
        "fight_id", "fighter_id", F.col("prior_cnt").cast("long"),
        F.col("win").cast("long"), F.col("loss").cast("long"))


def striking_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Striking pace, accuracy and defence from earlier fights."""
    return FightData(spark, data_dir).measures.select(
        "fight_id", "fighter_id", "slpm", "str_acc", "sapm", "str_def")


def grappling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takedown and submission averages, accuracy and defence from earlier fights."""
    return FightData(spark, data_dir).measures.select(
        "fight_id", "fighter_id", "td_avg", "td_acc", "td_def", "sub_avg")


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win share over the last three and five earlier fights."""
    return FightData(spark, data_dir).measures.select(
        "fight_id", "fighter_id", "form_3", "form_5")


def layoff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous fight and same-day fights of every appearance."""
    return FightData(spark, data_dir).measures.select(
        "fight_id", "fighter_id", "layoff_days", F.col("fights_same_day").cast("long"))


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean fights with both corners' latest profile."""
    return FightData(spark, data_dir).profiled.select(
        "fight_id", "fighter1_id", "fighter2_id",
        *[f"{c}_{p}" for c in ("f1", "f2")
          for p in ("name", "height_in", "weight_lbs", "reach_in", "stance", "dob")])


def label_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided clean fights labelled 1.0 when fighter 1 won."""
    return FightData(spark, data_dir).labels


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both corners' pre-fight win rate and the difference."""
    return ft.win_rate(FightData(spark, data_dir).corners)


def experience_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both corners' earlier fight counts and the difference."""
    d = FightData(spark, data_dir)
    return ft.experience_gap(d.fights.select("fight_id").join(d.corners, "fight_id", "left"))


def stat_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corner differences of rates, height, weight, reach and age."""
    return ft.stat_differentials(FightData(spark, data_dir).frame)


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows of every decided clean fight."""
    return FightData(spark, data_dir).matchups


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test tag of every labelled fight at the 2021-01-01 cutoff."""
    return ft.temporal_split(FightData(spark, data_dir).labels).select(
        "fight_id", "fight_date", "split")


def impute_missing(spark: SparkSession, data_dir: str, strategy: str = "mean") -> DataFrame:
    """Difference features with nulls filled from training statistics."""
    df = FightData(spark, data_dir).model_input
    fills = pp.fit_imputer(df, ft.DIFF_FEATURES, strategy)
    return pp.apply_imputer(df, fills, ft.DIFF_FEATURES).select(
        "fight_id", "split", *ft.DIFF_FEATURES)


def normalize_features(spark: SparkSession, data_dir: str, method: str = "zscore") -> DataFrame:
    """Mean-imputed difference features scaled with training statistics."""
    df = FightData(spark, data_dir).model_input
    filled = pp.apply_imputer(df, pp.fit_imputer(df), ft.DIFF_FEATURES)
    scaled = pp.apply_scaler(filled, pp.fit_scaler(filled, method=method))
    return scaled.select("fight_id", "split", *ft.DIFF_FEATURES)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes of stances, weight class and title, learned from training rows."""
    df = FightData(spark, data_dir).model_input
    enc = pp.apply_categories(df, pp.fit_categories(df))
    return enc.select("fight_id", *[f"{c}_idx" for c in ft.CATEGORICAL_FEATURES])


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and current winning streak per fighter."""
    return hi.win_streaks(FightData(spark, data_dir).appearances)


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pre-fight win rate of each fighter's earlier opponents."""
    d = FightData(spark, data_dir)
    record = d.measures.select("fight_id", "fighter_id", "win", "loss")
    return hi.strength_of_schedule(d.appearances, record)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FightData(spark, data_dir)
    return ev.scored_rows(d.table("model_scores"), d.labels)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored fights per model, true label and prediction."""
    return ev.confusion_matrix(_scored(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per model."""
    return ev.classification_metrics(_scored(spark, data_dir))


def model_aic(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """AIC per model from its scored outcomes."""
    return ev.model_aic(_scored(spark, data_dir), k)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by accuracy with F1 and AIC, best flagged."""
    scored = _scored(spark, data_dir)
    return ev.compare_models(ev.classification_metrics(scored), ev.model_aic(scored))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed win rates in ten bins per model."""
    return ev.calibration_table(_scored(spark, data_dir))


def score_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss and Brier score per model."""
    return ev.score_losses(_scored(spark, data_dir))


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test fights scored, missed and re-scored per model."""
    d = FightData(spark, data_dir)
    return ev.score_coverage(d.table("model_scores"), d.labels, d.fights)


def _local(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.normalize_local(FightData(spark, data_dir).table("local_files"))


def _remote(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.normalize_listing(FightData(spark, data_dir).table("remote_objects"))


def normalize_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The remote listing as a clean manifest, one row per file."""
    return _remote(spark, data_dir)


def rebase_manifest(spark: SparkSession, data_dir: str, old: str = "raw",
                    new: str = "archive/raw") -> DataFrame:
    """Local keys under ``old`` moved under ``new``."""
    return fs.rebase_manifest(_local(spark, data_dir), old, new)


def filter_prefix(spark: SparkSession, data_dir: str, prefix: str = "models/") -> DataFrame:
    """Remote keys starting with a prefix."""
    return fs.filter_prefix(_remote(spark, data_dir), prefix)


def exclude_suffix(spark: SparkSession, data_dir: str, suffix: str = ".md") -> DataFrame:
    """Local keys without documentation files."""
    return fs.exclude_suffix(_local(spark, data_dir), suffix)


def sync_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload plan: local files the remote lacks, documentation excluded."""
    return fs.plan_upload(_local(spark, data_dir), _remote(spark, data_dir))


def sync_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download plan: copy, skip or error for every remote key."""
    return fs.plan_download(_remote(spark, data_dir), _local(spark, data_dir))


def mirror_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files to copy, skip and refuse when both sides are brought level, per direction."""
    d = FightData(spark, data_dir)
    return fs.mirror_summary(fs.plan_mirror(d.table("local_files"), d.table("remote_objects")))


def delete_remote_folder(spark: SparkSession, data_dir: str, path: str = "models") -> DataFrame:
    """Preview of the remote keys a folder delete would remove."""
    return fs.plan_delete(_remote(spark, data_dir), path)


def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success, skip and error counts and MiB per logged run."""
    return fs.transfer_summary(FightData(spark, data_dir).table("transfer_log"))


def changed_content_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on both sides whose sizes differ."""
    return fs.changed_content(_local(spark, data_dir), _remote(spark, data_dir))


def storage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote storage rolled up by first and second folder level."""
    return fs.storage_by_folder(_remote(spark, data_dir))


def resume_interrupted_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the latest logged run planned but had not finished."""
    return fs.resume_plan(FightData(spark, data_dir).table("transfer_log"),
                          _local(spark, data_dir), _remote(spark, data_dir))


def fighter_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals per fighter."""
    return an.fighter_career_summary(FightData(spark, data_dir).stats)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of fighters who met more than once."""
    return an.head_to_head(FightData(spark, data_dir).fights)


def method_mix_by_class_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fights end per weight class and year."""
    return an.method_mix_by_class_year(FightData(spark, data_dir).fights)


def finish_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishes per method and round with mean elapsed time."""
    d = FightData(spark, data_dir)
    return an.finish_time_profile(d.fights, d.rounds)


def referee_stoppage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fights, stoppages and title fights per referee."""
    return an.referee_stoppage_rates(FightData(spark, data_dir).fights)


def round_pace_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Striking pace and accuracy per scheduled length and round."""
    d = FightData(spark, data_dir)
    return an.round_pace_profile(d.fights, d.rounds)


def upset_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how often the corner with the worse prior record wins."""
    d = FightData(spark, data_dir)
    return an.upset_rate(d.fights, ft.with_win_rates(d.corners))


def event_card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: date, fights, title fights, finishes and strikes."""
    d = FightData(spark, data_dir)
    return an.event_card_summary(d.fights, d.totals)


def label_balance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: how often fighter 1 wins and how many fights are undecided."""
    return an.label_balance_by_year(FightData(spark, data_dir).fights)


def top_strikers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten fighters with most strikes landed per weight class."""
    d = FightData(spark, data_dir)
    return an.top_strikers(d.fights, d.totals)


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct opponents per fighter."""
    return an.approx_distinct_opponents(FightData(spark, data_dir).appearances)


def approx_strike_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate strike quantiles per weight class."""
    d = FightData(spark, data_dir)
    return an.approx_strike_quantiles(d.fights, d.totals)


def stratified_fight_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                            seed: int = 7) -> DataFrame:
    """About a tenth of clean fights from every weight class."""
    return an.stratified_fight_sample(FightData(spark, data_dir).fights, fraction, seed)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every numeric column of the stored rounds table."""
    return qa.profile_columns(FightData(spark, data_dir).raw_rounds, ["round_number", *STATS])


def rounds_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept round rows that break strike-count rules."""
    return qa.rounds_quality_report(FightData(spark, data_dir).rounds)


def fights_rounds_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fights and rounds that do not line up."""
    d = FightData(spark, data_dir)
    return qa.fights_rounds_reconciliation(d.fights, d.raw_rounds)


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late fight scrapes arrive, per year of fight."""
    return qa.late_arrivals_report(ig.conform_fights(FightData(spark, data_dir).raw_fights))


def duplicate_scrapes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and superseded re-scrapes in the three scraped tables."""
    d = FightData(spark, data_dir)
    return (qa.duplicate_report(d.raw_fights, "fights", ["fight_id"])
            .unionByName(qa.duplicate_report(d.raw_rounds, "rounds",
                                             ["fight_id", "fighter_id", "round_number"]))
            .unionByName(qa.duplicate_report(d.raw_fighters, "fighters", ["fighter_id"])))


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = FightData(spark, data_dir).table("snapshot_docs")
    return sn.typed_snapshots(sn.parse_documents(docs))


def load_snapshot_docs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summary of every valid exported snapshot document.

    Valid documents are stored as a nested snapshot table and invalid ones in
    a quarantine, under ``out_dir``; the summary reads the stored table.
    """
    out_dir = out_dir or scratch_path(spark, "snapshot-docs")
    docs = FightData(spark, data_dir).table("snapshot_docs")
    return ne.document_summary(ir.load_snapshot_docs(spark, docs, out_dir))


def lookup_fight(spark: SparkSession, data_dir: str, fight_id: str | None = None) -> DataFrame:
    """One snapshot by fight id, or the earliest fight."""
    return ne.lookup_fight(_snapshots(spark, data_dir), fight_id)


def explode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior fights of each snapshot as rows."""
    return ne.explode_history(_snapshots(spark, data_dir))


def explode_rounds(spark: SparkSession, data_dir: str, index: int | None = None) -> DataFrame:
    """Round entries of the prior fights of each snapshot."""
    return ne.explode_rounds(_snapshots(spark, data_dir), index)


def first_prior_field(spark: SparkSession, data_dir: str, field: str = "fight_date") -> DataFrame:
    """A field of each corner's first listed prior fight."""
    return ne.first_prior_field(_snapshots(spark, data_dir), field)


def filter_rounds(spark: SparkSession, data_dir: str, fighter: str | None = None) -> DataFrame:
    """One fighter's round entries per prior fight, counted and summed."""
    return ne.filter_rounds(_snapshots(spark, data_dir), fighter)


def snapshot_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated records of each snapshot against its own history arrays."""
    return ne.snapshot_record_check(_snapshots(spark, data_dir))


def snapshot_docs_vs_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported documents that disagree with the clean fights."""
    return ne.docs_vs_fights(_snapshots(spark, data_dir), FightData(spark, data_dir).fights)


def _train(spark: SparkSession, data_dir: str, family: str, model_path: str | None) -> DataFrame:
    d = FightData(spark, data_dir)
    df = d.model_input
    fitted = md.fit(df, family)
    fitted.save(model_path or scratch_path(spark, f"model-{family}"))
    return md.test_predictions(fitted, df)


def train_logistic(spark: SparkSession, data_dir: str,
                   model_path: str | None = None) -> DataFrame:
    """Logistic regression on training matchups, scored on test fights; saved at ``model_path``."""
    return _train(spark, data_dir, "logistic", model_path)


def train_tree(spark: SparkSession, data_dir: str,
               model_path: str | None = None) -> DataFrame:
    """Decision tree on training matchups, scored on test fights; saved at ``model_path``."""
    return _train(spark, data_dir, "decision_tree", model_path)


def train_forest(spark: SparkSession, data_dir: str,
                 model_path: str | None = None) -> DataFrame:
    """Random forest on training matchups, scored on test fights; saved at ``model_path``."""
    return _train(spark, data_dir, "random_forest", model_path)


def train_mlp(spark: SparkSession, data_dir: str,
              model_path: str | None = None) -> DataFrame:
    """Multi-layer perceptron on training matchups, scored on test fights; saved at ``model_path``."""
    return _train(spark, data_dir, "mlp", model_path)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family tuned over date-ordered folds of the training rows."""
    return md.cross_validate(FightData(spark, data_dir).model_input)


def train_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four tuned families evaluated on later fights; best flagged."""
    df = FightData(spark, data_dir).model_input
    params = md.best_params(md.cross_validate(df))
    return md.compare_families(df, params, scratch_path(spark, "models"))


def publish_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The best tuned model, refitted on every labelled fight and published at ``model_path``."""
    df = FightData(spark, data_dir).model_input
    return pb.publish_best(df, model_path or scratch_path(spark, "published-model"), md.cross_validate(df))


def backtest_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each model family refitted on all earlier fights and scored on the next year, from 2021 on."""
    return bt.backtest_by_year(FightData(spark, data_dir).model_input, out_dir or scratch_path(spark, "backtest"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked input features of each fitted family."""
    return md.importances(FightData(spark, data_dir).model_input)


def predict_win_probability(spark: SparkSession, data_dir: str,
                            model_path: str | None = None) -> DataFrame:
    """Every decided fight scored by the model saved at ``model_path`` (default: a fresh fit)."""
    d = FightData(spark, data_dir)
    df = d.model_input
    if model_path is None:
        model_path = scratch_path(spark, "model-logistic")
        md.fit(df, "logistic").save(model_path)
    fitted = md.FittedModel.load(spark, model_path)
    scored = fitted.score(df).join(d.fights.select("fight_id", "fighter1_id", "fighter2_id"),
                                   "fight_id")
    return scored.select("fight_id", "fighter1_id", "fighter2_id", "p_f1", "p_f2",
                         F.when(F.col("p_f1") > 0.5, F.col("fighter1_id"))
                         .otherwise(F.col("fighter2_id")).alias("predicted_winner_id"))


def predict_matchup(spark: SparkSession, data_dir: str, fighter_a: str | None = None,
                    fighter_b: str | None = None, fight_date: str | None = None,
                    model_path: str | None = None) -> DataFrame:
    """Win probability of a proposed bout, from what was known before it.

    Without fighters, the two most active real fighters are matched the day
    after the last recorded fight.
    """
    d = FightData(spark, data_dir)
    if fighter_a is None or fighter_b is None:
        busiest = (d.appearances.join(ig.placeholder_ids(d.profiles), "fighter_id", "left_anti")
                   .groupBy("fighter_id").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.col("n").desc(), "fighter_id").limit(2).collect())
        fighter_a, fighter_b = busiest[0]["fighter_id"], busiest[1]["fighter_id"]
    if fight_date is None:
        last = d.fights.agg(F.max("fight_date").alias("d")).first()["d"]
        fight_date = str(last + timedelta(days=1))
    if model_path is None:
        model_path = scratch_path(spark, "model-logistic")
        md.fit(d.model_input, "logistic").save(model_path)
    fitted = md.FittedModel.load(spark, model_path)
    bout = md.proposed_bout(d.stats_of([fighter_a, fighter_b]), d.profiles, fighter_a, fighter_b, fight_date)
    return md.predict_bout(fitted, bout)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both corners' Elo ratings going into every clean fight."""
    return ra.elo_ratings(FightData(spark, data_dir).fights)


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fighter's rating by results and by the strength of all opponents at once."""
    d = FightData(spark, data_dir)
    return sc.schedule_adjusted_ratings(sc.decided_bouts(d.fights, ig.placeholder_ids(d.profiles)))


def common_opponent_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both corners' earlier results against opponents that both had met."""
    d = FightData(spark, data_dir)
    return op.common_opponent_record(d.fights, d.appearances, ig.placeholder_ids(d.profiles))


def fighter_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the who-fought-whom graph of clean fights."""
    return gr.fighter_components(FightData(spark, data_dir).fights)


def stream_fighter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fighter records from the fight scrapes read as a stream."""
    return st.run_fighter_records(spark, table_glob(data_dir, "fights"),
                                  scratch_path(spark, "stream-fighter-records"))


def stream_round_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fight strike totals from the round scrapes read as a stream."""
    work = scratch_path(spark, "stream-round-totals")
    return st.run_round_totals(spark, table_glob(data_dir, "rounds"), f"{work}/totals",
                               f"{work}/checkpoint")


def build_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested point-in-time snapshot table of every clean fight."""
    d = FightData(spark, data_dir)
    return sp.build_snapshots(d.fights, d.rounds, d.profiles)


def refresh_snapshots_late_rows(spark: SparkSession, data_dir: str,
                                since: str | None = None) -> DataFrame:
    """A snapshot table stored as of ``since``, brought up to date with later scrapes.

    ``since`` defaults to a year before the latest fight scrape. The table as
    of that time is built and stored first; the refresh then rebuilds only
    the fights the later fight, round and profile scrapes touch.
    """
    d = FightData(spark, data_dir)
    if since is None:
        latest = d.raw_fights.agg(F.max("scraped_at").alias("t")).first()["t"]
        since = latest - timedelta(days=365)
    fights, rounds, profiles = sp.clean_inputs(
        sp.scraped_by(d.raw_fights, since), sp.scraped_by(d.raw_rounds, since),
        sp.scraped_by(d.raw_fighters, since))
    path = scratch_path(spark, "snapshots")
    placeholders = ig.placeholder_ids(d.profiles)
    sp.write_snapshots(sp.build_snapshots(fights, rounds, profiles, placeholders=placeholders),
                       path)
    sp.refresh_snapshots(spark, path, d.raw_fights, d.raw_rounds, d.raw_fighters, since)
    return sn.read_snapshots(spark, path)


def rematch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs who met more than once and how their rematches went."""
    return an.rematch_outcomes(FightData(spark, data_dir).fights)


def stance_matchup_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fighter 1's win rate per pair of stances over labelled fights."""
    return an.stance_matchup_rates(FightData(spark, data_dir).matchups)


def opponent_elo_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pre-fight Elo of each fighter's opponents, and the fighter's own peak."""
    d = FightData(spark, data_dir)
    return ra.opponent_strength(d.appearances, ra.elo_ratings(d.fights))


def round_leader_by_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who led each round by significant strikes, and whether the leader won."""
    d = FightData(spark, data_dir)
    return an.round_leader_by_strikes(d.fights, ig.valid_rounds(d.raw_rounds, d.fights))


def title_fight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champions of each weight class, title fight by title fight."""
    return an.title_fight_history(FightData(spark, data_dir).fights)


def attribute_edge_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pre-fight advantages go with winning."""
    return an.attribute_edge_win_rates(FightData(spark, data_dir).matchups)


def fight_revisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each fight's record; stored at ``out_dir`` and read back."""
    out_dir = out_dir or scratch_path(spark, "fight-revisions")
    ig.fight_revisions(FightData(spark, data_dir).raw_fights).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def snapshot_table_histories(spark: SparkSession, data_dir: str,
                             table_path: str | None = None) -> DataFrame:
    """Both corners' histories in the snapshot table, which is stored at ``table_path`` first."""
    table_path = table_path or scratch_path(spark, "snapshots")
    sp.write_snapshots(build_snapshot_table(spark, data_dir), table_path)
    return ne.history_summary(sn.read_snapshots(spark, table_path))
