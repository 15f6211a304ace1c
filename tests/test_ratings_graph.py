"""Elo ratings and fight-graph components against brute-force versions."""

import math

from ringside import jobs
from ringside.operators import graph, ratings
from ringside.plans.fightdata import FightData


def brute_force_elo(fights):
    """Plain loop over fights in (date, id) order, as the rating is defined."""
    r = {}
    out = {}
    for f in sorted(fights, key=lambda f: (f["fight_date"], f["fight_id"])):
        a, b = f["fighter1_id"], f["fighter2_id"]
        r1, r2 = r.get(a, 1500.0), r.get(b, 1500.0)
        out[f["fight_id"]] = (r1, r2)
        w = f["winner_id"]
        if w == a:
            s1 = 1.0
        elif w == b:
            s1 = 0.0
        elif w is None and f["method"] == "draw":
            s1 = 0.5
        else:
            continue
        e1 = 1 / (1 + 10 ** ((r2 - r1) / 400))
        r[a] = r1 + 32 * (s1 - e1)
        r[b] = r2 - 32 * (s1 - e1)
    return out


def test_elo_matches_sequential_loop(spark, data_dir):
    fights = FightData(spark, data_dir).fights.select(
        "fight_id", "fight_date", "fighter1_id", "fighter2_id", "winner_id", "method").collect()
    want = brute_force_elo([f.asDict() for f in fights])
    got = {r["fight_id"]: (r["f1_elo_pre"], r["f2_elo_pre"])
           for r in jobs.elo_ratings(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, (a, b) in want.items():
        assert math.isclose(got[k][0], a, abs_tol=1e-9) and math.isclose(got[k][1], b, abs_tol=1e-9)


def test_elo_chunks_carry_ratings(spark, sf_small):
    """Many small chunks give the same ratings as one chunk."""
    fights = FightData(spark, sf_small).fights
    one = {r["fight_id"]: (r["f1_elo_pre"], r["f2_elo_pre"])
           for r in ratings.elo_ratings(fights).collect()}
    many = {r["fight_id"]: (r["f1_elo_pre"], r["f2_elo_pre"])
            for r in ratings.elo_ratings(fights, chunk_rows=97).collect()}
    assert one.keys() == many.keys()
    for k in one:
        assert math.isclose(one[k][0], many[k][0], abs_tol=1e-9)
        assert math.isclose(one[k][1], many[k][1], abs_tol=1e-9)


def test_elo_same_day_and_no_contest(spark):
    # Made-up fights: two on one day sharing a fighter, a no contest and a draw.
    rows = [
        ("f1", "2020-01-01", "a", "b", "a", "ko_tko"),
        ("f2", "2020-01-01", "a", "c", "c", "sub"),
        ("f3", "2020-01-02", "b", "c", None, "nc"),
        ("f4", "2020-01-03", "b", "c", None, "draw"),
        ("f5", "2020-01-04", "b", "c", "b", "d_unan"),
    ]
    df = spark.createDataFrame(rows, "fight_id string, fight_date string, fighter1_id string, "
                                     "fighter2_id string, winner_id string, method string")
    df = df.withColumn("fight_date", df["fight_date"].cast("date"))
    got = {r["fight_id"]: (r["f1_elo_pre"], r["f2_elo_pre"])
           for r in ratings.elo_ratings(df).collect()}
    want = brute_force_elo([dict(zip(["fight_id", "fight_date", "fighter1_id", "fighter2_id",
                                      "winner_id", "method"], r)) for r in rows])
    assert got == want
    assert got["f2"][0] == 1516.0
    assert got["f3"] == got["f4"]


def test_opponent_strength_matches_loop(spark, data_dir):
    fights = FightData(spark, data_dir).fights.select(
        "fight_id", "fight_date", "fighter1_id", "fighter2_id", "winner_id", "method").collect()
    pre = brute_force_elo([f.asDict() for f in fights])
    opp, own = {}, {}
    for f in fights:
        r1, r2 = pre[f["fight_id"]]
        for me, mine, theirs in ((f["fighter1_id"], r1, r2), (f["fighter2_id"], r2, r1)):
            opp.setdefault(me, []).append(theirs)
            own[me] = max(own.get(me, mine), mine)
    got = {r["fighter_id"]: r for r in jobs.opponent_elo_strength(spark, data_dir).collect()}
    assert got.keys() == opp.keys()
    for k, vals in opp.items():
        assert got[k]["n_fights"] == len(vals)
        assert math.isclose(got[k]["mean_opponent_elo"], sum(vals) / len(vals), abs_tol=1e-9)
        assert math.isclose(got[k]["peak_elo_pre"], own[k], abs_tol=1e-9)


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {x: find(x) for x in list(parent)}
    members = {}
    for x, c in comp.items():
        members.setdefault(c, []).append(x)
    smallest = {c: min(v) for c, v in members.items()}
    return {x: (smallest[c], len(members[c])) for x, c in comp.items()}


def test_components_match_union_find(spark, data_dir):
    fights = FightData(spark, data_dir).fights.select("fighter1_id", "fighter2_id").collect()
    want = union_find([(f[0], f[1]) for f in fights])
    got = {r["fighter_id"]: (r["component_id"], r["component_size"])
           for r in jobs.fighter_graph_components(spark, data_dir).collect()}
    assert got == want


def test_components_of_a_long_chain_and_islands(spark):
    # Made-up graph: a 40-node path in scrambled label order, a triangle and a pair.
    chain = [(f"n{(i * 7) % 40:02d}", f"n{((i + 1) * 7) % 40:02d}") for i in range(39)]
    other = [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("y9", "y1")]
    df = spark.createDataFrame(chain + other, "fighter1_id string, fighter2_id string")
    got = {r["fighter_id"]: (r["component_id"], r["component_size"])
           for r in graph.fighter_components(df).collect()}
    assert got == union_find(chain + other)
    assert got["y9"] == ("y1", 2)
