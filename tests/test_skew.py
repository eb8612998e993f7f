"""A player holding a third of all lines: results stay exact and the hot key is split."""

import pytest
from pyspark.sql import functions as F

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _lines(spark, n=30000):
    # Made-up lines: player HOT has every third line, the rest spread over 500 names.
    ids = spark.range(n).repartition(8)
    player = F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("P"), (F.col("id") % 500).cast("string")))
    cols = {c: (F.col("id") % 7).cast("int") for c in
            ["points", "reb_total", "assists", "steals", "blocks", "turnovers", "fg2_att", "fg3_att",
             "fg2_made", "fg3_made", "ft_att", "ft_made", "plus_minus"]}
    return ids.select(F.col("id").alias("game_id"), F.lit("T").alias("team"), player.alias("player"),
                      *[v.alias(k) for k, v in cols.items()])


def _check_counts(joined):
    got = {r["player"]: (r["n"], r["gp"]) for r in
           joined.groupBy("player").agg(F.count(F.lit(1)).alias("n"), F.max("games_played").alias("gp")).collect()}
    assert got["HOT"] == (10000, 10000)
    assert all(n == gp for n, gp in got.values())


def test_fouls_join_splits_a_game_exported_many_times(skew_session):
    from courtside.operators import referees

    spark = skew_session
    # Made-up exports: game 0 is stored 10,000 times, 20,000 other games once.
    ids = spark.range(30000).repartition(8)
    game = F.when(F.col("id") < 10000, F.lit(0)).otherwise(F.col("id")).cast("long")
    # Every row carries its own text, so shuffle sizes follow row counts.
    text = F.sha2(F.col("id").cast("string"), 256)
    games = ids.select(
        game.alias("game_id"), F.lit("H").alias("home_team"), F.lit(1).alias("home_score"),
        F.lit("A").alias("away_team"), F.lit(0).alias("away_score"),
        *[F.lit(None).cast("string").alias(c) for c in ["home_periods", "away_periods", "played_at",
          "referee_1", "referee_2", "referee_3"]],
        text.alias("venue"), text.alias("address"),
    )
    totals = spark.range(20001).select(
        F.when(F.col("id") == 20000, F.lit(0)).otherwise(F.col("id") + 10000).alias("game_id"),
        F.lit("H").alias("team"), F.lit(3).alias("fouls"),
    )
    joined = referees.home_fouls_join(games, totals)
    assert joined.where("game_id = 0 AND home_fouls = 3").count() == 10000
    rows = joined.collect()
    assert len(rows) == 30000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_attach_per_key_equals_plain_join_in_any_order(spark, monkeypatch, how):
    from courtside.operators import joins

    # Few keys count as frequent, so both ways are taken; key 5 has a row too wide to broadcast.
    monkeypatch.setattr(joins, "FREQUENT", 4)
    key = F.when(F.col("id") % 3 == 0, F.col("id") % 2 + 4).when(F.col("id") % 50 != 1, F.col("id") % 400)
    big = spark.range(3000).select(key.alias("k"), F.col("id").alias("v"))
    text = F.when(F.col("id") == 5, F.repeat(F.lit("x"), F.lit((64 << 20) // 4))).otherwise("y")
    small = spark.range(300).select(F.col("id").cast("int").alias("k"), F.array(text).alias("w"))

    def rows(df):
        if how in ("inner", "left"):
            df = df.withColumn("w", F.length(F.get("w", F.lit(0))))
        return sorted(map(tuple, df.collect()), key=str)

    plain = rows(big.join(small, ["k"], how))
    shuffled = big.orderBy(F.desc("v")).repartition(7)
    assert rows(joins.attach_per_key(big, small, ["k"], broadcast_rows=0, how=how)) == plain
    assert rows(joins.attach_per_key(shuffled, small, ["k"], broadcast_rows=0, how=how)) == plain
    assert rows(joins.attach_per_key(big, small.where("k <> 5"), ["k"], how=how)) == rows(
        big.join(small.where("k <> 5"), ["k"], how))


def test_latest_capture_of_a_url_fetched_a_third_of_the_time(spark):
    import datetime

    from courtside.operators import crawl
    from courtside.schema import CAPTURE_SCHEMA

    t0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    # Made-up fetches: every third one is of the same URL; the newest of those has capture id 2997.
    ids = spark.range(3000).repartition(8)
    url = F.when(F.col("id") % 3 == 0, F.lit("https://example.test/game/1")).otherwise(
        F.concat(F.lit("https://example.test/game/"), (F.col("id") + 10).cast("string")))
    caps = ids.select(
        F.col("id").alias("capture_id"), url.alias("url"), F.lit(200).alias("status"),
        (F.lit(t0) + F.make_interval(mins=F.col("id").cast("int"))).alias("fetched_at"),
        F.sha2(F.col("id").cast("string"), 256).alias("html"),
    )
    caps = spark.createDataFrame(caps.rdd, CAPTURE_SCHEMA)
    latest = crawl.latest_capture(caps)
    hot = latest.where("url = 'https://example.test/game/1'").first()
    assert hot["capture_id"] == 2997 and latest.count() == 2001
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
