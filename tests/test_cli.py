from courtside.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert {"top_players", "ingest_game_pages", "export_box_score_csv", "team_ratings",
            "crawl_change_feed", "quarantine_exports", "stored_season_report"} <= set(names)
    assert main(["--list"]) == 0


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    assert main(["team_avg_points", sf0001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_rejects_an_unknown_job():
    assert main(["no_such_job", "/nowhere", "/nowhere"]) == 2
