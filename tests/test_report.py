import json
from collections import Counter

import pytest
from courtside.plans import report
from courtside.schema import CSV_FILES, SCHEMAS, struct_of
from courtside.sources.csv_files import read_box_score_csv_by_value, write_box_score_csv


def test_inference_keeps_text_and_empty_counters(spark, scratch):
    # Made-up lines whose names, jerseys and times all look like numbers or dates.
    names = [name for name, _t, _l in SCHEMAS["player_stats"]]
    rows = [
        tuple({"game_id": 5_000_000_000 + i, "team": "1e3", "jersey": f"0{i}", "player": f"00{i}", "minutes": "12:30",
               "starter": "2024-01-01", "fg2_pct": "1", "points": i, "plus_minus": -i}.get(n) for n in names)
        for i in range(4)
    ]
    table = spark.createDataFrame(rows, struct_of(SCHEMAS["player_stats"]))
    write_box_score_csv(table, "player_stats", f"{scratch}/lines")
    back = read_box_score_csv_by_value(spark, "player_stats", f"{scratch}/lines")
    assert Counter(map(tuple, back.collect())) == Counter(rows)
    assert {n: t for n, t in back.dtypes if n in ("player", "assists", "game_id")} == {
        "player": "string", "assists": "int", "game_id": "bigint"}


def test_broken_configurations_are_refused():
    good = json.loads(report.project_configuration())["output_headers"]
    assert [file for file, _ in report.csv_layout(report.project_configuration()).values()] == [
        f"{stem}.csv" for stem in CSV_FILES.values()]
    for bad in (
        {k: v for k, v in list(good.items())[:2]},
        {k: v[:-1] for k, v in good.items()},
        {k: [v[1].upper(), *v[1:]] for k, v in good.items()},
        {f"../{k}": v for k, v in good.items()},
    ):
        with pytest.raises(ValueError):
            report.csv_layout(json.dumps({"output_headers": bad}))
