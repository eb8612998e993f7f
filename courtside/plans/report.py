"""The season report: crawl, write the CSV files as configured, read them back, analyse.

The configuration is JSON text. Its ``output_headers`` maps the names of three CSV
files to the labels of their columns, in the order in which they are written: the
games, the player lines, then the team totals. Other settings are ignored.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import players, referees, teams
from courtside.plans import ingest
from courtside.schema import CSV_FILES, SCHEMAS
from courtside.sources.csv_files import read_box_score_csv_by_value, write_box_score_csv
from courtside.sources.tables import crawl_ranges, page_captures
from courtside.workspace import fresh_folder


def project_configuration() -> str:
    """The configuration with the project's own file names and labels."""
    headers = {
        f"{stem}.csv": [label for _name, _type, label in SCHEMAS[table]] for table, stem in CSV_FILES.items()
    }
    return json.dumps({"output_headers": headers}, ensure_ascii=False, indent=2)


def read_configuration(spark: SparkSession, path: str) -> str:
    """The text of a configuration file in any storage that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def csv_layout(configuration: str) -> dict[str, tuple[str, dict[str, str]]]:
    """File name and label of every column for the tables games, player_stats, team_stats."""
    files = json.loads(configuration)["output_headers"]
    if len(files) != len(CSV_FILES):
        raise ValueError(f"output_headers names {len(files)} files, not {len(CSV_FILES)}")
    layout = {}
    for table, (file, labels) in zip(CSV_FILES, files.items()):
        names = [name for name, _type, _label in SCHEMAS[table]]
        # Spark tells columns apart without regard to case.
        if len(labels) != len(names) or len({label.lower() for label in labels}) != len(names):
            raise ValueError(f"{file} needs {len(names)} different labels")
        if "/" in file or file in (".", ".."):
            raise ValueError(f"{file!r} is no file name")
        layout[table] = file, dict(zip(names, labels))
    return layout


def season_report(
    ranges: DataFrame, captures: DataFrame, out_dir: str, configuration: str | None = None
) -> DataFrame:
    """The five top-20 player boards of a crawl, by way of its CSV files.

    Writes to ``out_dir``: ``crawl`` (the crawl job's tables, rejects with their
    reasons among them), ``csv`` (the three files as configured), ``team_avg_points``
    and ``referee_ranking``. File names and labels never change the results.
    """
    spark = ranges.sparkSession
    layout = csv_layout(configuration or project_configuration())
    ingest.run_ingest(ranges, captures, f"{out_dir}/crawl")
    tables = {}
    for table, (file, headers) in layout.items():
        path = f"{out_dir}/csv/{file}"
        crawled = ingest.read_output(spark, f"{out_dir}/crawl", table)
        write_box_score_csv(crawled, table, path, headers=headers)
        tables[table] = read_box_score_csv_by_value(spark, table, path, headers)
    games, totals = tables["games"], tables["team_stats"]
    teams.team_avg_points(totals).write.parquet(f"{out_dir}/team_avg_points")
    fouls = referees.referee_total_fouls(games, totals)
    referees.referee_ranking(fouls, 1000).write.parquet(f"{out_dir}/referee_ranking")
    return players.top_players(tables["player_stats"], 20)


def stored_season_report(spark: SparkSession, folder: str) -> DataFrame:
    """The season report of a data folder's crawl ranges and captures."""
    return season_report(
        crawl_ranges(spark, folder), page_captures(spark, folder), fresh_folder(spark, "season")
    )
