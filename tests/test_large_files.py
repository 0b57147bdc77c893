"""Tests that splitting large synthetic CSV files across tasks gives the same lines and labels as whole-file reads."""

import random

import pytest
from pyspark.sql.functions import length, lit

from seesaw.operators.play_files import label_files, parse_play_files
from seesaw.operators.sequences import CHUNK_ROWS_SETTING
from seesaw.sources.landing import read_landing_files
from tests.support import assert_same_rows, column

NUM_PLAYS = 3000


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    rng = random.Random(1)
    landing_dir = tmp_path_factory.mktemp("landing")
    descriptions = [
        "",
        "é",
        '"a, ""b"""',
        'stray"',
        "x,too many",
        "inner\rreturn",
        "ends\r",
        "long " * 900,
    ]
    lines = (
        f"{index},{rng.randrange(NUM_PLAYS)},{rng.choices(descriptions, [9, 9, 9, 1, 1, 1, 1, 0.1])[0]}"
        + rng.choice(["\n", "\r\n", "\r\n\r\n\n"])
        for index in range(NUM_PLAYS)
    )
    files = {
        "001": "\N{BYTE ORDER MARK}SCORE,VISITORSCORE,DESCRIPTION\r\n"
        + "".join(lines)
        + "1,2,cut off\r",
        "002": "\n" * 9000 + "SCOREMARGIN\n" + "TIE\n6\n-6\n" * 900,
        "003": "\r\n" * 3000,
        "004": "SCOREMARGIN\n1\n",
    }
    (landing_dir / "2023-24" / "play_by_play").mkdir(parents=True)
    for game_id, content in files.items():
        (landing_dir / "2023-24" / "play_by_play" / f"{game_id}.csv").write_bytes(
            content.encode()
        )
    return str(landing_dir)


def test_split_reads_match_whole_file_lines_and_labels(spark, landing):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set(CHUNK_ROWS_SETTING, "100")
    whole_files_df = read_landing_files(spark, landing, "plays").withColumn(
        "home_abbr", lit("HOM")
    )
    splits_df = read_landing_files(
        session, landing, "plays", whole_file_bytes=999
    ).withColumn("home_abbr", lit("HOM"))
    assert whole_files_df.count() == 4 and splits_df.count() > 50
    assert (
        max(column(splits_df.select(length("content").alias("size")), "size", "size"))
        < 15_000
    )

    lines_df = parse_play_files(splits_df)
    assert_same_rows(lines_df, parse_play_files(whole_files_df))
    valid_rows = lines_df.filter(
        f"game_id = '001' AND NOT rejected AND seq <= {NUM_PLAYS}"
    ).collect()
    assert len(valid_rows) > 0.9 * NUM_PLAYS and all(
        row["seq"] == int(row["home_score"]) + 1 for row in valid_rows
    )
    assert_same_rows(label_files(splits_df), label_files(whole_files_df))
