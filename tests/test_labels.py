"""Tests for score margins and labels, using games small enough to verify by hand."""

import pytest

from seesaw.defaults import LABEL
from seesaw.operators import labels, margins
from seesaw.operators.play_files import parse_play_files
from tests.support import EARLY, LATE, column, make_feed


def scores(game_id, home, away, **overrides):
    return [
        {
            "game_id": game_id,
            "seq": seq,
            "home_score": home_score,
            "away_score": away_score,
            **overrides,
        }
        for seq, (home_score, away_score) in enumerate(zip(home, away, strict=True))
    ]


def plays_from_leads(game_id, *leads, **overrides):
    return scores(
        game_id, [str(20 + lead) for lead in leads], ["20"] * len(leads), **overrides
    )


def plays_from_margin_texts(game_id, *margin_texts):
    return [
        {"game_id": game_id, "seq": seq, "score_margin": text, "home_abbr": "HOM"}
        for seq, text in enumerate(margin_texts)
    ]


def collect_labels(plays_df, **options):
    rows = labels.game_labels(plays_df, **options).collect()
    return {
        row["game_id"]: tuple(row[name] for name in (LABEL, *labels.MEASURES))
        for row in rows
    }


@pytest.mark.usefixtures("any_chunking")
def test_game_labels_match_expected_values(spark):
    plays = [
        *scores(
            "junk",
            [None, "2", None, "7", "7", "x", "7", "9"],
            [None, "0", None, "2", "7", "10", "13", "13"],
        ),
        *plays_from_leads("ties", 3, 0, 3, 0, -1) * 2,
        *plays_from_leads("home all along", 6, 8, 10),
        *plays_from_leads("away all along", -2, -7),
        *plays_from_margin_texts("text", "TIE", "HOM 5", None, "AWY 3", "-4"),
        *scores("silent", [None], [None]),
        *plays_from_leads("refetched", 9, -9, 9, fetched_at=EARLY),
        *plays_from_leads("refetched", 1, 3, fetched_at=LATE),
    ]
    expected = {
        "junk": (True, 5, 6, 1, 3.391165),
        "ties": (False, 3, 1, 1, 1.673320),
        "home all along": (True, 10, 6, 0, 1.632993),
        "away all along": (False, -2, 7, 0, 2.5),
        "text": (False, 5, 4, 1, 3.826225),
        "silent": (None,) * 5,
        "refetched": (False, 3, 1, 0, 1.0),
    }
    assert collect_labels(make_feed(spark, "plays", plays)) == {
        game_id: pytest.approx(row) for game_id, row in expected.items()
    }


def test_threshold_and_clamping_on_plays_without_fetch_times(spark):
    rows = [
        *plays_from_leads("swing", 3, -3),
        *plays_from_leads("home", 6, 8),
        *plays_from_leads("away", -2, -7),
        *scores("silent", [None], [None]),
    ]
    plays_df = make_feed(spark, "plays", rows).select(
        "game_id", "seq", "home_score", "away_score"
    )
    actual = {
        game_id: label[:3]
        for game_id, label in collect_labels(
            plays_df, threshold=3, clamp_leads=True
        ).items()
    }
    assert actual == {
        "swing": (True, 3, 3),
        "home": (False, 8, 0),
        "away": (False, 0, 7),
        "silent": (None,) * 3,
    }


def test_text_margins_are_signed_and_forward_filled(spark):
    plays_df = make_feed(
        spark,
        "plays",
        plays_from_margin_texts("1", "TIE", "HOM 5", None, "AWY 3", "-4"),
    )
    actual = sorted(margins.text_margins(plays_df).collect())
    assert [tuple(row)[2:] for row in actual] == [
        (0, 0),
        (5, 5),
        (5, 5),
        (-3, 8),
        (-4, 8),
    ]
    assert collect_labels(margins.with_summed_leads(plays_df)) == {
        "1": pytest.approx((False, 8, 0, 0, 2.925748))
    }


def test_tie_does_not_count_as_lead_change(spark):
    changes_df = margins.lead_changes(
        make_feed(spark, "plays", plays_from_leads("1", 0, 2, 0, 2, 0, -1, 4))
    )
    assert sorted(map(tuple, changes_df.collect())) == [
        ("1", 5, 1, "away"),
        ("1", 6, 2, "home"),
    ]


def test_label_statistics_include_unlabelled_games_in_rate_but_not_means(spark):
    labels_df = labels.game_labels(
        make_feed(
            spark,
            "plays",
            [*plays_from_leads("1", 6, -8), *scores("2", [None], [None])],
        )
    )
    assert tuple(labels.label_statistics(labels_df).first()) == (
        2,
        1,
        0.5,
        6.0,
        8.0,
        1.0,
        7.0,
    )
    assert tuple(labels.label_statistics(labels_df.limit(0)).first()) == (
        0,
        0,
        0.0,
        None,
        None,
        None,
        None,
    )


def test_histogram_is_centred_on_single_value(spark):
    bins_df = labels.label_histograms(
        labels.game_labels(make_feed(spark, "plays", plays_from_leads("1", 6, -8))),
        bins=4,
    )
    actual = sorted(
        tuple(row)[1:] for row in bins_df.filter("measure = 'home_max_lead'").collect()
    )
    assert actual == [
        (0, 5.5, 5.75, 0),
        (1, 5.75, 6.0, 0),
        (2, 6.0, 6.25, 1),
        (3, 6.25, 6.5, 0),
    ]


def test_parses_each_file_with_its_own_header(spark):
    # The malformed lines are synthetic test data.
    files = [
        {
            "path": "s/play_by_play/001.csv",
            "content": 'SCORE,DESCRIPTION\r\n2,"Dunk, ""and one"""\r\n\r\n3\r\n4,a,b\r\n5,"cut',
        },
        {"path": "s/play_by_play/002.csv", "content": "DESCRIPTION,SCORE\n Layup ,7\n"},
        {"path": "s/play_by_play/003.tmp", "content": "SCORE\n1"},
    ]
    parsed_df = parse_play_files(make_feed(spark, "play_files", files))
    assert sorted(
        map(
            tuple,
            parsed_df.select(
                "game_id", "seq", "home_score", "description", "rejected"
            ).collect(),
        )
    ) == [
        ("001", 1, "2", 'Dunk, "and one"', False),
        ("001", 2, "3", None, False),
        ("001", 3, None, None, True),
        ("001", 4, None, None, True),
        ("002", 1, "7", " Layup ", False),
    ]
    assert column(parsed_df.filter("rejected"), "line", "seq") == ["4,a,b", '5,"cut']
