"""The five classic analyses on a small hand-made fixture, checked row by row."""

import pytest

from fixtures import write_tables
from marquee.plans import activity, bands, catalog, enriched, jobs, profiles


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("golden"))


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_active_users_excludes_exact_threshold(spark, golden):
    assert rows(activity.active_users(spark, golden, n=2), ["user_id"]) == [(1, 4), (3, 3)]


def test_genres_of_titles_matches_substrings(spark, golden):
    request = "Iron Harbor (1995),Paper Moons (2000)"
    got = catalog.genres_of_titles(spark, golden, request=request).collect()
    assert [r.genres for r in got] == ["Action,Comedy,Drama,Horror"]


def test_genres_of_titles_exact_mode(spark, golden):
    got = catalog.genres_of_titles_exact(
        spark, golden, titles=["Iron Harbor (1995)", "Paper Moons (2000)"]).collect()
    assert [r.genres for r in got] == ["Action,Comedy,Drama"]


def test_genres_of_titles_without_match_gives_no_row(spark, golden):
    assert catalog.genres_of_titles(spark, golden, request="Nothing").count() == 0


def test_youngest_zipcodes_lists_highest_first(spark, golden):
    got = rows(profiles.youngest_zipcodes(spark, golden, k=3), ["position"])
    assert got == [("94110", 31.5, 1), ("01234", 30.0, 2), ("60614", 30.0, 3)]


def test_top_raters_breaks_ties_by_id_text(spark, golden):
    got = rows(enriched.top_raters(spark, golden, k=4), ["position"])
    assert got == [(1, 25.0, "M", 4, 1), (3, 18.0, "M", 3, 2), (4, 45.0, "M", 2, 3),
                   (10, 30.0, "M", 1, 4)]


def test_top_raters_with_ties_finishes_the_group(spark, golden):
    got = rows(enriched.top_raters_with_ties(spark, golden, k=4), ["rank", "user_id"])
    assert [r[0] for r in got] == [1, 3, 4, 2, 5, 10]
    assert [r[4] for r in got] == [1, 2, 3, 4, 4, 4]


def test_rating_band_from_male_users(spark, golden):
    got = rows(bands.movies_in_rating_band(spark, golden), ["position"])
    assert got == [(10, "Last Signal (1999)", "Action|Sci-Fi", "4.50", 1),
                   (1, "Iron Harbor (1995)", "Action|Drama", "4.50", 2),
                   (2, "Quiet Rooms: Part II (1998)", "Drama|Romance", "4.67", 3)]


def test_jobs_from_delivered_lines_agree(spark, golden, tmp_path):
    assert rows(jobs.active_users_job(spark, golden, n=2, out=str(tmp_path / "a")),
                ["user_id"]) == [(1, 4), (3, 3)]
    band = rows(jobs.movies_in_rating_band_job(spark, golden, out=str(tmp_path / "b")),
                ["position"])
    assert [r[0] for r in band] == [10, 1, 2]
    written = sorted(r.value for r in spark.read.text(str(tmp_path / "b" / "result")).collect())
    assert written == sorted([
        "10\tLast Signal (1999)\tAction|Sci-Fi\t4.50",
        "1\tIron Harbor (1995)\tAction|Drama\t4.50",
        "2\tQuiet Rooms: Part II (1998)\tDrama|Romance\t4.67"])


def test_top_raters_report_layout(spark, golden, tmp_path):
    out = str(tmp_path / "report")
    jobs.top_raters_report_job(spark, golden, k=4, out=out)
    lines = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert lines == ["UserId Age Gender \tCount\t",
                     "1 25\t\tM \t4", "3 18\t\tM \t3", "4 45\t\tM \t2", "10 30\t\tM \t1"]


def test_youngest_zipcodes_job_writes_means_and_result(spark, golden, tmp_path):
    out = str(tmp_path / "young")
    got = rows(jobs.youngest_zipcodes_job(spark, golden, k=3, out=out), ["position"])
    assert got == [("94110", 31.5, 1), ("01234", 30.0, 2), ("60614", 30.0, 3)]
    result = [r.value for r in spark.read.text(f"{out}/result").collect()]
    assert result == ["94110\t31.5", "01234\t30.0", "60614\t30.0"]


def test_genres_job_writes_one_line(spark, golden, tmp_path):
    out = str(tmp_path / "genres")
    jobs.genres_of_titles_job(spark, golden, request="Iron Harbor (1995),Paper Moons (2000)",
                              out=out)
    assert [r.value for r in spark.read.text(f"{out}/result").collect()] == [
        "Action,Comedy,Drama,Horror"]


def test_command_line_jobs_read_text_files(spark, tmp_path):
    from fixtures import GOLDEN_FILES
    from marquee.cli import parse_args, run
    for name, text in GOLDEN_FILES.items():
        target = tmp_path / "in" / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(text + "\n")
    inputs = str(tmp_path / "in")
    got = run(spark, parse_args(["active-users", inputs, str(tmp_path / "a"), "--n", "2"]))
    assert rows(got, ["user_id"]) == [(1, 4), (3, 3)]
    band = run(spark, parse_args(["rating-band", inputs, str(tmp_path / "b")]))
    assert [r[0] for r in rows(band, ["position"])] == [10, 1, 2]
    only = str(tmp_path / "in" / "drop" / "b000" / "ratings.dat")
    renamed = tmp_path / "plain.txt"
    renamed.write_text(open(only).read())
    got = run(spark, parse_args(["active-users", str(renamed), str(tmp_path / "c"), "--n", "2",
                                 "--as", "ratings"]))
    assert rows(got, ["user_id"]) == [(1, 4), (3, 3)]
