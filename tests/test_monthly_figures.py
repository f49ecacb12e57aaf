"""Monthly figures, published at once and month by month.  The hand-written ratings are made up for the test."""

import datetime as dt

import pytest

from conftest import assert_same_rows, data_dir, duck
from marquee import schemas
from marquee.plans.monthly_figures import RESTATED_MONTHLY_FIGURES_SQL, publish_months, published_figures, restated_monthly_figures
from marquee.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_match_sql(spark, folder):
    assert_same_rows(restated_monthly_figures(spark, data_dir(folder)), duck(data_dir(folder)), RESTATED_MONTHLY_FIGURES_SQL)


def test_late_ratings_restate_a_month_and_leave_its_versions(spark, tmp_path):
    def at(month, day):
        return dt.datetime(2020, month, day, tzinfo=dt.timezone.utc)

    table = str(tmp_path / "figures")
    ratings = [(1, 7, 4.0, at(1, 31), at(1, 31)), (2, 7, None, at(1, 5), at(2, 1)), (2, 8, None, at(1, 5), at(1, 6)), (3, 7, 9.0, None, at(1, 6))]
    january, february = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    want = {(january, 7, february, 1, 4.0), (january, 8, february, 1, None)}
    for through, later, added in [
            (dt.date(2020, 2, 20), [], set()),
            (dt.date(2020, 3, 1), [(4, 7, 1.0, at(1, 2), at(2, 29))], {(january, 7, dt.date(2020, 3, 1), 3, 2.5)}),
            (dt.date(2020, 3, 1), [], set()),  # the same day once more
            (dt.date(2020, 5, 1), [(4, 7, 1.0, at(1, 2), at(4, 1)), (4, 7, 3.0, at(3, 2), at(3, 2))],
             {(january, 7, dt.date(2020, 5, 1), 4, 2.0), (dt.date(2020, 3, 1), 7, dt.date(2020, 4, 1), 1, 3.0)})]:
        ratings += later
        want |= added
        publish_months(spark, table, spark.createDataFrame(ratings, schemas.RATINGS), through)
        got = list(map(tuple, published_figures(spark, table).collect()))
        assert set(got) == want and len(got) == len(want)


def test_publishing_in_steps_equals_publishing_at_once(spark, tmp_path):
    ratings = tables.ratings(spark, data_dir("sf0.001"))
    table = str(tmp_path / "figures")
    days = sorted({r.published_on for r in restated_monthly_figures(spark, data_dir("sf0.001")).select("published_on").distinct().collect()})
    for day in [*days[::6], None]:
        arrived = ratings if day is None else ratings.where(f"ingested_at < '{day} 00:00:00+00:00'")
        publish_months(spark, table, arrived, day)
    assert len(days) > 6
    assert_same_rows(published_figures(spark, table), duck(data_dir("sf0.001")), RESTATED_MONTHLY_FIGURES_SQL)
