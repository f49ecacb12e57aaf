"""Small hand-made tables for golden and edge tests.

All rows here are made up for the tests.  ``write_tables`` stores them as a
folder of Parquet tables in the layout the analyses read.
"""

import datetime as dt

from marquee import schemas

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

USERS_DAT = """1::M::25::4::01234
2::F::35::7::01234
3::M::18::0::94110
4::M::45::12::94110
5::F::56::1::10001-2345
10::M::30::4::60614"""

MOVIES_DAT = """1::Iron Harbor (1995)::Action|Drama
2::Quiet Rooms: Part II (1998)::Drama|Romance
3::Paper Moons (2000)::Comedy
4::Harbor (1995)::Horror
10::Last Signal (1999)::Action|Sci-Fi
11::Unseen (1997)::Drama"""

RATINGS_DAT = """1::1::5::1000
3::1::4::1001
2::1::1::1002
1::2::5::1003
3::2::5::1004
4::2::4::1005
1::3::5::1006
3::3::4::1007
1::10::4::1008
10::10::5::1009
4::4::2::1010
5::11::5::1011"""


def users_rows(text=USERS_DAT):
    out = []
    for seq, line in enumerate(text.splitlines(), 1):
        uid, gender, age, occ, zipcode = line.split("::")
        out.append((int(uid), gender, float(age), occ, zipcode, seq))
    return out


def movies_rows(text=MOVIES_DAT):
    out = []
    for seq, line in enumerate(text.splitlines(), 1):
        mid, title, genres = line.split("::")
        out.append((int(mid), title, genres, seq))
    return out


def ratings_rows(text=RATINGS_DAT):
    out = []
    for line in text.splitlines():
        uid, mid, rating, secs = line.split("::")
        at = dt.datetime.fromtimestamp(int(secs), dt.timezone.utc)
        out.append((int(uid), int(mid), float(rating), at, at + dt.timedelta(seconds=30)))
    return out


def dat_rows(files: dict[str, str]):
    out = []
    for path, text in files.items():
        for n, line in enumerate(text.split("\n"), 1):
            out.append((path, n, line))
    return out


GOLDEN_FILES = {"drop/b000/users.dat": USERS_DAT, "drop/b000/movies.dat": MOVIES_DAT,
                "drop/b000/ratings.dat": RATINGS_DAT}


def write_tables(spark, folder, users=None, movies=None, ratings=None, dat_lines=None):
    """Write the given rows (defaults: the golden tables) as ``<folder>/<name>.parquet``."""
    tables = {"users": (users if users is not None else users_rows(), schemas.USERS),
              "movies": (movies if movies is not None else movies_rows(), schemas.MOVIES),
              "ratings": (ratings if ratings is not None else ratings_rows(), schemas.RATINGS),
              "dat_lines": (dat_lines if dat_lines is not None else dat_rows(GOLDEN_FILES),
                            schemas.DAT_LINES)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
