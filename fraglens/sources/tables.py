"""Reading and writing the stored tables.

Tables are Parquet folders or files named after the table under one base path.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
Writes never replace the version being read: every refresh writes a new
version (see ``fraglens.sources.versions``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fraglens.sources import versions

PLAYER_LINE = T.StructType([
    T.StructField("sid", T.StringType()),
    T.StructField("tid", T.StringType()),
    T.StructField("pid", T.StringType()),
    T.StructField("players", T.StringType()),
    T.StructField("kd", T.StringType()),
    T.StructField("plus_minus", T.StringType()),
    T.StructField("adr", T.StringType()),
    T.StructField("kast", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("other", T.MapType(T.StringType(), T.StringType())),
])

RESULT_COLUMNS = ["matchid", "timestamp", "name1", "id1", "name2", "id2", "score",
                  "eventname", "eventid", "extra", "seq"]
TOURNAMENT_COLUMNS = ["id", "name", "teams", "prize", "type", "flag", "loc", "timestamp", "seq"]
MATCH_COLUMNS = ["mid", "name1", "id1", "name2", "id2", "time", "eventid", "map", "t1", "t2",
                 "demoid", "mapinfo", "veto", "advstats", "sid", "stats"]

MATCH_SCHEMA = T.StructType([
    T.StructField("mid", T.StringType()),
    T.StructField("name1", T.StringType()),
    T.StructField("id1", T.StringType()),
    T.StructField("name2", T.StringType()),
    T.StructField("id2", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("eventid", T.StringType()),
    T.StructField("map", T.StringType()),
    T.StructField("t1", T.StringType()),
    T.StructField("t2", T.StringType()),
    T.StructField("demoid", T.StringType()),
    T.StructField("mapinfo", T.StringType()),
    T.StructField("veto", T.StringType()),
    T.StructField("advstats", T.BooleanType()),
    T.StructField("sid", T.StringType()),
    T.StructField("stats", T.ArrayType(PLAYER_LINE)),
])

RESULT_SCHEMA = T.StructType([
    T.StructField("matchid", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("name1", T.StringType()),
    T.StructField("id1", T.StringType()),
    T.StructField("name2", T.StringType()),
    T.StructField("id2", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("eventname", T.StringType()),
    T.StructField("eventid", T.StringType()),
    T.StructField("extra", T.StringType()),
    T.StructField("seq", T.LongType()),
])

TOURNAMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("teams", T.StringType()),
    T.StructField("prize", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("loc", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("seq", T.LongType()),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load one stored table from ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the tables under one base path.

    With ``store``, the folder that maintenance jobs write new versions to, a
    table that has a version in force there is read from it. All tables are
    read as they stood together when this object was made, whatever other jobs
    put in force meanwhile; only tables that had no version then are looked up
    again.
    """

    def __init__(self, spark: SparkSession, base: str, store: str | None = None):
        self.spark = spark
        self.base = base
        self.store = store
        self.seen = versions.in_force(spark, store) if store else {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        found = self.version(name)
        return versions.read(self.spark, found) if found else read_table(self.spark, self.base, name)

    def version(self, name: str) -> versions.Version | None:
        """The version of a table in force in the store, if it has one."""
        if self.store and name not in self.seen:
            return versions.in_force(self.spark, self.store).get(name)
        return self.seen.get(name)

    def is_newer(self, name: str, source: str) -> bool:
        """Whether ``name`` has a version in force, and none of ``source`` came into force after it."""
        made, changed = self.version(name), self.version(source)
        return made is not None and (changed is None or versions.made_at(made) > versions.made_at(changed))

    def publish(self, root: str, based_on: Iterable[str] = (),
                **tables: DataFrame | versions.Version) -> dict[str, DataFrame]:
        """Write new versions of some tables under ``root`` and put them in force together.

        Fails without changing anything if another job replaced one of these
        tables, or of those they are ``based_on``, since this object was made.
        """
        written = {name: versions.write(df, root, name) if isinstance(df, DataFrame) else df
                   for name, df in tables.items()}
        versions.put_in_force(self.spark, root, written, self.seen if self.store else {}, based_on)
        return {name: versions.read(self.spark, version) for name, version in written.items()}


def latest_version(spark: SparkSession, store: str, name: str) -> versions.Version | None:
    """The version of a table that is in force under ``store``, if there is one."""
    return versions.in_force(spark, store).get(name)


def save_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``, put it in force and return its path."""
    path = versions.write(df, root, name)
    versions.put_in_force(df.sparkSession, root, {name: path})
    return path
