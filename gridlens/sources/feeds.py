"""Raw feed access with schema validation.

A feed is a parquet file or folder named ``<feed>.parquet`` inside a source
folder.  Before a feed is used its stored schema is compared with the declared
one in :mod:`gridlens.schemas`; a mismatch stops the job instead of letting a
silently widened or renamed column flow into the star schema.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridlens.schemas import FEED_DDL, STAR_FEEDS, struct

#: Footer entry in which Spark keeps the types that parquet itself lacks.
SPARK_TYPES = b"org.apache.spark.sql.parquet.row.metadata"


class FeedSchemaError(ValueError):
    """A feed's stored columns or types differ from its declared schema."""


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def schema_problems(actual: T.StructType, expected: T.StructType) -> list[str]:
    """Differences between a stored and a declared schema (names compared in lower case)."""
    got = {f.name.lower(): f.dataType for f in actual.fields}
    want = {f.name.lower(): f.dataType for f in expected.fields}
    problems = [f"missing column {c}" for c in want if c not in got]
    problems += [f"unexpected column {c}" for c in got if c not in want]
    problems += [
        f"column {c} is {got[c].simpleString()}, expected {t.simpleString()}"
        for c, t in want.items()
        if c in got and got[c] != t
    ]
    return problems


def check_schema(actual: T.StructType, name: str, where: str) -> None:
    problems = schema_problems(actual, struct(FEED_DDL[name]))
    if problems:
        raise FeedSchemaError(f"{where}: " + "; ".join(problems))


def _schema_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Beside each file a digest of the schema in its footer, or of its own path where pyarrow can't open it."""
    for batch in batches:
        files, digests = batch.column(0).to_pylist(), []
        for file in files:
            try:
                system, path = FileSystem.from_uri(file)
                with system.open_input_file(path) as opened:
                    footer = pq.read_metadata(opened)
                # The first line is the object's address.
                kind = f"{str(footer.schema).partition(chr(10))[2]} {(footer.metadata or {}).get(SPARK_TYPES)}"
            except (pa.ArrowException, OSError):
                kind = file
            digests.append(hashlib.sha256(kind.encode()).hexdigest())
        yield pa.RecordBatch.from_pydict({"file": files, "digest": digests})


def stored_schemas(spark: SparkSession, files: list[str]) -> dict[str, T.StructType]:
    """The stored schema of every file, given as in ``DataFrame.inputFiles``.

    One job reads all footers in parallel.  Spark itself then reads the schema of one
    file of each kind found, so types are always those that Spark sees.
    """
    if len(files) > 1:
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
        kinds = dict(listed.mapInArrow(_schema_digests, "file string, digest string").collect())
    else:
        kinds = {file: file for file in files}
    schemas = {kind: spark.read.parquet(unquote(file)).schema for kind, file in {k: f for f, k in kinds.items()}.items()}
    return {file: schemas[kinds[file]] for file in files}


def check_files(spark: SparkSession, name: str, path: str) -> None:
    """Check the stored schema of every file of a feed, as a folder's files can differ."""
    frame = spark.read.parquet(path)
    files = frame.inputFiles()
    if len(files) > 1:
        for file, schema in stored_schemas(spark, files).items():
            check_schema(schema, name, file)
    check_schema(frame.schema, name, path)


def read_feed(spark: SparkSession, source_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw feed with its declared schema.

    With ``validate`` the stored schema of every file is checked first (footer
    reads, no data scan).  The data is then read with the declared schema, so no later
    schema inference runs over the files.
    """
    path = feed_path(source_dir, name)
    if validate:
        check_files(spark, name, path)
    return spark.read.schema(struct(FEED_DDL[name])).parquet(path)


class Feeds:
    """The raw feeds of one source folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str, validate: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.validate = validate
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> Feeds:
        """Feeds given as DataFrames (for example a slice of the rows received so far)."""
        feeds = cls(spark, "", validate=False)
        feeds._cache.update(frames)
        return feeds

    def validate_all(self, names=None) -> None:
        """Check the stored schema of every feed of the star schema before anything is written."""
        for name in names or STAR_FEEDS:
            check_files(self.spark, name, feed_path(self.source_dir, name))

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.source_dir, name, self.validate)
        return self._cache[name]

    @property
    def market_hours(self) -> DataFrame:
        return self.get("market_hours")

    @property
    def series_catalog(self) -> DataFrame:
        return self.get("series_catalog")

    @property
    def market_objects(self) -> DataFrame:
        return self.get("market_objects")

    @property
    def node_prices(self) -> DataFrame:
        return self.get("node_prices")

    @property
    def zone_loads(self) -> DataFrame:
        return self.get("zone_loads")

    @property
    def series_forecasts(self) -> DataFrame:
        return self.get("series_forecasts")

    @property
    def gen_readings(self) -> DataFrame:
        return self.get("gen_readings")

    @property
    def weather(self) -> DataFrame:
        return self.get("weather")
