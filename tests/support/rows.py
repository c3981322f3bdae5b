"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsieve.sources.tables import SCHEMAS


def at(days: float = 0, **delta: float) -> datetime:
    """Return a test timestamp at the given offset from 2025-03-01 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days, **delta)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from tuples, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is an input table name or a DDL string."""
    return SparkSession.active().createDataFrame(create_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet and return the folder path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def evaluate(expression, values: Iterable, value_type: str = "string") -> list:
    """Evaluate an expression with ``values`` as column ``x`` and return the results in input order."""
    input_df = create_df(f"n int, x {value_type}", enumerate(values))
    result_df = (
        input_df.selectExpr("n", expression)
        if isinstance(expression, str)
        else input_df.select("n", expression)
    )
    return [
        result for _, result in sorted(collect_tuples(result_df.toDF("n", "result")))
    ]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with floats rounded to nine decimal places."""
    actual_counts = Counter(
        map(
            _normalize_value,
            actual if isinstance(actual, list) else collect_tuples(actual),
        )
    )
    expected_counts = Counter(map(_normalize_value, expected))
    missing = list((expected_counts - actual_counts).elements())
    extra = list((actual_counts - expected_counts).elements())
    if missing or extra:
        raise AssertionError(
            f"{len(missing)} missing: {missing[:4]!r:.800}\n{len(extra)} extra: {extra[:4]!r:.800}"
        )


def _normalize_value(value):
    if isinstance(value, (tuple, list)):
        return tuple(map(_normalize_value, value))
    # Add an epsilon so exact binary fractions do not fall on a rounding boundary.
    return round(value + 1e-12, 9) if isinstance(value, float) else value


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def read_file_text(path: Path) -> str:
    """Concatenate the part files of an output directory in file name order."""
    assert path.is_dir(), f"{path} was not written"
    return "".join(part_file.read_text() for part_file in sorted(path.glob("part-*")))


def get_file_sizes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_size for path in folder.rglob("*") if path.is_file()}


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    scheduler = spark._jsc.sc().dagScheduler()
    job_ids = []
    first_job_id = scheduler.numTotalJobs()
    yield job_ids
    job_ids += range(first_job_id, scheduler.numTotalJobs())
