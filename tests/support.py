"""Helpers for building test inputs and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newstide.schema import RECORD_FIELDS
from newstide.sources.tables import TABLE_SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def names(*topics: str) -> str:
    """Build a name list that mentions each topic once."""
    return ";".join(
        f"{topic},{10 * position}" for position, topic in enumerate(topics, 1)
    )


def record(date_text: str | None, all_names: str | None, **fields) -> dict:
    defaults = {"arrived_at": utc("2020-01-01")}
    return {**defaults, "date_text": date_text, "all_names": all_names, **fields}


def line(
    date_text: str | None, all_names: str | None, width: int = 27, **fields
) -> str:
    """Build a raw tab-separated line, truncated or padded to ``width`` fields."""
    values = {"date_text": date_text, "all_names": all_names, **fields}
    cells = [str(values.get(name) or "") for name in RECORD_FIELDS]
    return "\t".join((cells + ["surplus"] * width)[:width])


def write_record_file(root: Path, name: str, lines: Iterable[str]) -> None:
    root.mkdir(parents=True, exist_ok=True)
    (root / f"{name}.gkg.csv").write_bytes(
        "".join(f"{text}\n" for text in lines).encode()
    )


def make_arrow_table(
    rows: Iterable[Mapping | tuple], schema: StructType | str
) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_records_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, TABLE_SCHEMAS["news_records"])


def write_archive(table_dir: Path, **tables: Iterable) -> str:
    """Write the given rows as a Parquet archive; omitted tables are written empty."""
    table_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_dir / f"{name}.parquet",
        )
    return str(table_dir)


def _get_stages(spark: SparkSession, job_group: str) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def _run_in_job_group(spark: SparkSession, action: Callable[[], object]) -> str:
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return job_group


def count_rows_scanned(spark: SparkSession, job_group: str) -> int:
    """Return the number of rows read from files by a job group's completed jobs."""
    return sum(stage.inputRecords() for stage in _get_stages(spark, job_group))


def measure_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows it read from files."""
    return count_rows_scanned(spark, _run_in_job_group(spark, action))


def measure_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle records it wrote."""
    stages = _get_stages(spark, _run_in_job_group(spark, action))
    return sum(stage.shuffleWriteRecords() for stage in stages)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, value) for value in row if not isinstance(value, float)
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, converting structs to tuples and timestamps to UTC."""
    return sorted(
        (_normalize_value(row) for row in df.toArrow().to_pylist()), key=_row_sort_key
    )


def run_sql(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an archive and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        relation = connection.sql(sql)
        rows = [
            tuple(_normalize_value(value) for value in row)
            for row in relation.fetchall()
        ]
        return list(relation.columns), sorted(rows, key=_row_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_matches_sql(df: DataFrame, sql: str, table_dir: str) -> None:
    columns, expected = run_sql(sql, table_dir)
    actual = collect_sorted_rows(df)
    assert df.columns == columns
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
