"""Portfolio tables: declared schemas, reading, validation and registration.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading applies
the declared schema to the declared columns (casting where the file stores a
compatible type) and lets extra columns pass through unchanged, so later jobs
see stable types whatever wrote the files.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

_TYPES = {"bigint": LongType(), "string": StringType(), "double": DoubleType(), "timestamp_ntz": TimestampNTZType()}


def _schema(text: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` (built without a running session)."""
    fields = []
    for part in text.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "activities": _schema(
        "activity_id bigint, iati_identifier string, title string, region string, country string, "
        "country_code string, sector string, modality string, status string, planned_years double, "
        "actual_years double, delay_years double, opened_at timestamp_ntz, value_usd double, "
        "lat double, lon double, last_updated timestamp_ntz"
    ),
    "commitments": _schema(
        "activity_id bigint, txn_ref string, txn_date string, region string, country string, "
        "country_code string, modality string, sector string, value_usd double, currency string, "
        "published_at timestamp_ntz"
    ),
    "disbursements": _schema(
        "disbursement_id bigint, activity_id bigint, paid_at timestamp_ntz, channel string, "
        "value_usd double, currency string, recorded_at timestamp_ntz"
    ),
    "countries": _schema(
        "country_code string, country_name string, region string, centroid_lat double, centroid_lon double"
    ),
    "sectors": _schema("sector_code bigint, sector_name string, sector_group string"),
}

# Columns the dashboard jobs cannot run without.  Disbursements may have any schema.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "activities": (
        "activity_id", "region", "country", "sector", "modality", "status", "planned_years",
        "actual_years", "opened_at", "value_usd", "lat", "lon",
    ),
    "commitments": ("txn_date", "region", "country", "modality", "sector", "value_usd"),
    "disbursements": (),
}

PORTFOLIO_TABLES = ("activities", "commitments", "disbursements")


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def require_columns(df: DataFrame, columns, what: str = "table") -> None:
    """Raise ValueError naming every required column that ``df`` lacks."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def _apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast declared columns to their declared types; other columns pass through."""
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for f in df.schema.fields:
        want = declared.get(f.name)
        if want is None or want == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(want).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str | None = None, check: bool = True) -> DataFrame:
    """Read one Parquet table; with a known ``name`` apply its declared schema.

    When ``check`` is set the table's required columns must all be present.
    """
    df = spark.read.parquet(path)
    if name in SCHEMAS:
        if check:
            require_columns(df, REQUIRED_COLUMNS.get(name, ()), what=name)
        df = _apply_schema(df, SCHEMAS[name])
    return df


@dataclass
class Portfolio:
    """The loaded tables, by name."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def names(self) -> list[str]:
        return sorted(self.tables)


def load_portfolio_tables(
    spark: SparkSession,
    data_dir: str,
    names=PORTFOLIO_TABLES,
    register: bool = True,
    persist: bool = False,
) -> Portfolio:
    """Read the named tables, validate them all, and register each as a temp view.

    Every table is checked before any error is raised, so one error names the
    missing columns of all tables.
    """
    problems = []
    tables: dict[str, DataFrame] = {}
    for name in names:
        df = spark.read.parquet(table_path(data_dir, name))
        missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in set(df.columns)]
        if missing:
            problems.append(f"{name} lacks {', '.join(missing)}")
            continue
        if name in SCHEMAS:
            df = _apply_schema(df, SCHEMAS[name])
        tables[name] = df
    if problems:
        raise ValueError("missing required column(s): " + "; ".join(problems))
    for name, df in tables.items():
        if persist:
            df = df.persist()
            tables[name] = df
        if register:
            df.createOrReplaceTempView(name)
    return Portfolio(tables)


def portfolio_summary(portfolio: Portfolio) -> DataFrame:
    """One row per loaded table: name, stored row count and column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in sorted(portfolio.tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
