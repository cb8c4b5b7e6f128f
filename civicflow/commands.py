"""The stages of a registered dataset as commands.

``python -m civicflow --warehouse DIR [--raw DIR] COMMAND``, where COMMAND is one of

- ``seed``: add the placeholder districts and supervisors that are missing;
- ``run:<dataset>:landing``: count the records of the raw folder and write nothing;
- ``run:<dataset>:landing:write``: land them;
- ``run:<dataset>:staging`` and ``run:<dataset>:core``: load what is new;
- ``checks``: count staged evictions without a business key or with an unknown district.

Each command prints its number of rows.  A failed one ends with a non-zero exit status.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicflow.operators.loads import absent_from
from civicflow.operators.quality import null_and_orphan_counts
from civicflow.plans import evictions, pipeline
from civicflow.plans.registry import EVICTIONS, DatasetSpec, with_raw_dir
from civicflow.session import build_session
from civicflow.sources.csv_landing import profile_csv_folder
from civicflow.sources.tables import append, read_or_empty

DATASETS = {EVICTIONS.name: EVICTIONS}

# Tables of the dimensions, their schemas and keys, and what seeds them.
DIMENSIONS = {
    "core/dim_district": ("district bigint, name string, population int, demographics string", "district",
                          evictions.seed_districts),
    "core/dim_supervisor": ("supervisor_id string, full_name string, district bigint, party string, start_date date, "
                            "end_date date", "supervisor_id", evictions.seed_supervisors),
}


def dimension(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    return read_or_empty(spark, f"{warehouse}/{table}", StructType.fromDDL(DIMENSIONS[table][0]))


def seed(spark: SparkSession, warehouse: str) -> int:
    """Add the seed rows whose keys the dimensions lack; returns how many."""
    added = 0
    for table, (_, key, seeded) in DIMENSIONS.items():
        before = dimension(spark, warehouse, table)
        new = spark.createDataFrame(absent_from(seeded(spark, before), before, key).collect(), before.schema)
        append(new, f"{warehouse}/{table}")
        added += new.count()
    return added


def run_stage(spark: SparkSession, spec: DatasetSpec, stage: str, warehouse: str, run_ts) -> int:
    if stage == "landing":
        return profile_csv_folder(spark, spec.raw_dir).agg(F.sum("rows")).first()[0] or 0
    if stage == "landing:write":
        return pipeline.land(spark, spec, warehouse, run_ts)
    if stage == "staging":
        return pipeline.stage(spark, spec, warehouse, run_ts)
    if stage == "core":
        return pipeline.load(spark, spec, warehouse, dimension(spark, warehouse, "core/dim_district"), run_ts)
    raise ValueError(f"no stage {stage!r}")


def run_command(spark: SparkSession, command: str, warehouse: str, raw_dir: str | None = None, run_ts=None) -> int:
    """Run one command and return its number of rows."""
    run_ts = run_ts or datetime.now(timezone.utc)
    if command == "seed":
        return seed(spark, warehouse)
    if command == "checks":
        staging = read_or_empty(spark, f"{warehouse}/{EVICTIONS.staging_table}", EVICTIONS.staging_schema())
        return sum(null_and_orphan_counts(staging, dimension(spark, warehouse, "core/dim_district")).first())
    kind, _, rest = command.partition(":")
    name, _, stage = rest.partition(":")
    if kind != "run" or name not in DATASETS:
        raise ValueError(f"no command {command!r}")
    if stage.startswith("landing") and not raw_dir:
        raise ValueError(f"{command} needs a raw folder")
    return run_stage(spark, with_raw_dir(DATASETS[name], raw_dir), stage, warehouse, run_ts)


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="civicflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command")
    parser.add_argument("--warehouse", required=True, help="folder of the tables")
    parser.add_argument("--raw", help="folder of the raw files")
    given = parser.parse_args(arguments)
    rows = run_command(build_session(), given.command, given.warehouse, given.raw)
    print(f"{given.command}: {rows} rows")
