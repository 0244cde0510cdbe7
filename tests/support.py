"""Helpers to build small inputs and compare results."""

import io
import math
import re
import uuid
import zipfile
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from claimbook.schemas import INPUT_SCHEMAS

LANDED_AT = datetime(2025, 5, 1)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts. Decimal columns also accept ints and strings."""
    struct = StructType.fromDDL(schema)
    decimal_columns = [
        field.name for field in struct if isinstance(field.dataType, DecimalType)
    ]
    records = [
        (
            dict(row)
            if isinstance(row, dict)
            else dict(zip(struct.names, row, strict=True))
        )
        for row in rows
    ]
    for record in records:
        record.update(
            {
                c: Decimal(record[c])
                for c in decimal_columns
                if record.get(c) is not None
            }
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_ledger_df(spark, rows):
    """Build a raw ledger DataFrame from dicts that override the default field values."""
    defaults = {"folder": "2025_1T2025", "landed_at": LANDED_AT, "descricao": "Eventos"}
    records = [
        {"row_id": row_id, **defaults, **row} for row_id, row in enumerate(rows, 1)
    ]
    return make_df(spark, INPUT_SCHEMAS["ledger_rows"], records)


def make_staged_df(spark, rows):
    """Build a consolidated claims DataFrame from dicts that override the default field values."""
    defaults = {
        "reg_ans": "1",
        "razao_social": "ALFA",
        "uf": "SP",
        "trimestre": "1T2022",
        "ano": 2022,
    }
    records = [
        {"line_no": line_no, **defaults, **row} for line_no, row in enumerate(rows, 1)
    ]
    return make_df(spark, INPUT_SCHEMAS["staged_claims"], records)


def evaluate_expression(spark, schema, rows, expr_fn):
    """Evaluate the column expression built by ``expr_fn`` and return its values in row order."""
    df = make_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [value for (value,) in df.coalesce(1).select(expr_fn(*df)).collect()]


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_tree(root, files):
    for path, content in files.items():
        target = Path(root, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return str(root)


def get_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_last_plan(spark):
    """Return the last query's physical plan. Also works for writes, which have no ``explain``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


def collect_stage_metrics(spark, action):
    """Call ``action`` and return the Spark metrics for each stage it executed."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return [stage for stage in stages if stage.numCompleteTasks()]


def get_shuffled_columns(df, capsys):
    """Return the names of all columns shuffled in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_plan(df, capsys)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order: floats within 1e-9, all other values exactly."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    exact_values = [
        repr(_canonicalize(value)) for value in row if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _canonicalize(value):
    return value.as_integer_ratio() if isinstance(value, Decimal | int) else value


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
