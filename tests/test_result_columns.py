"""Test that every query runs on empty tables and returns its declared output schema."""

import configparser
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimbook.plans.catalog import get_all_queries
from claimbook.schemas import INPUT_SCHEMAS

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def promised():
    parser = configparser.ConfigParser()
    parser.read(Path(__file__).with_name("result_columns.ini"))
    assert set(parser["columns"]) <= set(QUERIES)
    return parser["columns"]


@pytest.fixture(scope="module")
def schemas(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name, ddl in INPUT_SCHEMAS.items():
        empty_table = to_arrow_schema(StructType.fromDDL(ddl)).empty_table()
        pq.write_table(empty_table, input_dir / f"{table_name}.parquet")

    def run_and_get_schema(query):
        result_df = query(spark, str(input_dir))
        result_df.collect()
        return result_df.schema

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_and_get_schema, query)
            for name, query in QUERIES.items()
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_declared_schema(name, schemas, promised):
    schema = schemas[name].result()
    if name in promised:
        assert (
            schema.simpleString() == StructType.fromDDL(promised[name]).simpleString()
        )
