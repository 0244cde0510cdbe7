"""Test each report on synthetic rows with hand-computed results: ties, nulls, gaps and limits."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimbook.plans.catalog import get_all_queries
from claimbook.schemas import INPUT_SCHEMAS
from tests.support import assert_same_rows

MAY = datetime(2025, 5, 1)
END_OF_MAY = datetime(2025, 5, 31, 23, 59)
JULY = datetime(2025, 7, 1)
VALID_TAX_ID = "11222333000181"


def make_ledger_entry(
    key,
    amount,
    folder="2025_1T2025",
    text="Eventos",
    code=None,
    landed=MAY,
    opening=None,
):
    return "ledger_rows", (folder, landed, key, code, text, opening, amount)


def company(key, name=None, state=None, tax_id=None):
    return "registry_rows", (key, tax_id, name, state, None)


def make_claim(
    key, amount, quarter="1T2022", name="A", state="SP", kind="Coop", tax_id=None
):
    decimal_amount = None if amount is None else Decimal(amount)
    return "staged_claims", (
        key,
        tax_id,
        name,
        state,
        kind,
        quarter,
        2022,
        decimal_amount,
        "x",
    )


def make_quarterly_claims(key, totals):
    return [make_claim(key, amount, quarter) for quarter, amount in totals.items()]


# Maps each query name to (input rows, expected rows).
CASES = {
    "apply_refilings": (
        [
            make_ledger_entry("1", "7", landed=JULY),
            make_ledger_entry("01", "5"),
            make_ledger_entry("2", "3"),
            make_ledger_entry("2", "3", text="Receita", landed=JULY),
            make_ledger_entry("00", "1"),
        ],
        [(1, "1", "1T2025", 7, "Eventos", 2)],
    ),
    "filing_gaps": (
        [
            *(
                make_ledger_entry("1", "1", f"_{quarter}")
                for quarter in ("4T2024", "1T2025", "5T2025")
            ),
            make_ledger_entry("2", "1", text="Receita"),
            *(
                company(*record)
                for record in (("1",), ("2", "OLD"), ("02", "NEW"), ("3",), ("0",))
            ),
        ],
        [("2", "NEW", 1, 1, "4T2024"), ("3", None, 0, 2, "4T2024,1T2025")],
    ),
    "leaf_account_totals": (
        [
            make_ledger_entry("1", "1", code=" 41 "),
            make_ledger_entry("1", "100", code="411", text="Receita"),
            *(make_ledger_entry("1", "2", code="42") for _ in range(2)),
            make_ledger_entry("1", "8", code="421", landed=JULY),
            make_ledger_entry("1", "16"),
        ],
        [("1", "1T2025", 29.0, 28.0, 1)],
    ),
    "quarter_movements": (
        [
            make_ledger_entry("1", "9", "_4T2024", opening="4"),
            make_ledger_entry("1", "0,3", "_1T2025"),
            make_ledger_entry("1", "1", "_2T2025", opening="0.30"),
            make_ledger_entry("1", "5", "_4T2025", opening="2"),
        ],
        [
            ("1", "4T2024", 4.0, 9.0, 5.0, None),
            ("1", "1T2025", 0.0, 0.3, 0.3, None),
            ("1", "2T2025", 0.3, 1.0, 0.7, 0.0),
            ("1", "4T2025", 2.0, 5.0, 3.0, None),
        ],
    ),
    "loss_ratios": (
        [
            make_ledger_entry("1", "999", code="41"),
            *(
                make_ledger_entry("1", amount, code=code, landed=JULY)
                for code, amount in {
                    "31": "100",
                    "311": "100",
                    " 41": "80",
                    "46": "10",
                }.items()
            ),
            make_ledger_entry("2", "-5", code="31"),
            make_ledger_entry("2", "7", code="41"),
            make_ledger_entry("3", "50", code="31"),
            make_ledger_entry("3", "1", landed=JULY),
        ],
        [
            ("1", "1T2025", 100.0, 80.0, 10.0, 0.8, 0.9, 0.8),
            ("2", "1T2025", -5.0, 7.0, 0.0, None, None, 0.8),
            ("3", "1T2025", 0.0, 0.0, 0.0, None, None, 0.8),
        ],
    ),
    "quarter_vintages": (
        [
            make_ledger_entry("1", "4", landed=END_OF_MAY),
            make_ledger_entry("1", "100"),
            make_ledger_entry("2", "6"),
            make_ledger_entry("2", "6", text="Receita", landed=JULY),
            make_ledger_entry("3", "4", landed=JULY),
            make_ledger_entry("1", "0", "_2T2025"),
        ],
        [
            ("1T2025", date(2025, 5, 31), 2, 1, 10.0, None, 1.25),
            ("1T2025", date(2025, 7, 31), 3, 2, 8.0, -2.0, 1.0),
            ("2T2025", date(2025, 5, 31), 1, 0, 0.0, None, None),
        ],
    ),
    "validation_report": (
        [
            make_claim("1", 1, tax_id="11.222.333/0001-81"),
            make_claim("1", 1, tax_id=VALID_TAX_ID),
            make_claim("1", 1, tax_id="11222333000180"),
            make_claim("2", 1, tax_id="1234567000195"),
            make_claim("3", 1, tax_id="0" * 14),
            make_claim(None, 1, tax_id="N/A"),
        ],
        [
            ("valid", 2, 1),
            *(
                (status, 1, 1)
                for status in ("bad_check_digit", "bad_format", "repeated")
            ),
            ("missing", 1, 0),
        ],
    ),
    "match_coverage": (
        [
            *(make_ledger_entry(key, "1") for key in ("01", "0", "2", None)),
            *map(company, ("1", "1", "00", None)),
        ],
        [(2, 4)],
    ),
    "unmatched_companies": (
        [
            make_ledger_entry("1", "1"),
            make_ledger_entry(None, "2"),
            make_ledger_entry("NULL", "3", "2025"),
            make_ledger_entry("0", "x"),
            company("1"),
        ],
        [(None, 2, 5.0, 2, 2), ("", 1, 0.0, 1, 4)],
    ),
    "reconcile_summary": (
        [
            make_ledger_entry("9", "1", text=None),
            *(
                make_ledger_entry(key, amount)
                for key, amount in zip("91233", "x230x", strict=True)
            ),
            *(company("1"), company("2", "B"), company("3", "C", "ND")),
        ],
        [
            ("1T2025", "not_claim", 1, 1.0, 0),
            ("1T2025", "unmatched", 1, 0.0, 1),
            ("1T2025", "no_name", 1, 2.0, 0),
            ("1T2025", "no_state", 1, 3.0, 0),
            ("1T2025", "summarized", 2, 0.0, 1),
        ],
    ),
    "duplicate_claims": (
        [
            make_ledger_entry("1", "2,5", text="EVENTOS"),
            make_ledger_entry("1", "2,5"),
            make_ledger_entry("01", "2.50", text=" Eventos "),
            make_ledger_entry("1", "2.5", landed=JULY),
        ],
        [(2, "1", "1T2025", 3, 2, 5.0)],
    ),
    "expenses_by_description": (
        [
            make_ledger_entry("1", "1", text="eventos \xa0a"),
            make_ledger_entry("0", "2", text=" EVENTOS A"),
            make_ledger_entry("1", "4", text="NA"),
        ],
        [("EVENTOS A", True, 2, 1, 3.0), (None, False, 1, 1, 4.0)],
    ),
    "ranked_spenders": (
        [
            make_claim("1", amount, name=name)
            for name, amount in zip("BACDEF", (4, 4, 3, 1, None, -2), strict=True)
        ],
        [
            (1, "A", "SP", 4.0, True, 0.4),
            (2, "B", "SP", 4.0, True, 0.8),
            (3, "C", "SP", 3.0, True, 1.1),
            (4, "D", "SP", 1.0, True, 1.2),
            (5, "E", "SP", 0.0, True, 1.2),
            (6, "F", "SP", -2.0, False, 1.0),
        ],
    ),
    # The amounts 3 and -3 are exactly three standard deviations from their group mean.
    "expense_outliers": (
        [
            *(make_claim("1", amount) for amount in [-16] + [0] * 15),
            *(make_claim("1", amount, name="B") for amount in [3, -3] + [0] * 17),
        ],
        [(1, "A", "SP", -16, -3.75)],
    ),
    "company_history": (
        [
            make_claim("1", 1, "2T2022", name="B"),
            make_claim("1", 1, "2T2022", name="IGNORED"),
            *(
                make_claim("1", 1, quarter, name=None)
                for quarter in ("3T2021", "1T2022", "4T2022")
            ),
        ],
        [
            ("1", 1, None, None, "SP", "Coop", "3T2021", "2T2022", 2),
            ("1", 2, None, "B", "SP", "Coop", "2T2022", "4T2022", 1),
            ("1", 3, None, None, "SP", "Coop", "4T2022", None, 1),
        ],
    ),
    "expense_facts": (
        [
            make_ledger_entry("1", "1", "9"),
            make_ledger_entry("1", "2", text="Receita"),
            make_ledger_entry("0", "3"),
            make_ledger_entry(None, "4"),
        ],
        [
            (1, None, "1T2025", 2025, 3, "Eventos"),
            (2, None, "1T2025", 2025, 4, "Eventos"),
            (3, "1", None, 9, 1, "Eventos"),
        ],
    ),
    "fact_with_company": (
        [
            make_claim("1", 1, name=None),
            make_claim("1", 2, name="LATER"),
            make_claim(None, 3),
        ],
        [
            ("1", "1T2022", 2022, amount, "x", None, None, "SP", "Coop")
            for amount in (1, 2)
        ],
    ),
    "union_periods": (
        [
            make_claim("1", 1),
            make_claim("1", 1),
            make_ledger_entry("01", "2", "2022_1T2022"),
            make_ledger_entry("1", "3", text="x"),
        ],
        [("1", "1T2022", 2022, 1, "x")] * 2 + [("1", "1T2022", 2022, 2, "Eventos")],
    ),
    "registry_conflicts": (
        [
            company("1", "A", None, "11.222.333/0001-81"),
            company("01", "A", None, VALID_TAX_ID),
            company("2", "A", None, VALID_TAX_ID),
            company("3", "OLD", "SP", "12"),
            company("3", "B", "SP", "12"),
            company("4", "B", "SP", "12"),
        ],
        [
            ("1", "repeated_key", 2),
            ("3", "conflicting_key", 2),
            *((key, "shared_tax_id", 2) for key in "12"),
            *((key, "shared_name", 2) for key in "34"),
        ],
    ),
    "market_average": (
        [
            make_ledger_entry("1", "0.1"),
            make_ledger_entry("2", "0.2"),
            make_ledger_entry(None, "0.1"),
            make_ledger_entry("0", "0.2"),
            make_ledger_entry("1", "9", "x"),
        ],
        [("1T2025", 3, 0.6, 0.2, 1)],
    ),
    "quarterly_statistics": (
        [
            *make_quarterly_claims(
                "1", {"1T2022": 5, "4T2021": 5, "3T2022": 2, "1T2020": 0, "1T": 9}
            ),
            make_claim("2", 7),
        ],
        [("1", 4, 3.0, 3.5, math.sqrt(6), "4T2021"), ("2", 1, 7.0, 7.0, 0.0, "1T2022")],
    ),
    "company_growth": (
        make_quarterly_claims(
            "1", {"1T2021": 1000, "4T2021": 2000, "1T2022": "1999.9"}
        ),
        [
            ("1", "1T2021", 1000.0, None, None, None, None),
            ("1", "4T2021", 2000.0, None, None, None, None),
            ("1", "1T2022", 1999.9, 2000.0, 1000.0, -0.01, None),
        ],
    ),
    "growth_leaders": (
        [
            *make_quarterly_claims("9", {"4T2021": 2000, "2T2022": "1000.01"}),
            *make_quarterly_claims("10", {"4T2021": 2000, "2T2022": 1000}),
            *make_quarterly_claims("8", {"4T2021": 1000, "2T2022": 5000}),
        ],
        [
            ("4T2021", "2T2022", 1, "10", 2000.0, 1000.0, -50.0),
            ("4T2021", "2T2022", 2, "9", 2000.0, 1000.01, -50.0),
        ],
    ),
    "above_market_streaks": (
        [
            *make_quarterly_claims(
                "1", {"2T2021": 2, "4T2021": 3, "1T2022": 4, "2T2022": 1}
            ),
            *make_quarterly_claims(
                "2", dict.fromkeys(("2T2021", "4T2021", "1T2022", "2T2022"), 1)
            ),
        ],
        [("1", "4T2021", "1T2022", 2, 7.0)],
    ),
    "company_year_sheet": (
        make_quarterly_claims(
            "1",
            {
                "1T2020": 0,
                "2T2020": 2,
                "3T2020": 3,
                "4T2020": 4,
                "1T2021": 5,
                "2T2021": None,
            },
        ),
        [
            ("1", 2020, 0.0, 2.0, 3.0, 4.0, True),
            ("1", 2021, 5.0, None, None, None, False),
        ],
    ),
    "company_trends": (
        [
            *make_quarterly_claims("1", {"4T2021": 10, "1T2022": 12, "4T2022": 18}),
            *make_quarterly_claims(
                "2", dict.fromkeys(("1T2022", "2T2022", "3T2022"), "0.1")
            ),
            *make_quarterly_claims("3", {"1T2022": 1, "2T2022": 2}),
        ],
        [("1", 3, 2.0, 20.0, 1.0), ("2", 3, 0.0, 0.1, None)],
    ),
    "expense_cube": (
        [make_claim("1", 3, state=None), make_claim(None, 5, state=None)],
        [
            (grouping_id, None, kind, quarter, 2, 1, 8.0, 8.0)
            for grouping_id, (kind, quarter) in enumerate(
                [("Coop", "1T2022"), ("Coop", None), (None, "1T2022"), (None, None)] * 2
            )
        ],
    ),
    "state_leaders": (
        [
            *(make_claim(key, 2) for key in ("5", "6", "7", "8", "9", "10")),
            make_claim("1", -2),
            make_claim("1", 0, state="RJ"),
            make_claim("1", 9, state="ND"),
        ],
        [
            *(
                ("SP", 2022, rank, key, 2.0, 0.2)
                for rank, key in enumerate(("10", *"5678"), 1)
            ),
            ("RJ", 2022, 1, "1", 0.0, None),
        ],
    ),
    "market_concentration": (
        [
            make_claim(str(key), amount)
            for key, amount in enumerate((5, 1, 1, 1, 1, 1, 0, -3))
        ],
        [("SP", "1T2022", 6, 10.0, 0.9, 0.3, 1)],
    ),
    "peer_comparison": (
        [
            *(make_claim(str(key), amount) for key, amount in enumerate((1, 1, 2, 4))),
            make_claim("9", 9, kind="ND"),
        ],
        [
            (str(key), "Coop", "1T2022", total, 4, 2.0, 1.5, share_below, total == 4)
            for key, (total, share_below) in enumerate(
                [(1.0, 0.0), (1.0, 0.0), (2.0, 0.5), (4.0, 0.75)]
            )
        ],
    ),
}


def run(name, spark, folder):
    """Write the case's input tables with rows numbered from 1, then run and collect the query."""
    for table_name in ("ledger_rows", "registry_rows", "staged_claims"):
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
        table_rows = (
            values for target, values in CASES[name][0] if target == table_name
        )
        records = [
            dict(zip(schema.names, (n, *row), strict=True))
            for n, row in enumerate(table_rows, 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
        )
    return get_all_queries()[name](spark, str(folder)).collect()


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the queries concurrently, since each mostly waits on small Spark jobs."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run, name, spark, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(name, outcomes):
    assert_same_rows(outcomes[name].result(), CASES[name][1])
