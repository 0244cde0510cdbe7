"""Edge-case rows for every input table. All are synthetic, even the malformed and corrupt ones."""

import random
from datetime import datetime
from decimal import Decimal

from tests.support import make_zip

FIRST_ID = 10**12
KEYS = (
    None,
    "",
    "N/A",
    " N/A",
    "0NA",
    "000",
    " ",
    "\xa00901\t",
    "901",
    "902",
    "9.0",
    "É",
    "😀",
)
FOLDERS = (
    "2025_1T2025",
    "2025_3T2025_x",
    "2024_4T2024",
    "2025",
    "2025_",
    "_2T2025",
    "2025_NULL",
    "1234567890_1T2025",
    "007_5T2025",
    "2025_1º tri=a%b",
    "0001_4T0001",
    "2025_" + "L" * 300,
)
QUARTER_LABELS = (
    None,
    "",
    "N/A",
    "1T2021",
    "4T2021",
    "1T2022",
    "1t2022",
    "1T2022 ",
    "5T2022",
    "1T0999",
    "L" * 300,
    "1T\0",
    "__HIVE_DEFAULT_PARTITION__",
)
AMOUNTS = (
    None,
    "",
    "nan",
    " ",
    "0",
    "-0,0000005",
    "1.234",
    "1.234,5",
    "1,234.56",
    "+1.5",
    ",5",
    "5.",
    "1e3",
    "1.234.567",
    "100-",
    "R$ 5",
    "\xa012,5\n",
    "١٢",
    "1e18",
    "1000",
    "-2.000,00",
)
BALANCES = (
    None,
    *map(Decimal, ("0", "-5", "0.005", "0.015", "1000", "1000.000001", "7654321.5")),
)
DESCRIPTIONS = (
    None,
    "",
    "NULL",
    " ",
    "Eventos",
    " eventos\t",
    "SINISTRALIDADE",
    "Convento",
    "ſinistro",
    'sinistro; "a"\r\nb\\',
    "Receita  de\xa0prêmios",
    "evento " * 2000,
)
ACCOUNT_CODES = (None, "", "NA", " ", "4", "41", " 41 ", "411", "42", "5")
COMPANY_NAMES = (
    None,
    "",
    "N/A",
    " ",
    "AB",
    "ABC",
    "abc ",
    "OMEGA SAÚDE LTDA",
    "OMEGA  SAÚDE LTDA.",
    "OMEGA SAÃ\x9aDE LTDA",
    '"Q"; \\ X\r',
    "#1",
)
TAX_IDS = (
    None,
    "N/A",
    " N/A ",
    " ",
    " ISENTO",
    "123",
    "11.111.111/1111-11",
    "11.222.333/0001-81",
    "11222333000262",
    "11.222.333/0001-80",
    "01.234.567/0001-95",
)
STATES = (None, "", "ND", "SP", " SP", "ZZ")
COMPANY_TYPES = (None, "null", "ND", "Cooperativa", "Outra")
TIMESTAMPS = (
    datetime(2025, 6, 29, 23, 59, 59),
    datetime(2025, 6, 30),
    datetime(2025, 8, 1),
)

HEADER = "REG_ANS;DESCRICAO;VL_SALDO_FINAL\n"
VALID_ARCHIVE = make_zip({"a.csv": HEADER + "901;Eventos;1,5\n"})
EDGE_CASE_CSV = (
    '\r\n\n" descricao ";REG_ANS;DESCRICAO;vl_saldo_final\r\n'
    '"Eventos; ""a""\r\nb";0901;other;"1.000,5"\r\n\r\n'
    'Sinistro de 5" ;000\nEventos;1;2;3;\n""\n \nEven\rtos sinistro;N/A;;NULL\n"Eventos" x;902;;7'
)
ARCHIVES = {
    "2025_1T2025_a/A.ZIP": make_zip(
        {"x.CSV": EDGE_CASE_CSV, "x.txt": HEADER, "d/y.csv": HEADER}
    ),
    "2025_1T2025_a/a.zip": VALID_ARCHIVE,
    "2025_2T2025_b/a.zip": VALID_ARCHIVE[:-30],
    "2025_2T2025_b/b.zip": VALID_ARCHIVE,
    "2025_2T2025_c/a.zip": make_zip(
        {"a.csv": HEADER + "1;Eventos;1\n", "b.txt": "abc"}, 0
    ).replace(b"abc", b"abd"),
    "2025_2T2025_d/a.zip": make_zip({}),
    "2025_2T2025_e/a.zip": make_zip(
        {"empty.csv": "", "header.csv": HEADER, "other.csv": "A;B\n1;2"}
    ),
    "2025_3T2025 ç%20[1]/a b.zip": make_zip(
        {"ç.csv": HEADER.encode() + b"901;Eventos \xe7;2\n"}
    ),
    "2025/a.zip": VALID_ARCHIVE,
    "2025_3T2025_f/deeper/a.zip": VALID_ARCHIVE,
    "loose.zip": VALID_ARCHIVE,
    "2025_2T2025//notes.txt": b"",
    "2025_2T2025_g/a.zip": make_zip({"m" * 300 + ".csv": HEADER + "901;Eventos;3\n"}),
    "2025_2T2025_" + "h" * 300 + "/a.zip": VALID_ARCHIVE,
    "../a.zip": VALID_ARCHIVE,
    "loose.zip/a.zip": VALID_ARCHIVE,
    "_2T2025/a.zip": VALID_ARCHIVE,
    "x/_a.zip": VALID_ARCHIVE,
    "x/.a.zip": VALID_ARCHIVE,
}
REGISTRY_FILES = {
    "z/late.csv": (
        b"NOME_FANTASIA;RAZAO_SOCIAL;SG_UF;REGISTRO_CNPJ\nB;A;SP;0901\n;;;902\nC;D;E;F;G\n"
    ),
    "_early.csv": (
        b"DATA_REGISTRO;REGISTRO;CNPJ;NOME;UF\n1;901; ISENTO ;SA\xdaDE;SP\n1;000\n1;;2;X\n"
    ),
    "accent.csv": "REGISTRO;CNPJ;RAZÃO\n903;1;X\n".encode(),
    "marks.csv": b"\xef\xbb\xbf\xef\xbb\xbfUF;REGISTRO;CNPJ;NOME\nSP;904;1;\xf0\x9f\x98\x80\n",
    "mark_in_latin.csv": b"\xef\xbb\xbfA\xed\xa0\x80",
    "empty.csv": b"",
    "s.partial": b"REGISTRO;CNPJ;NOME\n905;1;PARTIAL\n",
    "z//" + "n" * 300: b"REGISTRO;CNPJ;NOME\n906;1;LONG\n",
}
BASE_URL = "https://odd.example.org"
PAGES = {
    f"{BASE_URL}/ledger/": "<a href=2025/>x</a><a href='2025'><a href=999/><a href=/2030/><a href=a1/>",
    f"{BASE_URL}/ledger/999/": None,
    f"{BASE_URL}/ledger/2025/": (
        '<A HREF="1T.v2.ZIP"><a href="2T/"><a href="2T/"><a href="../elsewhere/">'
        "<!-- <a href=9T.zip> --><script>'<a href=8T.zip>'</script><img alt='<a href=7T.zip>'>"
    ),
    f"{BASE_URL}/ledger/2025/2T/": '<a href="z&amp;&#97;.zip"><a href=a.zip><a href=deeper/>',
    f"{BASE_URL}/ledger/elsewhere/": '<a title="a > b" data-href=no.zip\nhref = "./e.zip" href=no.zip>',
    f"{BASE_URL}/twice/ledger/": "<a href=2025/><a href=2025/><a href=2024/>",
    f"{BASE_URL}/twice/ledger/2025/": "<a href=1T.zip>",
    f"{BASE_URL}/twice/ledger/2024/": "<a href=4T.zip>",
    f"{BASE_URL}/registry/": "<a href=a.csv?v=2><a href=METADADOS.csv><abbr href=b.csv><a href=/c.CSV>",
}


def for_table(table_name, columns):
    """Return a table's edge-case rows as dictionaries."""
    choice = random.Random(table_name).choice
    ids = range(FIRST_ID, FIRST_ID + 600)

    def make_company():
        return (
            choice(KEYS),
            choice(TAX_IDS),
            choice(COMPANY_NAMES),
            choice(STATES),
            choice(COMPANY_TYPES),
        )

    def make_ledger_row():
        return map(
            choice,
            (FOLDERS, TIMESTAMPS, KEYS, ACCOUNT_CODES, DESCRIPTIONS, AMOUNTS, AMOUNTS),
        )

    def make_claim():
        return (
            choice(QUARTER_LABELS),
            choice((None, 2022, 2023)),
            choice(BALANCES),
            choice(DESCRIPTIONS),
        )

    rows_by_table = {
        "ledger_rows": ((row_id, *make_ledger_row()) for row_id in (-1, *ids)),
        "claim_labels": (
            (choice(ids[:9]), choice((None, True, False))) for _ in range(20)
        ),
        "registry_rows": ((line_no, *make_company()) for line_no in ids[:40]),
        "staged_claims": ((line_no, *make_company(), *make_claim()) for line_no in ids),
        "registry_files": REGISTRY_FILES.items(),
        "raw_archives": (
            (path, TIMESTAMPS[2] if path.endswith("/A.ZIP") else TIMESTAMPS[0], content)
            for path, content in ARCHIVES.items()
        ),
        "listing_pages": PAGES.items(),
        "landed_files": (
            (f"{BASE_URL}/ledger/", target, 0, TIMESTAMPS[0])
            for target in ("2025_2T/a.zip", "2025_2T/a.zip", "2025_1T/1T.v2.zip")
        ),
    }
    return [dict(zip(columns, row, strict=True)) for row in rows_by_table[table_name]]
